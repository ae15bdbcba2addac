SELECT * EXCLUDE (file_name) FROM (${stream_load_csv})
