SELECT file_name,
    count(record_no) AS source_records,
    count(reason) AS bad_records,
    if(bad_records = 0, source_records, 0) AS loaded_rows,
    if(bad_records = 0, 'LOADED', 'REFUSED') AS status
FROM (SELECT DISTINCT file_name FROM export_records) LEFT JOIN (${judged_records}) USING (file_name)
GROUP BY file_name
