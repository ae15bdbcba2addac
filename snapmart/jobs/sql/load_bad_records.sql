SELECT file_name, record_no, reason, bad_column, record_text
FROM (${judged_records})
WHERE reason IS NOT NULL
