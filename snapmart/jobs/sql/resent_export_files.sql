WITH files AS (
    SELECT file_name, list(record_text ORDER BY record_text) AS content, count(*) AS records
    FROM export_records
    WHERE record_no <> 0
    GROUP BY file_name
)
SELECT file_name, min(file_name) OVER (PARTITION BY content) AS same_as, records
FROM files
QUALIFY file_name <> same_as
