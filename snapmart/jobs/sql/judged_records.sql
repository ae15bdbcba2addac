-- Every data record with its fields, still quoted, and the first reason for which it is bad.
WITH cut AS (
    SELECT *,
        CASE WHEN regexp_full_match(record_text || ',', '(("([^"]|"")*"|[^",\r\n]*),)+')
             THEN regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        END AS fields
    FROM export_records
    WHERE record_no <> 0
),
numbers AS (
    SELECT file_name, record_no, place, name, trim(trim(fields[place], '"'), ' ') AS digits,
        contains(fields[place][2:-2], '"') AS has_inner_quote
    FROM cut,
        (VALUES (7, 'experience_years'), (10, 'salary'), (11, 'year'), (14, 'age')) AS t(place, name)
    WHERE len(fields) = 15 AND fields[place] <> ''
),
unfit AS (
    SELECT file_name, record_no, arg_min(name, place) AS bad_column
    FROM numbers
    WHERE has_inner_quote OR CASE name
        WHEN 'salary' THEN NOT regexp_full_match(digits, '[+-]?0*[0-9]{1,8}(\.[0-9]+)?')
            OR regexp_full_match(digits, '[+-]?0*99999999\.99[5-9][0-9]*')
        ELSE NOT regexp_full_match(digits, '[+-]?[0-9]+') OR try_cast(digits AS INTEGER) IS NULL
    END
    GROUP BY ALL
)
SELECT file_name, record_no, record_text, fields, bad_column,
    CASE WHEN fields IS NULL THEN 'quoting'
         WHEN len(fields) <> 15 THEN 'field_count'
         WHEN bad_column IS NOT NULL THEN 'number'
    END AS reason
FROM cut LEFT JOIN unfit USING (file_name, record_no)
