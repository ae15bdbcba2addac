WITH cells AS (
    SELECT file_name, generate_subscripts(fields, 1) AS field_no, unnest(fields) AS field
    FROM (${judged_records})
    WHERE len(fields) = 15
),
bare AS (
    SELECT file_name, field_no, trim(if(field LIKE '"%', field[2:-2], field), ' ') AS v FROM cells
),
grid AS (
    SELECT DISTINCT file_name, field_no::INTEGER AS field_no
    FROM export_records, range(1, 16) AS t(field_no)
),
counted AS (
    SELECT file_name, grid.field_no,
        count(*) FILTER (v = '') AS missing_values,
        count(*) FILTER (regexp_full_match(v, '[+-]?[0-9]+')) AS integer_values,
        count(*) FILTER (regexp_full_match(v, '[+-]?[0-9]+\.[0-9]+')) AS decimal_values,
        count(v) - missing_values - integer_values - decimal_values AS text_values
    FROM grid LEFT JOIN bare USING (file_name, field_no)
    GROUP BY file_name, grid.field_no
)
SELECT file_name, field_no,
    CASE WHEN text_values > 0 THEN 'text'
         WHEN decimal_values > 0 THEN 'decimal'
         WHEN integer_values > 0 THEN 'integer'
         ELSE 'unknown'
    END AS inferred_type,
    missing_values, integer_values, decimal_values, text_values
FROM counted
