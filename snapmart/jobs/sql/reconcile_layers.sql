WITH counts AS (
    SELECT (SELECT count(*) FROM employees_raw) AS raw_rows,
        (SELECT count(*) FROM (${clean_employees})) AS clean_rows,
        (SELECT count(*) FROM (${build_fact_employee})) AS fact_rows,
        (SELECT count(*) FROM (${rejected_employees})) AS rejected_rows
)
SELECT *, clean_rows - fact_rows - rejected_rows AS unexplained_rows,
    if(raw_rows = clean_rows, 'PASS', 'FAIL') AS raw_clean_status,
    if(clean_rows = fact_rows, 'PASS', 'FAIL') AS clean_fact_status
FROM counts
