SELECT count(*) AS total_rows,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM employees_raw)) AS duplicate_rows,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT employee_id FROM employees_raw))
        AS duplicate_ids
FROM employees_raw
