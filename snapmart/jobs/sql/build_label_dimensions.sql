WITH labels AS (
    UNPIVOT (SELECT department, job_level, status, work_mode FROM employees_raw)
    ON COLUMNS(*) INTO NAME dimension VALUE member_name
)
SELECT dimension,
    row_number() OVER (PARTITION BY dimension ORDER BY member_name)::INTEGER AS member_key,
    member_name
FROM (SELECT DISTINCT * FROM labels)
WHERE length(member_name)
    <= CASE dimension WHEN 'department' THEN 100 WHEN 'job_level' THEN 50 ELSE 20 END
