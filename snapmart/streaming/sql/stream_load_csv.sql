WITH admitted AS (
    SELECT file_name,
        [CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE nullif(f, '') END
         FOR f IN fields] AS v
    FROM (${judged_records})
    QUALIFY count(reason) OVER (PARTITION BY file_name) = 0
)
SELECT file_name,
    v[1] AS employee_id, v[2] AS full_name, v[3] AS department, v[4] AS job_title,
    v[5] AS hire_date, v[6] AS performance_rating, trim(v[7])::INTEGER AS experience_years,
    v[8] AS status, v[9] AS work_mode, trim(v[10])::DECIMAL(10, 2) AS salary,
    trim(v[11])::INTEGER AS year, v[12] AS country, v[13] AS city, trim(v[14])::INTEGER AS age,
    v[15] AS job_level
FROM admitted
