-- The clean rows with the key of each dimension, null where the value is no member.
WITH labels AS (${build_label_dimensions})
SELECT c.*, d.member_key AS department_key, j.member_key AS job_level_key, location_key,
    strftime(hire_date, '%Y%m%d')::INTEGER AS hire_date_key, performance_rating_key,
    s.member_key AS status_key, w.member_key AS work_mode_key,
    count(employee_id) OVER (PARTITION BY employee_id) AS copies
FROM (${clean_employees}) AS c
LEFT JOIN (${build_dim_location}) USING (country, city)
LEFT JOIN (${build_dim_performance_rating}) USING (performance_rating)
LEFT JOIN labels AS d ON d.dimension = 'department' AND d.member_name = c.department
LEFT JOIN labels AS j ON j.dimension = 'job_level' AND j.member_name = c.job_level
LEFT JOIN labels AS s ON s.dimension = 'status' AND s.member_name = c.status
LEFT JOIN labels AS w ON w.dimension = 'work_mode' AND w.member_name = c.work_mode
