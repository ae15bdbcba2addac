WITH used AS (
    UNPIVOT (SELECT employee_id, salary, COLUMNS('_key') FROM mart_fact)
    ON COLUMNS('_key') INTO NAME key_column VALUE key_value
),
known(key_column, key_value) AS (
    SELECT 'department_key', department_key FROM mart_department
    UNION ALL SELECT 'job_level_key', job_level_key FROM mart_job_level
    UNION ALL SELECT 'location_key', location_key FROM mart_location
    UNION ALL SELECT 'hire_date_key', date_key FROM mart_date
    UNION ALL SELECT 'performance_rating_key', performance_rating_key FROM mart_rating
    UNION ALL SELECT 'status_key', status_key FROM mart_status
    UNION ALL SELECT 'work_mode_key', work_mode_key FROM mart_work_mode
)
SELECT key_column, key_value, count(*) AS facts, sum(salary)::DECIMAL(20, 2) AS payroll,
    min(employee_id) AS first_employee_id
FROM used ANTI JOIN known USING (key_column, key_value)
GROUP BY key_column, key_value
