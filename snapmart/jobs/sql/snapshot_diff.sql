WITH new AS (
    SELECT DISTINCT ON (employee_id) *, count(*) OVER (PARTITION BY employee_id) AS copies
    FROM employees_raw
    WHERE employee_id IS NOT NULL
),
compared AS (
    SELECT employee_id, new.salary - old.salary AS difference,
        concat_ws(',',
            if(department IS DISTINCT FROM department_name, 'department', NULL),
            if(job_level IS DISTINCT FROM job_level_name, 'job_level', NULL),
            if(new.country IS DISTINCT FROM old.country, 'country', NULL),
            if(new.city IS DISTINCT FROM old.city, 'city', NULL),
            if(status IS DISTINCT FROM status_name, 'status', NULL),
            if(work_mode IS DISTINCT FROM work_mode_name, 'work_mode', NULL),
            if(new.performance_rating IS DISTINCT FROM old.performance_rating,
               'performance_rating', NULL),
            if(new.salary IS DISTINCT FROM old.salary, 'salary', NULL)
        ) AS fields,
        CASE WHEN copies > 1 THEN 'ambiguous'
             WHEN old.employee_id IS NULL THEN 'added'
             WHEN new.employee_id IS NULL THEN 'removed'
             WHEN fields <> '' THEN 'changed'
             ELSE 'unchanged'
        END AS change_type
    FROM new FULL JOIN (${refresh_dashboard_model}) AS old USING (employee_id)
)
SELECT employee_id, change_type, if(change_type = 'changed', fields, NULL) AS changed_fields,
    if(change_type IN ('changed', 'unchanged'), difference, NULL)::DECIMAL(11, 2) AS salary_change
FROM compared
