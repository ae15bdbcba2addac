WITH repaired AS (${repaired_employees}),
entries(employee_id, column_name, rule_name, old_number, new_number, new_rating) AS (
    SELECT employee_id, 'experience_years', 'set_to_zero', experience_years, 0, NULL
    FROM repaired WHERE flags[1]
    UNION ALL
    SELECT employee_id, 'salary',
        CASE WHEN group_median IS NOT NULL THEN 'group_median'
             WHEN new_salary IS NOT NULL THEN 'global_median'
             ELSE 'unresolved'
        END, salary, new_salary, NULL
    FROM repaired WHERE flags[2]
    UNION ALL
    SELECT employee_id, 'age', 'experience_floor', age, new_age, NULL
    FROM repaired WHERE flags[3]
    UNION ALL
    SELECT employee_id, 'performance_rating',
        if(new_rating IS NULL, 'unresolved', 'department_mode'), NULL, NULL, new_rating
    FROM repaired WHERE flags[4]
)
SELECT * REPLACE (
    old_number::DECIMAL(13, 3) AS old_number, new_number::DECIMAL(13, 3) AS new_number
)
FROM entries
