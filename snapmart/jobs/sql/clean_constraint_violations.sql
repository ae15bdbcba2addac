WITH layers AS (
    SELECT 'raw' AS layer, employee_id, salary, age::BIGINT AS age, experience_years
    FROM employees_raw
    UNION ALL
    SELECT 'clean', employee_id, salary, age, experience_years FROM (${clean_employees})
),
with_copies AS (
    SELECT *, count(employee_id) OVER (PARTITION BY layer, employee_id) AS copies FROM layers
),
counts AS (
    SELECT layer,
        count(*) FILTER (copies = 0) AS employee_id_not_null,
        count(*) FILTER (copies > 1) AS employee_id_unique,
        count(*) FILTER (salary <= 0) AS salary_positive,
        count(*) FILTER (age - experience_years < 22) AS age_experience
    FROM (VALUES ('raw'), ('clean')) AS t(layer) LEFT JOIN with_copies USING (layer)
    GROUP BY layer
)
SELECT *, if(violations = 0, 'PASS', 'FAIL') AS status
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (layer)) INTO NAME constraint_name VALUE violations)
