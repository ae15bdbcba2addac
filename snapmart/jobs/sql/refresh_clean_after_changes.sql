WITH merged AS MATERIALIZED (${merge_employee_changes}),
old AS (
    SELECT * FROM (${clean_employees}) QUALIFY count(*) OVER (PARTITION BY employee_id) = 1
),
new AS (
    WITH employees_raw AS (SELECT * FROM merged)
    SELECT * FROM (${clean_employees}) QUALIFY count(*) OVER (PARTITION BY employee_id) = 1
)
SELECT employee_id,
    if(employee_id IN (SELECT employee_id FROM employee_changes), 'edited', 'reimputed') AS cause,
    old.salary::DECIMAL(11, 3) AS salary_before, new.salary::DECIMAL(11, 3) AS salary_after,
    old.performance_rating AS rating_before, new.performance_rating AS rating_after
FROM old JOIN new USING (employee_id)
WHERE salary_before IS DISTINCT FROM salary_after OR rating_before IS DISTINCT FROM rating_after
