WITH candidates AS (
    SELECT employee_id, COLUMNS('_key'),
        round(salary::DECIMAL(11, 3), 2)::DECIMAL(10, 2) AS salary,
        age, experience_years, tenure_years
    FROM (${keyed_employees})
    WHERE copies = 1 AND length(employee_id) <= 20
)
SELECT * FROM candidates WHERE COLUMNS(*) IS NOT NULL
