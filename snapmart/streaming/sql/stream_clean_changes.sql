WITH medians AS (${salary_repair_medians}),
edits AS (
    WITH employees_raw AS (SELECT DISTINCT * FROM employee_changes WHERE NOT is_deleted)
    SELECT *, if(experience_years < 0, 0, experience_years) AS new_experience,
        [experience_years < 0, salary <= 0, age < new_experience::BIGINT + 22,
         performance_rating IS NULL] AS flags
    FROM (${dated_employees})
)
SELECT change_id, employee_id, changed_at, new_experience AS experience_years,
    if(flags[3], new_experience::BIGINT + 22, age) AS age,
    if(flags[2],
       coalesce(median_salary, (SELECT median_salary FROM medians WHERE scope = 'global')),
       salary) AS salary,
    coalesce(performance_rating, mode_rating) AS performance_rating,
    hired_on AS hire_date, tenure AS tenure_years,
    flags[1] OR flags[2] OR flags[3] OR flags[4] AS was_corrected,
    flags[1]::INTEGER + flags[2]::INTEGER + flags[3]::INTEGER + flags[4]::INTEGER
        AS correction_count
FROM edits
LEFT JOIN medians USING (department, job_level)
LEFT JOIN (${department_rating_modes}) USING (department)
