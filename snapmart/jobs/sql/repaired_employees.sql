-- Each landing row next to its repaired values, which are named new_<column>.
WITH medians AS (${salary_repair_medians})
SELECT e.*,
    peers.median_salary AS group_median,
    if(e.experience_years < 0, 0, e.experience_years) AS new_experience,
    if(e.age < new_experience::BIGINT + 22, new_experience::BIGINT + 22, e.age) AS new_age,
    coalesce(group_median, everyone.median_salary) AS stand_in,
    if(e.salary <= 0, stand_in::DECIMAL(11, 3), e.salary::DECIMAL(11, 3)) AS new_salary,
    coalesce(e.performance_rating, modes.mode_rating) AS new_rating,
    [e.experience_years < 0, e.salary <= 0, e.age < new_experience::BIGINT + 22,
     e.performance_rating IS NULL] AS flags,
    flags[1] OR flags[2] OR flags[3] OR flags[4] AS any_flag,
    flags[1]::INTEGER + flags[2]::INTEGER + flags[3]::INTEGER + flags[4]::INTEGER AS flag_count
FROM (${dated_employees}) AS e
JOIN medians AS everyone ON everyone.scope = 'global'
LEFT JOIN medians AS peers ON peers.department = e.department AND peers.job_level = e.job_level
LEFT JOIN (${department_rating_modes}) AS modes ON modes.department = e.department
