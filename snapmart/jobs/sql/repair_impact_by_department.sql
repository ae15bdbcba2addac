SELECT department, count(*) AS records, count(*) FILTER (any_flag) AS corrected_records,
    sum(salary)::DECIMAL(23, 3) AS payroll_before,
    sum(new_salary)::DECIMAL(23, 3) AS payroll_after,
    avg(age) AS avg_age_before, avg(new_age) AS avg_age_after,
    avg(experience_years) AS avg_experience_before, avg(new_experience) AS avg_experience_after,
    100 * count(*) FILTER (performance_rating = 'Excellent') / nullif(count(performance_rating), 0)
        AS excellent_pct_before,
    100 * count(*) FILTER (new_rating = 'Excellent') / nullif(count(new_rating), 0)
        AS excellent_pct_after
FROM (${repaired_employees})
GROUP BY department
