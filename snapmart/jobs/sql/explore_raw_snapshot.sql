SELECT count(*) AS total_records,
    count(DISTINCT employee_id) AS unique_employees,
    count(DISTINCT department) AS departments,
    count(DISTINCT job_level) AS job_levels,
    median(salary::DOUBLE) FILTER (salary > 0) AS median_valid_salary,
    count(*) FILTER (salary <= 0) AS nonpositive_salaries,
    100 * nonpositive_salaries / nullif(total_records, 0) AS nonpositive_salaries_pct,
    count(*) FILTER (age::BIGINT - experience_years < 22) AS age_violations,
    100 * age_violations / nullif(total_records, 0) AS age_violations_pct,
    count(*) - count(performance_rating) AS missing_ratings,
    100 * missing_ratings / nullif(total_records, 0) AS missing_ratings_pct
FROM employees_raw
