SELECT make_timestamp(epoch_us(changed_at))::DATE AS change_day, department, count(*) AS changes,
    count(*) FILTER (experience_years < 0) AS negative_experience,
    count(*) FILTER (salary <= 0) AS nonpositive_salary,
    count(*) FILTER (age::BIGINT - if(experience_years < 0, 0, experience_years) < 22)
        AS age_experience,
    count(*) FILTER (performance_rating IS NULL) AS missing_rating,
    count(*) FILTER (epoch_us(received_at) - epoch_us(changed_at) > 86400000000) AS late_changes
FROM (SELECT DISTINCT * FROM employee_changes WHERE NOT is_deleted)
GROUP BY change_day, department
