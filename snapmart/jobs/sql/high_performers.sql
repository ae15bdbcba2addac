SELECT employee_id, department_name, job_level_name, country, city, status_name, salary,
    tenure_years
FROM (${refresh_dashboard_model})
WHERE rating_score = 4
