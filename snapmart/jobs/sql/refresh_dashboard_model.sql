SELECT employee_id, department_name, job_level_name, country, city, full_date AS hire_date,
    year(full_date)::INTEGER AS hire_year, quarter(full_date)::INTEGER AS hire_quarter,
    month(full_date)::INTEGER AS hire_month, performance_rating, rating_score, status_name,
    work_mode_name, salary, age, experience_years, tenure_years
FROM mart_fact
LEFT JOIN mart_department USING (department_key)
LEFT JOIN mart_job_level USING (job_level_key)
LEFT JOIN mart_location USING (location_key)
LEFT JOIN mart_date ON date_key = hire_date_key
LEFT JOIN mart_rating USING (performance_rating_key)
LEFT JOIN mart_status USING (status_key)
LEFT JOIN mart_work_mode USING (work_mode_key)
LEFT JOIN (${rating_scores}) USING (performance_rating)
