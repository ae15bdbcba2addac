SELECT employee_id, full_name, department, job_title, hired_on AS hire_date,
    year(hired_on)::INTEGER AS hire_year, new_rating AS performance_rating,
    new_experience AS experience_years, new_age AS age, new_salary::DOUBLE AS salary,
    flags[1] AS was_exp_corrected, flags[2] AS was_salary_corrected, flags[3] AS was_age_corrected,
    flags[4] AS was_rating_imputed, any_flag AS was_corrected, flag_count AS correction_count,
    tenure AS tenure_years, status, work_mode, country, city, job_level
FROM (${repaired_employees})
