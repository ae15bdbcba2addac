SELECT count(*) AS headcount, sum(salary)::DECIMAL(20, 2) AS payroll, avg(salary) AS avg_salary,
    avg(tenure_years) AS avg_tenure, avg(age) AS avg_age, avg(rating_score) AS avg_rating_score,
    (SELECT count(*) FROM mart_department SEMI JOIN mart_fact USING (department_key))
        AS departments,
    (SELECT count(*) FROM mart_location SEMI JOIN mart_fact USING (location_key)) AS locations
FROM (${refresh_dashboard_model})
