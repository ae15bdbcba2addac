WITH counts AS (
    SELECT (SELECT count(*) FROM employees_raw) AS "Row count - raw",
        count(*) AS "Row count - clean",
        count(DISTINCT employee_id) AS "Unique employee_ids",
        count(*) FILTER (salary <= 0) AS "Negative salaries",
        count(*) FILTER (age - experience_years < 22) AS "Age/Exp violations",
        count(*) FILTER (tenure_years < 0) AS "Negative tenure",
        count(*) FILTER (experience_years < 0) AS "Negative experience",
        count(*) - count(employee_id) AS "NULL - employee_id",
        count(*) - count(department) AS "NULL - department",
        count(*) - count(job_level) AS "NULL - job_level",
        count(*) - count(salary) AS "NULL - salary",
        count(*) - count(age) AS "NULL - age",
        count(*) - count(performance_rating) AS "NULL - performance_rating",
        count(*) - count(hire_date) AS "NULL - hire_date",
        count(job_level) - count(*) FILTER (job_level IN ('Junior', 'Mid', 'Senior', 'Director'))
            AS "Invalid job_level",
        count(*) FILTER (salary < 0) AS "Salary < 0",
        count(*) FILTER (salary > 1000000) AS "Salary > 1M",
        count(*) FILTER (hire_date > '2026-12-31') AS future_hire_dates,
        count(*) FILTER (hire_year <> year(hire_date)) AS invalid_hire_year,
        sum(was_corrected::INTEGER)::BIGINT AS corrected_rows,
        sum(correction_count)::BIGINT AS total_corrections
    FROM (${clean_employees})
)
SELECT check_name, cnt,
    CASE WHEN check_name LIKE 'Negative %' OR check_name = 'Age/Exp violations'
         THEN 100 * cnt / (SELECT nullif(count(*), 0) FROM employees_raw)
    END AS pct
FROM counts UNPIVOT INCLUDE NULLS (cnt FOR check_name IN (COLUMNS(*)))
