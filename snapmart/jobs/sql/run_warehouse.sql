-- The loaded rows take the place of the delivered landing table.
WITH employees_raw AS (${load_raw_csv}),
totals(table_name, layer, row_count, salary_total) AS (
    SELECT 'employees_raw', 'raw', count(*), sum(salary) FROM employees_raw
    UNION ALL
    SELECT 'employees_clean', 'clean', count(*), sum(round(salary::DECIMAL(11, 3), 2))
    FROM (${clean_employees})
    UNION ALL
    SELECT 'rejected_employees', 'rejected', count(*), sum(round(salary::DECIMAL(11, 3), 2))
    FROM (${rejected_employees})
    UNION ALL
    SELECT 'fact_employee', 'mart', count(*), sum(salary) FROM (${build_fact_employee})
    UNION ALL
    SELECT table_name, 'mart', row_count, NULL
    FROM (${build_star_schema})
    WHERE table_name <> 'fact_employee'
)
SELECT * REPLACE (salary_total::DECIMAL(20, 2) AS salary_total) FROM totals
