WITH faults AS (
    SELECT count(*) - count(department_name) AS "Orphan department_key",
        count(*) - count(job_level_name) AS "Orphan job_level_key",
        count(*) - count(city) AS "Orphan location_key",
        count(*) - count(hire_date) AS "Orphan hire_date_key",
        count(*) - count(performance_rating) AS "Orphan performance_rating_key",
        count(*) - count(status_name) AS "Orphan status_key",
        count(*) - count(work_mode_name) AS "Orphan work_mode_key",
        count(*) FILTER (salary <= 0) AS "Salary <= 0",
        count(*) FILTER (age < 18) AS "Age < 18",
        count(*) FILTER (tenure_years < 0) AS "Negative tenure"
    FROM (${refresh_dashboard_model})
),
sizes AS (
    SELECT (SELECT count(*) FROM mart_fact) AS "fact_employee row count",
        (SELECT count(*) FROM mart_department) AS "Rows - mart_department",
        (SELECT count(*) FROM mart_job_level) AS "Rows - mart_job_level",
        (SELECT count(*) FROM mart_location) AS "Rows - mart_location",
        (SELECT count(*) FROM mart_date) AS "Rows - mart_date",
        (SELECT count(*) FROM mart_rating) AS "Rows - mart_rating",
        (SELECT count(*) FROM mart_status) AS "Rows - mart_status",
        (SELECT count(*) FROM mart_work_mode) AS "Rows - mart_work_mode"
)
SELECT *, if(cnt = 0, 'PASS', 'FAIL') AS status
FROM (UNPIVOT faults ON COLUMNS(*) INTO NAME check_name VALUE cnt)
UNION ALL
SELECT *, NULL FROM (UNPIVOT sizes ON COLUMNS(*) INTO NAME check_name VALUE cnt)
