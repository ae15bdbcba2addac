WITH labels AS (${build_label_dimensions}),
counts AS (
    SELECT (SELECT count(*) FROM (${build_fact_employee})) AS fact_employee,
        (SELECT count(*) FROM (${build_dim_location})) AS dim_location,
        (SELECT count(*) FROM (${build_dim_performance_rating})) AS dim_performance_rating,
        (SELECT count(*) FROM (${build_dim_date})) AS dim_date,
        count(*) FILTER (dimension = 'department') AS dim_department,
        count(*) FILTER (dimension = 'job_level') AS dim_job_level,
        count(*) FILTER (dimension = 'status') AS dim_status,
        count(*) FILTER (dimension = 'work_mode') AS dim_work_mode
    FROM labels
)
SELECT * FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME table_name VALUE row_count)
