WITH numbers AS (
    UNPIVOT (
        SELECT COLUMNS(['experience_years', 'salary', 'year', 'age'])::DOUBLE FROM employees_raw
    ) ON COLUMNS(*) INTO NAME column_name VALUE v
)
SELECT column_name, count(v) AS value_count, avg(v) AS mean, stddev_samp(v) AS std_dev,
    min(v) AS min_value, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
    quantile_cont(v, 0.75) AS q3, max(v) AS max_value
FROM (VALUES ('experience_years'), ('salary'), ('year'), ('age')) AS t(column_name)
LEFT JOIN numbers USING (column_name)
GROUP BY column_name
