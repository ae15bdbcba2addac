WITH labels AS (
    UNPIVOT employees_raw
    ON department, job_level, performance_rating, status, work_mode, country, city
    INTO NAME column_name VALUE value
)
SELECT column_name, value, count(*) AS records,
    100 * records / sum(records) OVER (PARTITION BY column_name) AS pct,
    row_number() OVER (PARTITION BY column_name ORDER BY records DESC, value)::INTEGER AS position
FROM labels
GROUP BY column_name, value
