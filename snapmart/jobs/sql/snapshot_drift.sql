WITH employees AS (
    SELECT true AS is_new, department, job_level, performance_rating, status, work_mode, country, city
    FROM employees_raw
    UNION ALL
    SELECT false, department_name, job_level_name, performance_rating, status_name, work_mode_name,
        country, city
    FROM (${refresh_dashboard_model})
),
labels AS (
    SELECT column_name, value, count(*) FILTER (is_new) AS now, count(*) - now AS earlier,
        100 * now / nullif(sum(now) OVER same_column, 0)
            - 100 * earlier / nullif(sum(earlier) OVER same_column, 0) AS shift
    FROM (UNPIVOT employees ON COLUMNS(* EXCLUDE (is_new)) INTO NAME column_name VALUE value)
    GROUP BY column_name, value
    WINDOW same_column AS (PARTITION BY column_name)
)
SELECT column_name, sum(abs(shift)) / 2 AS drift_pct,
    count(*) FILTER (earlier = 0) AS new_labels, count(*) FILTER (now = 0) AS vanished_labels,
    first(value ORDER BY abs(shift) DESC, value) FILTER (shift <> 0) AS most_shifted_label,
    first(shift ORDER BY abs(shift) DESC, value) FILTER (shift <> 0) AS largest_shift_pct
FROM labels
GROUP BY column_name
