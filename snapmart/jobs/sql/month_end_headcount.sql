-- The whole workforce is worked out anew for the start and for the end of every month.
WITH changes AS (
    SELECT *, date_trunc('month', make_timestamp(epoch_us(changed_at)))::DATE AS month
    FROM employee_changes
    WHERE employee_id IS NOT NULL
),
months AS (
    SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
    FROM changes
),
moments AS (SELECT month, unnest([false, true]) AS is_end FROM months),
latest AS (
    SELECT m.*, employee_id, department, is_deleted
    FROM moments AS m JOIN changes AS c ON c.month < m.month OR (is_end AND c.month = m.month)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY m.month, is_end, employee_id ORDER BY changed_at DESC, change_id DESC)
),
workforce AS (
    SELECT month, is_end, employee_id, department FROM latest WHERE NOT is_deleted
    UNION ALL
    SELECT month, is_end, employee_id, department
    FROM (SELECT *, unnest((SELECT list(moments) FROM moments), recursive := true) FROM employees_raw)
    ANTI JOIN latest USING (month, is_end, employee_id)
),
places AS (
    SELECT month, department,
        count(*) FILTER (NOT is_end) AS at_start, count(*) FILTER (is_end) AS at_end
    FROM workforce
    GROUP BY month, department, employee_id
    UNION ALL
    SELECT unnest((SELECT list(month) FROM months)), department, 0, 0
    FROM (SELECT DISTINCT department FROM workforce)
)
SELECT month, department, sum(greatest(at_end - at_start, 0))::BIGINT AS arrivals,
    sum(greatest(at_start - at_end, 0))::BIGINT AS departures, sum(at_end)::BIGINT AS headcount
FROM places
GROUP BY month, department
