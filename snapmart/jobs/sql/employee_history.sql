WITH counted AS (
    SELECT *, (department, job_level, status, salary) AS tracked
    FROM employee_changes
    WHERE employee_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY employee_id, changed_at ORDER BY change_id DESC) = 1
),
boundaries AS (
    SELECT * FROM counted
    WINDOW timeline AS (PARTITION BY employee_id ORDER BY changed_at)
    QUALIFY is_deleted
        OR lag(is_deleted, 1, true) OVER timeline
        OR tracked IS DISTINCT FROM lag(tracked) OVER timeline
)
SELECT employee_id, count(*) FILTER (NOT is_deleted) OVER timeline::INTEGER AS version_no,
    department, job_level, status, salary, changed_at AS valid_from,
    lead(changed_at) OVER timeline AS valid_to, lead(changed_at) OVER timeline IS NULL AS is_current
FROM boundaries
WINDOW timeline AS (PARTITION BY employee_id ORDER BY changed_at)
QUALIFY NOT is_deleted
