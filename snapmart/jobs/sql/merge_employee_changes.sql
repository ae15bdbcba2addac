WITH winners AS (
    SELECT * FROM employee_changes
    WHERE employee_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT *, NULL AS last_change_id FROM employees_raw ANTI JOIN winners USING (employee_id)
UNION ALL
SELECT * EXCLUDE (change_id, changed_at, received_at, is_deleted), change_id
FROM winners
WHERE NOT is_deleted
