WITH suite AS (${check_clean_layer}),
clean AS (${clean_employees}),
checks(check_name, cnt, expected, corrections) AS (
    SELECT check_name, cnt, 0, NULL FROM suite
    WHERE check_name NOT IN ('Row count - raw', 'Row count - clean', 'Unique employee_ids',
        'NULL - age', 'Salary < 0', 'corrected_rows', 'total_corrections')
    UNION ALL
    SELECT 'Row count - raw vs clean', count(*), (SELECT count(*) FROM employees_raw), NULL FROM clean
    UNION ALL
    SELECT 'Unique employee_ids', count(DISTINCT employee_id), count(*), NULL FROM clean
    UNION ALL
    SELECT 'Duplicate IDs', count(*) - count(DISTINCT [employee_id]), 0, NULL FROM clean
    UNION ALL
    SELECT 'Correction flags total', count(*) FILTER (was_corrected),
        (SELECT records FROM (${data_quality_report}) WHERE issue = 'any_issue'),
        coalesce(sum(correction_count), 0)::BIGINT
    FROM clean
)
SELECT *, IF(cnt = expected, 'PASS', 'FAIL') AS status FROM checks
