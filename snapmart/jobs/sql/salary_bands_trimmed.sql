WITH RECURSIVE trimmed AS (
    SELECT department, job_level, 0 AS passes, count(*) AS salaries,
        list((salary * 100)::BIGINT) AS cents
    FROM employees_raw
    WHERE salary > 0 AND department IS NOT NULL AND job_level IS NOT NULL
    GROUP BY department, job_level
    UNION ALL
    SELECT department, job_level, passes + 1, salaries,
        [c FOR c IN cents IF c BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)] AS inside
    FROM (
        SELECT *, list_aggregate(cents, 'quantile_cont', 0.25) AS q1,
            list_aggregate(cents, 'quantile_cont', 0.75) AS q3
        FROM trimmed
    )
    WHERE len(inside) < len(cents)
)
SELECT department, job_level, passes AS rounds, len(cents) AS kept, salaries - kept AS removed,
    (list_min(cents) * 0.01)::DECIMAL(10, 2) AS band_low,
    list_median(cents) / 100 AS band_median,
    (list_max(cents) * 0.01)::DECIMAL(10, 2) AS band_high
FROM trimmed
QUALIFY passes = max(passes) OVER (PARTITION BY department, job_level)
