WITH votes AS (
    SELECT department, performance_rating AS label, count(performance_rating) AS n,
        count(*) AS records, max(n) OVER (PARTITION BY department) AS most
    FROM employees_raw
    WHERE department IS NOT NULL
    GROUP BY department, label
)
SELECT department,
    min(label) FILTER (n = most) AS mode_rating,
    max(n) AS mode_rows,
    sum(n)::BIGINT AS rated_rows,
    sum(records - n)::BIGINT AS missing_rows,
    count(label) FILTER (n = most) > 1 AS is_tie
FROM votes
GROUP BY department
