-- A box plot for each label of `observed`, which has the values in hundredths.
WITH fenced AS (
    SELECT *,
        quantile_cont(hundredths, [0.25, 0.5, 0.75]) OVER (PARTITION BY label) AS q,
        hundredths BETWEEN q[1] - 1.5 * (q[3] - q[1]) AND q[3] + 1.5 * (q[3] - q[1]) AS is_inside
    FROM observed
    WHERE label IS NOT NULL AND hundredths IS NOT NULL
)
SELECT label, row_number() OVER (ORDER BY q[2], label)::INTEGER AS position, count(*) AS records,
    q[1] / 100 AS q1, q[2] / 100 AS median, q[3] / 100 AS q3,
    min(hundredths) FILTER (is_inside) / 100 AS whisker_low,
    max(hundredths) FILTER (is_inside) / 100 AS whisker_high,
    count(*) FILTER (NOT is_inside) AS outliers
FROM fenced
GROUP BY label, q
