SELECT age, count(*) AS headcount, 100 * headcount / sum(headcount) OVER () AS pct,
    100 * sum(headcount) OVER (ORDER BY age) / sum(headcount) OVER () AS cumulative_pct
FROM mart_fact
GROUP BY age
