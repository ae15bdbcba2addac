SELECT flag_count AS correction_count, count(*) AS records,
    100 * records / sum(records) OVER () AS pct
FROM (${repaired_employees})
GROUP BY flag_count
