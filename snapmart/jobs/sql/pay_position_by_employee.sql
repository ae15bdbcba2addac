SELECT employee_id, salary, count(*) OVER peer_group AS peers,
    median(salary::DOUBLE) OVER peer_group AS peer_median,
    salary::DOUBLE / median(salary::DOUBLE) OVER peer_group AS pay_ratio,
    percent_rank() OVER (peer_group ORDER BY salary) AS pay_percentile
FROM mart_fact
WHERE salary > 0
WINDOW peer_group AS (PARTITION BY location_key, job_level_key)
