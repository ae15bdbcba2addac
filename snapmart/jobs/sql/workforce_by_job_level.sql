SELECT job_level_name, 5 - seniority AS position, count(*) AS headcount,
    100 * headcount / sum(headcount) OVER () AS pct
FROM (${refresh_dashboard_model}) LEFT JOIN (${job_levels}) ON job_level = job_level_name
GROUP BY job_level_name, seniority
