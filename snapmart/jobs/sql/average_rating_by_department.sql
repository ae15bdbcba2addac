SELECT department_name, count(*) AS headcount, count(rating_score) AS rated,
    avg(rating_score) AS avg_rating_score,
    100 * avg((rating_score = 4)::INTEGER) AS high_performer_pct
FROM (${refresh_dashboard_model})
GROUP BY department_name
