SELECT country, city, count(*) AS headcount, 100 * headcount / sum(headcount) OVER () AS pct,
    sum(headcount) OVER (PARTITION BY country)::BIGINT AS country_headcount,
    100 * headcount / sum(headcount) OVER (PARTITION BY country) AS pct_of_country
FROM (${refresh_dashboard_model})
GROUP BY country, city
