SELECT row_number() OVER (ORDER BY performance_rating)::INTEGER AS performance_rating_key, *
FROM (${rating_scores})
WHERE performance_rating IN (SELECT performance_rating FROM employees_raw)
