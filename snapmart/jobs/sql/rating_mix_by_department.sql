SELECT department, count(rating_score) AS rated,
    100 * avg((rating_score = 4)::INTEGER) AS excellent_pct,
    100 * avg((rating_score = 3)::INTEGER) AS good_pct,
    100 * avg((rating_score = 2)::INTEGER) AS satisfactory_pct,
    100 * avg((rating_score = 1)::INTEGER) AS needs_improvement_pct
FROM employees_raw LEFT JOIN (${rating_scores}) USING (performance_rating)
WHERE department IS NOT NULL AND performance_rating IS NOT NULL
GROUP BY department
