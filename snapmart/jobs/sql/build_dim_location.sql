SELECT row_number() OVER (ORDER BY country, city)::INTEGER AS location_key, country, city
FROM employees_raw
WHERE length(country) <= 100 AND length(city) <= 100
GROUP BY country, city
