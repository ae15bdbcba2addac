WITH locations AS (
    SELECT location_key, country, city, false AS is_new FROM mart_location
    UNION ALL
    SELECT (SELECT coalesce(max(location_key), 0) FROM mart_location)
            + row_number() OVER (ORDER BY country, city),
        country, city, true
    FROM (${build_dim_location}) ANTI JOIN mart_location USING (country, city)
)
SELECT *,
    (SELECT count(*) FROM employees_raw AS e WHERE e.country = l.country AND e.city = l.city)
        AS records
FROM locations AS l
