WITH hires AS (
    SELECT year(hired_on)::INTEGER AS hire_year, strftime(hired_on, 'm%m') AS month,
        count(*) OVER (PARTITION BY year(hired_on)) AS hires
    FROM (${dated_employees})
    WHERE hired_on IS NOT NULL
)
SELECT * EXCLUDE (hires), hires
FROM hires PIVOT (
    count(*) FOR month IN
    ('m01', 'm02', 'm03', 'm04', 'm05', 'm06', 'm07', 'm08', 'm09', 'm10', 'm11', 'm12')
)
