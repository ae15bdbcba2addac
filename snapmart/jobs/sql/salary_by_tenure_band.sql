WITH banded AS (
    SELECT salary, len([edge FOR edge IN [0, 2, 5, 10] IF tenure_years >= edge]) AS edges_passed
    FROM mart_fact
)
SELECT ['negative', '0-2', '2-5', '5-10', '10+'][edges_passed + 1] AS tenure_band,
    edges_passed::INTEGER AS position, count(*) AS headcount, avg(salary) AS avg_salary
FROM banded
GROUP BY edges_passed
