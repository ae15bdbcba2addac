WITH metrics AS (
    SELECT count(*) AS "SUMMARY",
        count(DISTINCT employee_id) AS "Unique employees",
        count(DISTINCT department) AS "Departments",
        count(DISTINCT job_level) AS "Job levels",
        year(min(hired_on)) AS "Min hire year",
        year(max(hired_on)) AS "Max hire year",
        min(tenure) AS "Min tenure",
        max(tenure) AS "Max tenure",
        round(sum((tenure * 10)::INTEGER) / count(tenure))::INTEGER * 0.1 AS "Avg tenure"
    FROM (${dated_employees})
)
SELECT metric, value
FROM (SELECT COLUMNS(*)::VARCHAR FROM metrics)
UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(*)))
