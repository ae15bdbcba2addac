WITH counts AS (
    SELECT count(*) AS all_rows,
        count(*) FILTER (flags[1]) AS negative_experience,
        count(*) FILTER (flags[2]) AS nonpositive_salary,
        count(*) FILTER (flags[3]) AS age_experience,
        count(*) FILTER (flags[4]) AS missing_rating,
        count(*) FILTER (any_flag) AS any_issue
    FROM (${repaired_employees})
)
SELECT issue, records, 100 * records / nullif(all_rows, 0) AS pct
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (all_rows)) INTO NAME issue VALUE records)
