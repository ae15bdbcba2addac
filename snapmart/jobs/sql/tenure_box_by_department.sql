WITH observed AS (
    SELECT department AS label, (tenure * 100)::BIGINT AS hundredths
    FROM (${dated_employees})
    WHERE tenure >= 0
)
SELECT label AS department, * EXCLUDE (label) FROM (${box_plots})
