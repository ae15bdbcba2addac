WITH observed AS (
    SELECT (tenure * 100)::BIGINT AS hundredths, 30 AS bins
    FROM (${dated_employees})
    WHERE tenure >= 0
)
SELECT * FROM (${equal_width_bins})
