WITH observed AS (SELECT department AS label, age::BIGINT * 100 AS hundredths FROM employees_raw)
SELECT label AS department, * EXCLUDE (label) FROM (${box_plots})
