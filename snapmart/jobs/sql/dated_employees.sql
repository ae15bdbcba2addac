-- The landing rows with the day of hire, null if it is unreadable, and the tenure.
SELECT *,
    CASE WHEN regexp_full_match(hire_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND hire_date >= '0001'
         THEN try_cast(hire_date AS DATE)
    END AS hired_on,
    (round(date_diff('day', hired_on, DATE '2026-12-31') * 40 / 1461)::INTEGER * 0.1)::DECIMAL(5, 1)
        AS tenure
FROM employees_raw
