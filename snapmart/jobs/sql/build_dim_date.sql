WITH days AS (
    SELECT min(hired_on) + unnest(range(max(hired_on) - min(hired_on) + 1))::INTEGER AS full_date
    FROM (${dated_employees})
)
SELECT strftime(full_date, '%Y%m%d')::INTEGER AS date_key, full_date,
    year(full_date)::SMALLINT AS year, quarter(full_date)::SMALLINT AS quarter,
    month(full_date)::SMALLINT AS month, rpad(monthname(full_date), 9, ' ') AS month_name
FROM days
