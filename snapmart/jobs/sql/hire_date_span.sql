SELECT min(hired_on) AS first_hire, max(hired_on) AS last_hire,
    (year(last_hire) - year(first_hire))::INTEGER AS span_years,
    count(hired_on) AS readable_dates,
    count(hire_date) FILTER (hired_on IS NULL) AS unreadable_dates,
    count(*) FILTER (hire_date IS NULL) AS null_dates
FROM (${dated_employees})
