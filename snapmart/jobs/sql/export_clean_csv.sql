-- The round trip through CSV changes nothing.
SELECT * FROM (${clean_employees})
