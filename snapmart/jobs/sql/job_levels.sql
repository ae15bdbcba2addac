-- The job levels, from the lowest to the highest.
SELECT *
FROM (VALUES ('Junior', 1), ('Mid', 2), ('Senior', 3), ('Director', 4)) AS t(job_level, seniority)
