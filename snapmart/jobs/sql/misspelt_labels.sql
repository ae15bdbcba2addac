SELECT column_name, value, records,
    first(value) OVER spellings AS usual_value, first(records) OVER spellings AS usual_records
FROM (
    SELECT *, regexp_replace(lower(value), '[^\p{L}\p{M}\p{N}]', '', 'g') AS letters
    FROM (${profile_value_counts})
)
WHERE letters <> ''
WINDOW spellings AS (PARTITION BY column_name, letters ORDER BY position)
QUALIFY value <> usual_value
