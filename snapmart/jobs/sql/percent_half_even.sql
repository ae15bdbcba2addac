-- The rows of `shares` with 100 * records / base, rounded half to even to one decimal.
WITH divided AS (
    SELECT *, 1000 * records // base AS tenths, 2 * (1000 * records % base) AS twice_the_rest
    FROM shares
)
SELECT * EXCLUDE (base, tenths, twice_the_rest),
    ((tenths + (twice_the_rest + tenths % 2 > base)::INTEGER)::INTEGER * 0.1)::DECIMAL(4, 1) AS pct
FROM divided
