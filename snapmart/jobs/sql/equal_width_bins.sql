-- The histogram of `observed`, which has the values in hundredths and the number of bins.
WITH span AS (
    SELECT bins,
        min(hundredths) - if(min(hundredths) = max(hundredths), 50, 0) AS low,
        max(hundredths) + if(min(hundredths) = max(hundredths), 50, 0) AS high,
        quantile_cont(hundredths, 0.25) / 100 AS q1,
        quantile_cont(hundredths, 0.5) / 100 AS median,
        quantile_cont(hundredths, 0.75) / 100 AS q3
    FROM observed
    GROUP BY bins
),
edges AS (
    SELECT *, low * bins + (bin_no - 1) * (high - low) AS lower, lower + high - low AS upper
    FROM (SELECT *, unnest(range(1, bins + 1))::INTEGER AS bin_no FROM span)
)
SELECT bin_no, lower / bins / 100 AS bin_low, upper / bins / 100 AS bin_high,
    (SELECT count(*) FROM observed
     WHERE hundredths * bins >= lower AND (hundredths * bins < upper OR bin_no = bins)) AS records,
    q1, median, q3
FROM edges
