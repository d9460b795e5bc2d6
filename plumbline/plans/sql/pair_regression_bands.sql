WITH pairs AS $roll_pairs,
lines AS (
    SELECT cat_feature, quant_feature, count(*) AS n, regr_slope(v, cat_value) AS slope,
        regr_intercept(v, cat_value) AS intercept, avg(cat_value) AS mean_x,
        regr_sxx(v, cat_value) AS sxx
    FROM pairs
    GROUP BY ALL
    HAVING n >= 3 AND min(cat_value) < max(cat_value)
),
checked AS (
    SELECT lines.*, sum((intercept + slope * cat_value - v) ^ 2) AS sse,
        list(DISTINCT cat_value) AS levels
    FROM lines JOIN pairs USING (cat_feature, quant_feature)
    GROUP BY ALL
),
bands AS (
    SELECT *, intercept + slope * cat_value AS fitted,
        1.96 * sqrt(sse / (n - 2) * (1 / n + (cat_value - mean_x) ^ 2 / sxx)) AS reach
    FROM (SELECT *, unnest(levels) AS cat_value FROM checked)
)
SELECT cat_feature, quant_feature, cat_value, n, slope, fitted,
    fitted - reach AS band_low, fitted + reach AS band_high
FROM bands
