WITH quartiles AS (
    SELECT feature, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
        quantile_cont(v, 0.75) AS q3, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi
    FROM $roll_values
    GROUP BY feature
)
SELECT feature, count(v) AS n, q1, median, q3,
    min(v) FILTER (v >= lo) AS whisker_low, max(v) FILTER (v <= hi) AS whisker_high,
    count(*) FILTER (v < lo) AS n_low, count(*) FILTER (v > hi) AS n_high
FROM $roll_features LEFT JOIN quartiles USING (feature) LEFT JOIN $roll_values USING (feature)
GROUP BY ALL
