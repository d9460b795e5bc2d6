WITH edges AS (
    SELECT feature, if(min(v) = max(v), 0.5, 0) AS margin,
        min(v) - margin AS lo, max(v) + margin AS hi
    FROM $roll_values
    GROUP BY feature
),
counts AS (
    SELECT feature, least(floor(5 * (v - lo) / (hi - lo)), 4)::INT AS bin, count(*) AS n
    FROM $roll_values JOIN edges USING (feature)
    GROUP BY ALL
)
SELECT feature, bin, lo + bin * (hi - lo) / 5 AS bin_low,
    lo + (bin + 1) * (hi - lo) / 5 AS bin_high, coalesce(n, 0) AS n
FROM (SELECT *, unnest(range(5))::INT AS bin FROM edges) LEFT JOIN counts USING (feature, bin)
