-- The correlation of every two features of the roll, the earlier one first.
WITH found AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, count(*) AS n,
        if(min(a.v) < max(a.v) AND min(b.v) < max(b.v), corr(a.v, b.v), NULL) AS r
    FROM $roll_values a JOIN $roll_values b USING (parcelid)
    GROUP BY ALL
)
SELECT a.feature AS feature_a, b.feature AS feature_b, coalesce(n, 0) AS n, r
FROM $roll_features a
JOIN $roll_features b ON a.ordinal < b.ordinal
LEFT JOIN found ON feature_a = a.feature AND feature_b = b.feature
