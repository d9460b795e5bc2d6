WITH found AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, count(*) AS n,
        if(min(a.v) < max(a.v) AND min(b.v) < max(b.v), corr(a.v, b.v), NULL) AS raw
    FROM $appraisal_values a JOIN $appraisal_values b USING (parcelid)
    WHERE a.feature < b.feature
    GROUP BY ALL
)
SELECT a.feature AS feature_a, b.feature AS feature_b, coalesce(n, 0) AS n,
    if(abs(raw) <= 1e-9, 0, raw) AS r,
    if(n >= 3 AND 1 - r * r >= 1e-12, r * sqrt(n - 2) / sqrt(1 - r * r), NULL) AS t_stat
FROM $appraisal_columns a
JOIN $appraisal_columns b ON a.ordinal < b.ordinal
LEFT JOIN found ON feature_a = a.feature AND feature_b = b.feature
