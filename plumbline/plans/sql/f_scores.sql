WITH found AS (
    SELECT feature, count(*) AS n,
        if(n >= 3 AND min(v) < max(v) AND min(appraised_value) < max(appraised_value),
            corr(v, appraised_value) ^ 2, NULL) AS r2,
        if(1 - r2 < 1e-12, 'inf'::DOUBLE, r2 / (1 - r2) * (n - 2)) AS f_score
    FROM $appraisal_values JOIN appraisals USING (parcelid)
    WHERE isfinite(appraised_value)
    GROUP BY feature
)
SELECT feature, coalesce(n, 0) AS n, f_score,
    (row_number() OVER (ORDER BY f_score DESC NULLS LAST, feature))::INT AS score_rank,
    score_rank <= 10 AS selected
FROM $appraisal_columns LEFT JOIN found USING (feature)
WHERE feature <> 'appraised_value'
