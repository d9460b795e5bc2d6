WITH measurements AS (
    SELECT feature FROM $appraisal_columns WHERE feature <> 'appraised_value'
),
both_ways AS (
    SELECT unnest([feature_a, feature_b]) AS feature,
        unnest([feature_b, feature_a]) AS closest, n, r
    FROM $correlation_significance
    WHERE r IS NOT NULL AND 'appraised_value' NOT IN (feature_a, feature_b)
)
SELECT feature, closest, n, r, coalesce(abs(r) >= 0.95, false) AS is_redundant
FROM measurements LEFT JOIN both_ways USING (feature)
QUALIFY row_number() OVER (PARTITION BY feature ORDER BY round(abs(r), 9) DESC, closest) = 1
