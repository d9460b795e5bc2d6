WITH subsets AS (
    SELECT list(feature ORDER BY ordinal) AS members
    FROM range(2048) AS masks(mask) JOIN $roll_features ON (mask >> (ordinal - 1)) & 1 = 1
    GROUP BY mask
    HAVING count(*) >= 4
)
SELECT array_to_string(members, ',') AS feature_set, len(members)::INT AS set_size,
    feature_a, feature_b, r
FROM subsets JOIN $roll_correlations ON list_has_all(members, [feature_a, feature_b])
