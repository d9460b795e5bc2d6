WITH original AS (
    SELECT if(feature = 'taxvaluedollarcnt', 'tax_value', 'area') AS feature, v
    FROM $roll_values
    WHERE feature IN ('calculatedfinishedsquarefeet', 'taxvaluedollarcnt')
),
staged AS (
    SELECT 'original' AS stage, * FROM original
    UNION ALL
    SELECT 'scaled', feature,
        (v - min(v) OVER own) / coalesce(nullif(max(v) OVER own - min(v) OVER own, 0), 1)
    FROM original
    WINDOW own AS (PARTITION BY feature)
),
edges AS (
    SELECT stage, if(min(v) = max(v), 0.5, 0) AS margin,
        min(v) - margin AS lo, max(v) + margin AS hi
    FROM staged
    GROUP BY stage
),
counts AS (
    SELECT stage, feature, least(floor(25 * (v - lo) / (hi - lo)), 24) AS bin, count(*) AS n
    FROM staged JOIN edges USING (stage)
    GROUP BY ALL
),
all_bins AS (
    SELECT *, unnest(range(25)) AS bin
    FROM (VALUES ('original', 'area'), ('original', 'tax_value'), ('scaled', 'area'),
        ('scaled', 'tax_value')) AS shown(stage, feature)
)
SELECT stage, feature, all_bins.bin::INT AS bin, lo + all_bins.bin * (hi - lo) / 25 AS bin_low,
    lo + (all_bins.bin + 1) * (hi - lo) / 25 AS bin_high, coalesce(n, 0) AS n
FROM all_bins LEFT JOIN edges USING (stage) LEFT JOIN counts USING (stage, feature, bin)
