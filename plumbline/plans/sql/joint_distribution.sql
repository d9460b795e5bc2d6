WITH present AS (
    SELECT vehicle_id, feature, v + 0.0 AS v
    FROM vehicles UNPIVOT (v FOR feature IN (displ, model_year, cyl, cty, hwy))
    WHERE isfinite(v)
),
kinds AS (
    FROM present JOIN (
        SELECT feature, count(DISTINCT v) <= 8 AS is_categorical FROM present GROUP BY feature
    ) USING (feature)
),
pairs AS (
    SELECT c.feature AS cat_feature, q.feature AS quant_feature, c.v AS cat_value, q.v,
        min(q.v) OVER pair AS lo, max(q.v) OVER pair AS hi, count(*) OVER pair AS total
    FROM kinds c JOIN kinds q USING (vehicle_id)
    WHERE c.is_categorical AND NOT q.is_categorical
    WINDOW pair AS (PARTITION BY c.feature, q.feature)
),
binned AS (
    SELECT *, if(lo = hi, 5, least(floor(10 * (v - lo) / (hi - lo)), 9))::INT AS bin FROM pairs
)
SELECT cat_feature, quant_feature,
    ['joint', 'cat_margin', 'quant_margin'][1 + grouping(cat_value, bin)] AS layer,
    cat_value, bin, count(*) AS n, count(*) / max(total) AS fraction
FROM binned
GROUP BY cat_feature, quant_feature, GROUPING SETS ((cat_value, bin), (cat_value), (bin))
