WITH targets AS (
    SELECT 'taxvaluedollarcnt' AS target, taxvaluedollarcnt AS y FROM properties_2017
    UNION ALL SELECT 'tip', tip FROM tips
    UNION ALL SELECT 'hwy', hwy FROM vehicles
    UNION ALL SELECT 'fertility', fertility FROM districts
),
spreads AS (
    SELECT target, count(y) AS n, avg(y) AS baseline, var_pop(y) * (min(y) < max(y))::INT AS mse
    FROM (VALUES ('taxvaluedollarcnt'), ('tip'), ('hwy'), ('fertility')) AS names(target)
    LEFT JOIN (FROM targets WHERE isfinite(y)) USING (target)
    GROUP BY target
)
SELECT target, n, baseline, n * mse AS sse, mse, sqrt(mse) AS rmse FROM spreads
