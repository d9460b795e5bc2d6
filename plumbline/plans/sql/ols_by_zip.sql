WITH usable AS (
    SELECT regionidzip, calculatedfinishedsquarefeet AS x, taxvaluedollarcnt AS y
    FROM properties_2017
    WHERE isfinite(x) AND isfinite(y)
),
lines AS (
    SELECT regionidzip, count(*) AS n, if(min(x) < max(x), regr_slope(y, x), 0) AS slope,
        avg(y) - slope * avg(x) AS intercept, stddev_pop(y) AS baseline_rmse
    FROM usable
    GROUP BY regionidzip
),
checked AS (
    SELECT lines.*, sqrt(avg((intercept + slope * x - y) ^ 2)) AS raw
    FROM lines JOIN usable ON lines.regionidzip IS NOT DISTINCT FROM usable.regionidzip
    GROUP BY ALL
)
SELECT regionidzip, n, slope, intercept, if(raw <= 1e-6 * baseline_rmse, 0, raw) AS rmse,
    baseline_rmse
FROM checked
