WITH scales AS (
    SELECT if(assessmentyear < 2017, 'train', 'test') AS split, taxvaluedollarcnt AS actual,
        unnest(['plain', 'log']) AS model_name,
        unnest([calculatedfinishedsquarefeet, log10(calculatedfinishedsquarefeet)]) AS x,
        unnest([taxvaluedollarcnt, log10(taxvaluedollarcnt)]) AS y
    FROM $finite_roll
    WHERE assessmentyear IS NOT NULL AND calculatedfinishedsquarefeet > 0 AND taxvaluedollarcnt > 0
),
lines AS (
    SELECT model_name, if(min(x) < max(x), regr_slope(y, x), 0) AS slope,
        avg(y) - slope * avg(x) AS intercept
    FROM scales
    WHERE split = 'train'
    GROUP BY model_name
),
scored AS (
    SELECT *, intercept + slope * x AS fitted, abs(fitted - y) AS miss
    FROM scales JOIN lines USING (model_name)
)
SELECT model_name, split, count(*) AS n,
    sqrt(avg((if(model_name = 'log', 10 ^ fitted, fitted) - actual) ^ 2)) AS rmse,
    if(min(fitted) < max(fitted) AND min(miss) < max(miss), corr(fitted, miss), NULL) AS spread_r
FROM scored
GROUP BY ALL
