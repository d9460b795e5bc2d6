WITH fit AS (
    SELECT if(min(x) < max(x), regr_slope(y, x), 0) AS slope, avg(y) - slope * avg(x) AS intercept,
        quantile_cont(y, 0.25) AS q1, quantile_cont(y, 0.75) AS q3
    FROM (SELECT calculatedfinishedsquarefeet AS x, taxvaluedollarcnt AS y FROM properties_2017)
    WHERE isfinite(x) AND isfinite(y)
)
SELECT DISTINCT revision_id, parcelid,
    (SELECT intercept FROM fit) + (SELECT slope FROM fit) * calculatedfinishedsquarefeet AS yhat,
    (SELECT intercept FROM fit) + (SELECT slope FROM fit) * calculatedfinishedsquarefeet
        - taxvaluedollarcnt AS residual,
    taxvaluedollarcnt <= (SELECT q1 - 1.5 * (q3 - q1) FROM fit)
        OR taxvaluedollarcnt >= (SELECT q3 + 1.5 * (q3 - q1) FROM fit) AS is_outlier
FROM $finite_revisions
WHERE NOT is_deleted
