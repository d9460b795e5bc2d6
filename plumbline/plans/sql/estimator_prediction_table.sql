WITH moments AS (
    SELECT vehicle_id, displ, hwy, avg(displ) OVER () AS mean_x, avg(hwy) OVER () AS mean_y,
        if(min(displ) OVER () < max(displ) OVER (), var_pop(displ) OVER (), NULL) AS var_x,
        covar_pop(displ, hwy) OVER () AS cov
    FROM vehicles
    WHERE isfinite(displ) AND hwy IS NOT NULL
),
weighted AS (
    SELECT *, unnest(['ols', 'lasso', 'tweedie']) AS estimator,
        unnest([cov / var_x, sign(cov) * greatest(abs(cov) - 1, 0) / var_x, cov / (var_x + 1)]) AS w
    FROM moments
)
SELECT vehicle_id, estimator, mean_y + coalesce(w, 0) * (displ - mean_x) AS yhat,
    mean_y AS yhat_baseline, yhat - hwy AS residual, mean_y - hwy AS residual_baseline
FROM weighted
