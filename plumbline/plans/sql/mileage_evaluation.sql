SELECT count(*) AS n,
    CASE WHEN min(displ) < max(displ) THEN regr_slope(hwy, displ) WHEN n > 0 THEN 0 END AS slope,
    avg(hwy) - slope * avg(displ) AS intercept,
    sum(residual ^ 2) AS sse, sum((yhat - yhat_baseline) ^ 2) AS ess,
    sum(residual_baseline ^ 2) AS tss,
    sse / n AS mse, sqrt(mse) AS rmse, sqrt(tss / n) AS baseline_rmse, ess / nullif(tss, 0) AS r2,
    CASE
        WHEN abs(rmse - baseline_rmse) <= 1e-9 * greatest(rmse, baseline_rmse)
            THEN 'Same as baseline'
        WHEN rmse < baseline_rmse THEN 'Better than baseline'
        WHEN rmse > baseline_rmse THEN 'Worse than baseline'
    END AS verdict
FROM $estimator_prediction_table JOIN vehicles USING (vehicle_id)
WHERE estimator = 'ols'
