SELECT metric, model_error, baseline_error,
    coalesce(baseline_error - model_error > 1e-9 * baseline_error, false) AS better_than_baseline,
    1 - sse / nullif(tss, 0) AS r2
FROM (
    SELECT *, unnest(['SSE', 'MSE', 'RMSE']) AS metric,
        unnest([sse, sse / n, sqrt(sse / n)]) AS model_error,
        unnest([tss, tss / n, sqrt(tss / n)]) AS baseline_error
    FROM $tip_error_sums
)
