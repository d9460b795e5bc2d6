SELECT model_name, n, rmse, tss AS baseline_sse, tss / n AS baseline_mse,
    sqrt(baseline_mse) AS baseline_rmse,
    CASE
        WHEN abs(rmse - baseline_rmse) <= 1e-9 * greatest(rmse, baseline_rmse)
            THEN 'Same as baseline'
        WHEN rmse < baseline_rmse THEN 'Better than baseline'
        ELSE 'Worse than baseline'
    END AS verdict,
    verdict = 'Better than baseline' AS is_better
FROM $valuation_errors
