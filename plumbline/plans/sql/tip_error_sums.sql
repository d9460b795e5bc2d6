-- The sums of squares of the tip line.
SELECT nullif(count(*), 0) AS n, sum(residual_sq) AS sse, sum((yhat - yhat_baseline) ^ 2) AS ess,
    sum(residual_baseline_sq) AS tss
FROM $tip_prediction_table
