SELECT model_name, scored_at::DATE AS scored_on, count(*) AS n,
    avg(estimate - tax_value) AS mean_residual, sqrt(avg((estimate - tax_value) ^ 2)) AS rmse,
    stddev_pop(tax_value) AS baseline_rmse
FROM $scored_valuations
WHERE scored_at IS NOT NULL
GROUP BY ALL
