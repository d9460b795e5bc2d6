WITH centered AS (
    SELECT model_name, tax_value AS y, estimate AS p, baseline_estimate AS b,
        avg(tax_value) OVER (PARTITION BY model_name) AS mean_y
    FROM $scored_valuations
    WHERE isfinite(baseline_estimate)
),
sums AS (
    SELECT model_name, count(*) AS n, if(min(y) < max(y), sum((y - mean_y) ^ 2), 0) AS tss,
        sum((p - y) ^ 2) AS sse, sum((p - mean_y) ^ 2) AS ess,
        sum((b - y) ^ 2) AS b_sse, sum((b - mean_y) ^ 2) AS b_ess
    FROM centered
    GROUP BY model_name
),
twins AS (
    SELECT model_name, unnest(['SSE', 'MSE', 'RMSE', 'ESS', 'TSS', 'R^2']) AS metric,
        unnest([sse, sse / n, sqrt(sse / n), ess, tss, ess / nullif(tss, 0)]) AS model,
        unnest([b_sse, b_sse / n, sqrt(b_sse / n), b_ess, b_ess + b_sse, b_ess / nullif(tss, 0)])
            AS baseline
    FROM sums
)
SELECT model_name, metric, model AS metric_value,
    if(metric IN ('SSE', 'MSE', 'RMSE'), model - baseline, NULL) AS error_delta
FROM twins
UNION ALL
SELECT model_name, metric || '_baseline', baseline, NULL FROM twins
