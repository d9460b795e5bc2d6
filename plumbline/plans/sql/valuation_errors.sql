WITH centered AS (
    SELECT model_name, tax_value AS y, estimate AS yhat,
        avg(tax_value) OVER (PARTITION BY model_name) AS mean_y
    FROM $scored_valuations
),
sums AS (
    SELECT model_name, count(*) AS n, sum((yhat - y) ^ 2) AS sse, sse / n AS mse, sqrt(mse) AS rmse,
        sum((yhat - mean_y) ^ 2) AS ess, if(min(y) < max(y), sum((y - mean_y) ^ 2), 0) AS tss,
        ess / nullif(tss, 0) AS r2_explained, 1 - sse / nullif(tss, 0) AS r2_standard,
        1 - n * var_pop(y - yhat) / nullif(tss, 0) AS explained_variance
    FROM centered
    GROUP BY model_name
)
SELECT * REPLACE (
    if(abs(r2_explained) <= 1e-9, 0, r2_explained) AS r2_explained,
    if(abs(r2_standard) <= 1e-9, 0, r2_standard) AS r2_standard,
    if(abs(explained_variance) <= 1e-9, 0, explained_variance) AS explained_variance
)
FROM sums
