WITH errors AS $tip_baseline_comparison,
significance AS (
    SELECT unnest(['ESS', 'TSS', 'R^2']) AS metric,
        unnest([ess, tss, ess / nullif(tss, 0)]) AS model_significance,
        unnest([0 * tss, tss, 0 * nullif(tss, 0)]) AS baseline_significance
    FROM $tip_error_sums
)
SELECT metric, model_error, model_error - baseline_error AS error_delta FROM errors
UNION ALL BY NAME
SELECT metric || '_baseline' AS metric, baseline_error FROM errors
UNION ALL BY NAME
SELECT metric, model_significance FROM significance
UNION ALL BY NAME
SELECT metric || '_baseline' AS metric, baseline_significance FROM significance
