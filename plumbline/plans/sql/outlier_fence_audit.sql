WITH RECURSIVE entering AS (
    SELECT 1 AS step,
        [bedroomcnt, bathroomcnt, calculatedfinishedsquarefeet, taxvaluedollarcnt, taxamount]
            AS measures
    FROM $finite_roll
    UNION ALL
    SELECT step + 1, measures
    FROM entering JOIN (
        SELECT step, quantile_cont(measures[step], 0.25) AS q1,
            quantile_cont(measures[step], 0.75) AS q3
        FROM entering
        GROUP BY step
    ) USING (step)
    WHERE measures[step] > q1 - 1.5 * (q3 - q1) AND measures[step] < q3 + 1.5 * (q3 - q1)
),
checked AS (SELECT step, measures, measures[step] AS v FROM entering),
fences AS (
    SELECT step, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM checked
    GROUP BY step
)
SELECT step::INT AS round_no, column_name, count(measures) AS n_in,
    q1, q3, lower_fence, upper_fence,
    count(measures) FILTER (v IS NULL) AS n_missing,
    count(*) FILTER (v <= lower_fence) AS n_low,
    count(*) FILTER (v > lower_fence AND v >= upper_fence) AS n_high,
    count(*) FILTER (v > lower_fence AND v < upper_fence) AS n_kept
FROM unnest([
    'bedroomcnt', 'bathroomcnt', 'calculatedfinishedsquarefeet', 'taxvaluedollarcnt', 'taxamount'
]) WITH ORDINALITY AS listed(column_name, step)
LEFT JOIN fences USING (step)
LEFT JOIN checked USING (step)
GROUP BY ALL
