WITH along AS (
    SELECT unnest(['total_bill', 'tip']) AS axis, unnest([total_bill, tip]) AS v, tip - yhat AS e
    FROM $tip_prediction_table
),
edges AS (
    SELECT axis, if(min(v) = max(v), 0.5, 0) AS margin, min(v) - margin AS lo, max(v) + margin AS hi
    FROM along
    GROUP BY axis
)
SELECT axis, least(floor(10 * (v - lo) / (hi - lo)), 9)::INT AS bin, count(*) AS n,
    avg(e) AS mean_residual, stddev_samp(e) AS std_residual,
    min(e) AS min_residual, max(e) AS max_residual
FROM along JOIN edges USING (axis)
GROUP BY ALL
