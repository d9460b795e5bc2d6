WITH fitted AS (
    SELECT displ, hwy - yhat AS e, min(displ) OVER () AS lo, max(displ) OVER () AS hi
    FROM $estimator_prediction_table JOIN vehicles USING (vehicle_id)
    WHERE estimator = 'ols'
)
SELECT if(lo = hi, 5, least(floor(10 * (displ - lo) / (hi - lo)), 9))::INT AS bin, count(*) AS n,
    avg(e) AS mean_residual, stddev_samp(e) AS std_residual,
    min(e) AS min_residual, max(e) AS max_residual
FROM fitted
GROUP BY ALL
