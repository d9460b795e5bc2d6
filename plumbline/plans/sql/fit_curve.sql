WITH fitted AS (
    SELECT *, min(displ) OVER () AS lo, max(displ) OVER () AS hi
    FROM $estimator_prediction_table JOIN vehicles USING (vehicle_id)
    WHERE estimator = 'ols'
)
SELECT if(lo = hi, 5, least(floor(10 * (displ - lo) / (hi - lo)), 9))::INT AS bin, count(*) AS n,
    avg(displ) AS mean_displ, avg(hwy) AS mean_hwy, avg(yhat) AS mean_yhat,
    avg(yhat_baseline) AS baseline
FROM fitted
GROUP BY ALL
