WITH fitted AS (
    SELECT *, min(total_bill) OVER () AS lo, max(total_bill) OVER () AS hi
    FROM $tip_prediction_table
)
SELECT if(lo = hi, 5, least(floor(10 * (total_bill - lo) / (hi - lo)), 9))::INT AS bin,
    count(*) AS n, avg(total_bill) AS mean_total_bill, avg(tip) AS mean_tip,
    avg(yhat) AS mean_yhat, avg(yhat_baseline) AS baseline
FROM fitted
GROUP BY ALL
