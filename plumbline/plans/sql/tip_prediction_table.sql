WITH fitted AS (
    SELECT bill_id, total_bill, tip, avg(total_bill) OVER () AS mean_bill,
        avg(tip) OVER () AS mean_tip,
        if(min(total_bill) OVER () < max(total_bill) OVER (),
            regr_slope(tip, total_bill) OVER (), 0) AS slope
    FROM tips
    WHERE isfinite(total_bill) AND isfinite(tip)
)
SELECT bill_id, total_bill, tip,
    mean_tip + slope * (total_bill - mean_bill) AS yhat, mean_tip AS yhat_baseline,
    yhat - tip AS residual, residual * residual AS residual_sq,
    mean_tip - tip AS residual_baseline,
    residual_baseline * residual_baseline AS residual_baseline_sq
FROM fitted
