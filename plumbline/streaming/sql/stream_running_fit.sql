SELECT restaurant_id, count(*) AS n, avg(tip) AS mean_tip,
    if(min(total_bill) < max(total_bill), regr_slope(tip, total_bill), 0) AS slope,
    mean_tip - slope * avg(total_bill) AS intercept,
    if(min(total_bill) < max(total_bill) AND min(tip) < max(tip), corr(tip, total_bill) ^ 2, NULL)
        AS r2
FROM tips
WHERE isfinite(total_bill) AND isfinite(tip)
GROUP BY restaurant_id
