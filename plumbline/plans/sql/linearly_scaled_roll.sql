-- Every finite feature value under each of the three linear scalers, learned on the train rows.
WITH fitted AS (
    SELECT feature, unnest([
        {scaler: 'min_max', center: min(v), spread: max(v) - min(v)},
        {scaler: 'standard', center: avg(v), spread: if(min(v) < max(v), stddev_pop(v), 0)},
        {scaler: 'robust', center: median(v),
            spread: quantile_cont(v, 0.75) - quantile_cont(v, 0.25)}
    ], recursive := true)
    FROM $roll_values
    WHERE is_train
    GROUP BY feature
)
SELECT parcelid, feature, scaler, v, (v - center) / if(spread = 0, 1, spread) AS scaled
FROM $roll_values JOIN fitted USING (feature)
