-- The normal probability below z is 1/2 + sign(z) * exp(-z^2/2) / 2 * the sum of (z^2/2)^a
-- / gamma(a+1) over a = 1/2, 3/2 and so on. Normal scores come from Newton steps on that series.
WITH RECURSIVE parcels AS (
    SELECT parcelid, assessmentyear < 2017 AS is_train, calculatedfinishedsquarefeet AS area,
        taxvaluedollarcnt AS y, tax_value_scaled AS u
    FROM $finite_roll JOIN $quantile_uniform_scaling USING (parcelid)
),
train AS (
    SELECT list(y ORDER BY y) AS ys, count(*) - 1 AS last, greatest(least(999, last), 1) AS steps
    FROM parcels
    WHERE is_train AND y IS NOT NULL
),
knots AS (
    SELECT unnest(range(steps + 1)) AS j, unnest(list_transform(range(steps + 1), lambda k:
        ys[k * last // steps + 1] + k * last % steps / steps
            * (ys[least(k * last // steps + 1, last) + 1] - ys[k * last // steps + 1])
    )) AS knot
    FROM train
),
scores AS (
    SELECT DISTINCT 0 AS step, u, 4.91 * (u ^ 0.14 - (1 - u) ^ 0.14) AS z
    FROM parcels
    WHERE u BETWEEN 1e-8 AND 1 - 1e-8
    UNION ALL
    SELECT step + 1, u, z + sqrt(2 * pi()) * ((u - 0.5) * exp(z * z / 2) - sign(z) / 2
        * list_sum(list_transform(range(70), lambda k: (z * z / 2) ^ (k + 0.5) / gamma(k + 1.5))))
    FROM scores
    WHERE step < if(abs(z) < 3, 4, 14)
),
scaled AS (
    SELECT parcelid, is_train, area, unnest(['uniform', 'normal']) AS scaler,
        unnest([u, if(abs(z) < 5.199338, z, sign(u - 0.5) * 5.199338)]) AS s
    FROM parcels
    LEFT JOIN (SELECT u, arg_max(z, step) AS z FROM scores GROUP BY u) USING (u)
),
lines AS (
    SELECT scaler, if(min(area) < max(area), regr_slope(s, area), 0) AS slope,
        avg(s) - slope * avg(area) AS intercept
    FROM scaled
    WHERE is_train AND area + s IS NOT NULL
    GROUP BY scaler
),
inputs AS (
    SELECT parcelid, scaler, unnest(['restored', 'yhat']) AS output,
        unnest([s, intercept + slope * area]) AS z
    FROM scaled LEFT JOIN lines USING (scaler)
),
places AS (
    SELECT parcelid, scaler, output, (SELECT steps FROM train) * CASE
        WHEN z IS NULL THEN NULL
        WHEN scaler = 'uniform' OR abs(z) >= 5.199338 THEN greatest(0, least(z, 1))
        ELSE 0.5 + sign(z) * exp(-z * z / 2) / 2 * list_sum(
            list_transform(range(70), lambda k: (z * z / 2) ^ (k + 0.5) / gamma(k + 1.5))
        )
    END AS place
    FROM inputs
),
dollars AS (
    SELECT parcelid, scaler, output,
        low.knot + coalesce(high.knot - low.knot, 0) * (place - low.j) AS amount
    FROM places
    LEFT JOIN knots low ON low.j = floor(place)
    LEFT JOIN knots high ON high.j = low.j + 1
)
SELECT parcelid, scaler, max(amount) FILTER (output = 'restored') AS restored,
    max(amount) FILTER (output = 'yhat') AS yhat
FROM dollars
GROUP BY ALL
