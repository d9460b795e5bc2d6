WITH RECURSIVE survivors AS (
    SELECT 1 AS step, [bedrooms, bathrooms, area, tax_value, taxamount] AS measures
    FROM $acquire_homes
    UNION ALL
    SELECT step + 1, measures
    FROM survivors JOIN (
        SELECT step, quantile_cont(measures[step], 0.25) AS q1,
            quantile_cont(measures[step], 0.75) AS q3
        FROM survivors
        GROUP BY step
    ) USING (step)
    WHERE measures[step] > q1 - 1.5 * (q3 - q1) AND measures[step] < q3 + 1.5 * (q3 - q1)
),
boxes AS (
    SELECT *, unnest(['bedrooms', 'bathrooms', 'area', 'tax_value', 'taxamount']) AS feature,
        unnest(range(1, 6)) AS place
    FROM (VALUES ('before', 1), ('after', 6)) AS stages(stage, step)
),
shown AS (SELECT stage, feature, measures[place] AS v FROM boxes LEFT JOIN survivors USING (step)),
quartiles AS (
    SELECT stage, feature, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
        quantile_cont(v, 0.75) AS q3, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi
    FROM shown
    GROUP BY stage, feature
)
SELECT stage, feature, count(v) AS n, q1, median, q3,
    min(v) FILTER (v >= lo) AS whisker_low, max(v) FILTER (v <= hi) AS whisker_high,
    count(*) FILTER (v < lo) AS n_low, count(*) FILTER (v > hi) AS n_high
FROM quartiles JOIN shown USING (stage, feature)
GROUP BY ALL
