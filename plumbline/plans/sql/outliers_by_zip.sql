WITH RECURSIVE survivors AS (
    SELECT 1 AS step, parcelid, regionidzip,
        [calculatedfinishedsquarefeet, taxvaluedollarcnt] AS measures
    FROM $finite_roll
    UNION ALL
    SELECT step + 1, parcelid, regionidzip, measures
    FROM survivors JOIN (
        SELECT regionidzip AS area_code, quantile_cont(measures[step], 0.25) AS q1,
            quantile_cont(measures[step], 0.75) AS q3
        FROM survivors
        GROUP BY regionidzip
    ) ON regionidzip IS NOT DISTINCT FROM area_code
    WHERE measures[step] > q1 - 1.5 * (q3 - q1) AND measures[step] < q3 + 1.5 * (q3 - q1)
)
SELECT parcelid, regionidzip, measures[1] AS calculatedfinishedsquarefeet,
    measures[2] AS taxvaluedollarcnt
FROM survivors
WHERE step = 3
