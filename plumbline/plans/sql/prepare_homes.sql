WITH RECURSIVE survivors AS (
    SELECT 1 AS step, *,
        [bedrooms, bathrooms, area, tax_value, year_built, taxamount, fips] AS measures
    FROM $acquire_homes
    UNION ALL
    SELECT step + 1, * EXCLUDE (step, q1, q3)
    FROM survivors JOIN (
        SELECT step, quantile_cont(measures[step], 0.25) AS q1,
            quantile_cont(measures[step], 0.75) AS q3
        FROM survivors
        GROUP BY step
    ) USING (step)
    WHERE measures[step] > q1 - 1.5 * (q3 - q1) AND measures[step] < q3 + 1.5 * (q3 - q1)
)
SELECT parcelid, bedrooms, bathrooms, area, tax_value, year_built, fips,
    round_even(tax_value / nullif(2017 - year_built, 0), 0) AS yearly_tax
FROM survivors
WHERE step = 8
