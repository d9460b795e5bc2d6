WITH homes AS $acquire_homes,
present AS (FROM homes UNPIVOT (v FOR column_name IN (COLUMNS(* EXCLUDE parcelid))))
SELECT column_name, ordinal::INT AS ordinal, 'double' AS data_type,
    (SELECT count(*) FROM homes) AS n_rows, count(v) AS n_present,
    avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min_value,
    quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3,
    max(v) AS max_value, max(v) - min(v) AS value_range
FROM unnest(['bedrooms', 'bathrooms', 'area', 'tax_value', 'year_built', 'taxamount', 'fips'])
    WITH ORDINALITY AS listed(column_name, ordinal)
LEFT JOIN present USING (column_name)
GROUP BY column_name, listed.ordinal
