-- Each line of the earlier extracts with its kind and its fields as numbers.
WITH trimmed AS (
    SELECT *, list_transform(
        string_split(line_text, ','),
        lambda field: regexp_replace(trim(field, ' '), '(?s)\A"(.*)"\z', '\1')
    ) AS fields
    FROM cache_lines
)
SELECT file_name, line_no,
    list_transform(fields, lambda field: try_cast(nullif(field, 'NaN') AS DOUBLE)) AS numbers,
    CASE
        WHEN line_text = '' THEN 'empty'
        WHEN line_text = 'bedrooms,bathrooms,area,tax_value,year_built,taxamount,fips' THEN 'header'
        WHEN len(fields) = 7 AND list_bool_and(list_transform(fields, lambda field:
            field IN ('', 'NA', 'NaN', 'NULL')
            OR regexp_full_match(field, '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                AND coalesce(isfinite(try_cast(field AS DOUBLE)), false)
        )) THEN 'good'
        ELSE 'bad'
    END AS kind
FROM trimmed
