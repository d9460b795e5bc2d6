WITH present AS (
    SELECT column_name, count(*) AS n_present,
        count(DISTINCT if(v = '-0.0' AND column_name <> 'propertyzoningdesc', '0.0', v))
            AS n_distinct
    FROM (SELECT COLUMNS(*)::VARCHAR FROM $finite_roll) UNPIVOT (v FOR column_name IN (COLUMNS(*)))
    GROUP BY column_name
),
layout AS (
    SELECT column_name, (row_number() OVER ())::INT AS ordinal,
        CASE column_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
            ELSE lower(column_type) END AS data_type,
        (SELECT count(*) FROM properties_2017) AS n_rows, (count(*) OVER ())::INT AS n_columns
    FROM (DESCRIBE properties_2017)
)
SELECT layout.*, n_rows - coalesce(n_present, 0) AS n_missing,
    coalesce(n_present, 0) AS n_present, coalesce(n_distinct, 0) AS n_distinct
FROM layout LEFT JOIN present USING (column_name)
