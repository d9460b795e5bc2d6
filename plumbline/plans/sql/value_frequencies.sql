WITH cells AS (
    SELECT column_name, v + 0.0 AS number_value, NULL AS text_value
    FROM (
        SELECT * EXCLUDE (parcelid, propertylandusetypeid, regionidzip, propertyzoningdesc)
        FROM $finite_roll
    ) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'propertyzoningdesc', NULL, propertyzoningdesc FROM properties_2017
)
SELECT *, rank() OVER (PARTITION BY column_name ORDER BY n DESC) AS frequency_rank
FROM (SELECT *, count(*) AS n FROM cells GROUP BY ALL)
