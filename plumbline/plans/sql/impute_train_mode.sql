WITH modes AS (
    SELECT feature, first(v ORDER BY n DESC, v) AS mode
    FROM (SELECT feature, v, count(*) AS n FROM $roll_values WHERE is_train GROUP BY ALL)
    GROUP BY feature
),
filled AS (
    SELECT parcelid,
        coalesce(yearbuilt, (SELECT mode FROM modes WHERE feature = 'yearbuilt')) AS yearbuilt,
        coalesce(garagecarcnt, (SELECT mode FROM modes WHERE feature = 'garagecarcnt'))
            AS garagecarcnt,
        coalesce(lotsizesquarefeet, (SELECT mode FROM modes WHERE feature = 'lotsizesquarefeet'))
            AS lotsizesquarefeet,
        coalesce(propertyzoningdesc, (
            SELECT propertyzoningdesc FROM properties_2017
            WHERE assessmentyear < 2017 AND propertyzoningdesc IS NOT NULL
            GROUP BY propertyzoningdesc ORDER BY count(*) DESC, propertyzoningdesc LIMIT 1
        )) AS propertyzoningdesc,
        list_count([r.yearbuilt, r.garagecarcnt, r.lotsizesquarefeet, length(r.propertyzoningdesc)])
            AS n_before
    FROM $finite_roll r
)
SELECT * EXCLUDE n_before,
    (list_count([yearbuilt, garagecarcnt, lotsizesquarefeet, length(propertyzoningdesc)])
        - n_before)::INT AS n_filled
FROM filled
