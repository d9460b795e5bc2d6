WITH present AS (
    SELECT district_id, feature, v, list_position(
        ['fertility', 'agriculture', 'examination', 'education', 'catholic', 'infant_mortality'],
        feature
    ) AS ordinal
    FROM districts UNPIVOT (v FOR feature IN (COLUMNS(* EXCLUDE district_id)))
    WHERE isfinite(v)
),
edges AS (
    SELECT feature, min(v) AS lo, max(v) AS hi
    FROM present
    GROUP BY feature
    HAVING count(DISTINCT v) > 8
),
binned AS (
    SELECT *, least(floor(10 * (v - lo) / (hi - lo)), 9)::INT AS bin
    FROM present JOIN edges USING (feature)
)
SELECT x.feature AS x_feature, y.feature AS y_feature, x.bin AS x_bin, y.bin AS y_bin, count(*) AS n
FROM binned x JOIN binned y USING (district_id)
WHERE x.ordinal <= y.ordinal
GROUP BY ALL
