WITH present AS (
    SELECT parcelid, feature, v + 0.0 AS v FROM $appraisal_values
),
ranked AS (
    SELECT feature, v, row_number() OVER (PARTITION BY feature ORDER BY v) - 1 AS place
    FROM present
),
wanted AS (
    SELECT feature, count(*) - 1 AS last_place, greatest(least(1000, count(*)) - 1, 1) AS steps,
        unnest(range(least(1000, count(*)))) AS j
    FROM ranked
    GROUP BY feature
),
knots AS (
    SELECT w.feature, a.v + (b.v - a.v) * (j * last_place % steps / steps) AS knot,
        min(j / steps) AS first_p, avg(j / steps) AS mean_p, max(j / steps) AS last_p
    FROM wanted w
    JOIN ranked a ON a.feature = w.feature AND a.place = j * last_place // steps
    JOIN ranked b ON b.feature = w.feature AND b.place = least(a.place + 1, last_place)
    GROUP BY ALL
),
segments AS (
    SELECT *, lead(knot) OVER ordered AS next_knot, lead(first_p) OVER ordered AS next_p
    FROM knots
    WINDOW ordered AS (PARTITION BY feature ORDER BY knot)
),
shares AS (
    SELECT parcelid, p.feature, CASE
        WHEN v = knot AND first_p = 0 THEN 0
        WHEN next_knot IS NULL THEN 1
        WHEN v = knot THEN mean_p
        ELSE last_p + (v - knot) / (next_knot - knot) * (next_p - last_p)
    END AS share
    FROM present p ASOF JOIN segments s ON p.feature = s.feature AND p.v >= s.knot
),
cells AS (
    SELECT parcelid, printf('m%02d', unnest(range(1, 41))) AS feature FROM appraisals
)
SELECT parcelid, feature, share
FROM cells LEFT JOIN shares USING (parcelid, feature)
