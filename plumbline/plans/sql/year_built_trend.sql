-- Modified Gram-Schmidt on the columns 1 to 6 (the terms) and 7 (the value). Powers are taken of
-- the distance from the median year. Rows of weight 0 say how much of each raw term a column holds,
-- so the steps that leave only the residual in column 7 leave the negated coefficients there.
WITH RECURSIVE parcels AS (
    SELECT row_number() OVER () AS i, calculatedfinishedsquarefeet AS area, taxvaluedollarcnt AS y,
        median(yearbuilt) OVER () AS origin, yearbuilt - origin AS t
    FROM $finite_roll
    WHERE calculatedfinishedsquarefeet + taxvaluedollarcnt + yearbuilt IS NOT NULL
),
shift AS (
    SELECT count(*) AS n, -min(origin) AS s FROM parcels
),
start AS (
    SELECT i, 1 AS weight, [1, area, t, t ^ 2, t ^ 3, t ^ 4, y] AS v FROM parcels
    UNION ALL
    SELECT -unnest(range(1, 7)), 0, unnest([
        [1, 0, s, s ^ 2, s ^ 3, s ^ 4, 0],
        [0, 1, 0, 0, 0, 0, 0],
        [0, 0, 1, 2 * s, 3 * s ^ 2, 4 * s ^ 3, 0],
        [0, 0, 0, 1, 3 * s, 6 * s ^ 2, 0],
        [0, 0, 0, 0, 1, 4 * s, 0],
        [0, 0, 0, 0, 0, 1, 0]
    ])
    FROM shift
),
swept AS (
    SELECT 1 AS step, i, weight, unnest(range(1, 8)) AS j, unnest(v) AS v FROM start
    UNION ALL
    SELECT step + 1, i, weight, j,
        v - q * sum(weight * q * v) OVER own / nullif(sum(weight * q * q) OVER own, 0)
    FROM (SELECT *, arg_min(v, j) OVER (PARTITION BY i) AS q FROM swept)
    WHERE j > step
    WINDOW own AS (PARTITION BY j)
),
sizes AS (
    SELECT step, j, sum(weight * v * v) AS squares FROM swept GROUP BY ALL
),
whole AS (
    SELECT n, max(left_over.squares) FILTER (j = 7) / nullif(n - 6, 0) AS variance,
        n > 6 AND count(*) FILTER (j < 7 AND left_over.squares > 1e-22 * raw.squares) = 6
            AS is_fitted
    FROM shift, sizes left_over JOIN sizes raw USING (j)
    WHERE left_over.step = j AND raw.step = 1
    GROUP BY n
),
estimates AS (
    SELECT -i AS ordinal, -max(v) FILTER (j = 7) AS coefficient,
        sum(v * v / nullif(squares, 0)) FILTER (j < 7) AS inflation
    FROM swept JOIN sizes USING (step, j)
    WHERE weight = 0 AND step = j
    GROUP BY i
),
gains AS (
    SELECT step AS ordinal, sum(q.v * y.v) ^ 2 / nullif(sum(q.v * q.v), 0) AS ess_added
    FROM swept q JOIN swept y USING (step, i, weight)
    WHERE weight = 1 AND q.j = step AND y.j = 7 AND step BETWEEN 2 AND 6
    GROUP BY step
),
statistics AS (
    SELECT ordinal, coefficient, sqrt(inflation * (SELECT variance FROM whole)) AS std_error,
        ess_added, ess_added / (SELECT nullif(variance, 0) FROM whole) AS f_added
    FROM estimates LEFT JOIN gains USING (ordinal)
    WHERE (SELECT is_fitted FROM whole)
)
SELECT ['intercept', 'area', 'year', 'year^2', 'year^3', 'year^4'][ordinal] AS term,
    ordinal::INT AS ordinal, (SELECT n FROM shift) AS n, coefficient, std_error, ess_added, f_added
FROM range(1, 7) AS terms(ordinal) LEFT JOIN statistics USING (ordinal)
