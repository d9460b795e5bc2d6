WITH usable AS (
    SELECT displ AS x, hwy::DOUBLE AS y,
        if(min(displ) OVER () = max(displ) OVER (), 0.5, 0)::DOUBLE AS x_margin,
        if(min(hwy) OVER () = max(hwy) OVER (), 0.5, 0)::DOUBLE AS y_margin
    FROM vehicles
    WHERE isfinite(displ) AND hwy IS NOT NULL
),
edges AS (
    SELECT x, y, min(x) OVER () - x_margin AS x_lo, max(x) OVER () + x_margin AS x_hi,
        min(y) OVER () - y_margin AS y_lo, max(y) OVER () + y_margin AS y_hi
    FROM usable
)
SELECT least(floor(25 * (x - x_lo) / (x_hi - x_lo)), 24)::INT AS x_bin,
    least(floor(25 * (y - y_lo) / (y_hi - y_lo)), 24)::INT AS y_bin,
    min(x_lo) + x_bin * min(x_hi - x_lo) / 25 AS x_low,
    min(y_lo) + y_bin * min(y_hi - y_lo) / 25 AS y_low,
    count(*) AS n
FROM edges
GROUP BY x_bin, y_bin
