WITH centered AS (
    SELECT count(*) OVER () AS n, avg(total_bill) OVER () AS mean_x, avg(tip) OVER () AS mean_y,
        min(total_bill) OVER () < max(total_bill) OVER () AS varies,
        if(varies, total_bill - mean_x, 0) AS x,
        if(min(tip) OVER () < max(tip) OVER (), tip - mean_y, 0) AS y
    FROM tips
    WHERE isfinite(total_bill) AND isfinite(tip)
),
sums AS (
    SELECT *, if(varies, sum(x * x) OVER (), 1) AS sxx, sum(x * y) OVER () AS sxy FROM centered
),
placed AS (
    SELECT *, sxy / sxx AS slope, slope * x - y AS residual,
        residual / (1 - 1 / n - x * x / sxx) AS held_out, n - 1 - varies::INT AS degrees
    FROM sums
),
-- Each coefficient is a weighted sum of the tips, with these weights.
weighted AS (
    SELECT *, 'intercept' AS term, mean_y - slope * mean_x AS value,
        1 / n - mean_x * x / sxx AS weight
    FROM placed
    UNION ALL
    SELECT *, 'total_bill', slope, if(varies, x / sxx, NULL) FROM placed
),
estimates AS (
    SELECT term, max(value) AS coefficient,
        sqrt(sum(weight * weight) * sum(residual * residual) / max(degrees)) AS classical,
        sqrt(sum((weight * held_out) ^ 2)) AS robust
    FROM weighted
    WHERE degrees > 0
    GROUP BY term
)
SELECT errors, term, (SELECT count(*) FROM centered) AS n, coefficient,
    if(errors = 'robust', robust, classical) AS std_error,
    coefficient / nullif(std_error, 0) AS t_stat
FROM (VALUES ('classical', 'intercept'), ('classical', 'total_bill'),
        ('robust', 'intercept'), ('robust', 'total_bill')) AS listed (errors, term)
    LEFT JOIN estimates USING (term)
