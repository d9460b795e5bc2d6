SELECT model_name, regionidzip, count(*) AS n, avg(estimate - tax_value) AS mean_residual,
    sqrt(avg((estimate - tax_value) ^ 2)) AS rmse
FROM $scored_valuations LEFT JOIN properties_2017 USING (parcelid)
GROUP BY ALL
