SELECT cat_feature, quant_feature, cat_value,
    least(floor(25 * (v - lo) / (hi - lo)), 24)::INT AS bin, count(*) AS n
FROM $roll_pairs
GROUP BY ALL
