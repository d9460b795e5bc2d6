SELECT feature, ordinal,
    if(count(DISTINCT v) <= 8, 'categorical', 'quantitative') AS kind,
    if(count(DISTINCT v) <= 8, count(DISTINCT v), NULL)::INT AS n_levels
FROM $roll_features LEFT JOIN $roll_values USING (feature)
GROUP BY feature, ordinal
