SELECT if(a.kind > b.kind, b.feature, a.feature) AS feature_a,
    if(a.kind > b.kind, a.feature, b.feature) AS feature_b,
    a.kind <> b.kind AS is_cat_quant, n, r
FROM $roll_correlations c
JOIN $classify_features a ON a.feature = c.feature_a
JOIN $classify_features b ON b.feature = c.feature_b
