SELECT parcelid,
    max(scaled) FILTER (feature = 'calculatedfinishedsquarefeet') AS area_scaled,
    max(scaled) FILTER (feature = 'taxvaluedollarcnt') AS tax_value_scaled,
    max(scaled) FILTER (feature = 'poolcnt') AS pool_scaled,
    max(2 * scaled - 1) FILTER (feature = 'lotsizesquarefeet') AS lot_scaled
FROM properties_2017
LEFT JOIN (FROM $linearly_scaled_roll WHERE scaler = 'min_max') USING (parcelid)
GROUP BY parcelid
