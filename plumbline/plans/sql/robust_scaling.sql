SELECT parcelid,
    max(scaled) FILTER (feature = 'calculatedfinishedsquarefeet') AS area_scaled,
    max(scaled) FILTER (feature = 'taxvaluedollarcnt') AS tax_value_scaled,
    max(scaled) FILTER (feature = 'lotsizesquarefeet') AS lot_scaled,
    max(scaled) FILTER (feature = 'poolcnt') AS pool_scaled
FROM properties_2017
LEFT JOIN (FROM $linearly_scaled_roll WHERE scaler = 'robust') USING (parcelid)
GROUP BY parcelid
