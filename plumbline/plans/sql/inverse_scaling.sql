SELECT parcelid, scaler, scaled, v AS restored
FROM (SELECT parcelid, unnest(['min_max', 'standard', 'robust']) AS scaler FROM properties_2017)
LEFT JOIN (FROM $linearly_scaled_roll WHERE feature = 'calculatedfinishedsquarefeet')
    USING (parcelid, scaler)
