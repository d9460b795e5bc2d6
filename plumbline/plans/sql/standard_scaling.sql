SELECT parcelid, coalesce(assessmentyear < 2017, false) AS is_train,
    max(scaled) FILTER (feature = 'bedroomcnt') AS bedroomcnt,
    max(scaled) FILTER (feature = 'bathroomcnt') AS bathroomcnt,
    max(scaled) FILTER (feature = 'calculatedfinishedsquarefeet') AS calculatedfinishedsquarefeet,
    max(scaled) FILTER (feature = 'lotsizesquarefeet') AS lotsizesquarefeet,
    max(scaled) FILTER (feature = 'garagecarcnt') AS garagecarcnt,
    max(scaled) FILTER (feature = 'poolcnt') AS poolcnt
FROM properties_2017
LEFT JOIN (FROM $linearly_scaled_roll WHERE scaler = 'standard') USING (parcelid)
GROUP BY parcelid, assessmentyear
