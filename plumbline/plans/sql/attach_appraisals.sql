SELECT parcelid, calculatedfinishedsquarefeet, taxvaluedollarcnt,
    if(isfinite(appraised_value), appraised_value, NULL) AS appraised_value,
    if(isfinite(m01), m01, NULL) AS m01, if(isfinite(m02), m02, NULL) AS m02,
    r.parcelid IS NOT NULL AS on_roll, a.parcelid IS NOT NULL AS is_appraised
FROM $finite_roll r FULL JOIN appraisals a USING (parcelid)
