SELECT parcelid, feature, if(isfinite(v), v, NULL) AS feature_value,
    if(isfinite(appraised_value), appraised_value, NULL) AS appraised_value
FROM appraisals
UNPIVOT INCLUDE NULLS (v FOR feature IN (COLUMNS(* EXCLUDE (parcelid, appraised_value))))
WHERE feature IN (SELECT feature FROM $f_scores WHERE score_rank <= 3)
