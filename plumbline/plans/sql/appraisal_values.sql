-- One row per appraisal and column that has a finite value.
SELECT parcelid, feature, v
FROM appraisals UNPIVOT (v FOR feature IN (COLUMNS(* EXCLUDE parcelid)))
WHERE isfinite(v)
