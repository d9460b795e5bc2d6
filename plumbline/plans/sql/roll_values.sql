-- One row per parcel and feature that has a finite value.
SELECT parcelid, is_train, feature, v + 0.0 AS v
FROM (
    SELECT * EXCLUDE (propertylandusetypeid, regionidzip, propertyzoningdesc),
        coalesce(assessmentyear < 2017, false) AS is_train
    FROM $finite_roll
) UNPIVOT (v FOR feature IN (COLUMNS(* EXCLUDE (parcelid, is_train))))
