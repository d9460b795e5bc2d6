-- The revisions, with NaN and the infinities as null.
SELECT revision_id, parcelid, revised_at, received_at, is_deleted, propertylandusetypeid,
    if(isfinite(bedroomcnt), bedroomcnt, NULL) AS bedroomcnt,
    if(isfinite(bathroomcnt), bathroomcnt, NULL) AS bathroomcnt,
    if(isfinite(calculatedfinishedsquarefeet), calculatedfinishedsquarefeet, NULL)
        AS calculatedfinishedsquarefeet,
    if(isfinite(taxvaluedollarcnt), taxvaluedollarcnt, NULL) AS taxvaluedollarcnt,
    if(isfinite(yearbuilt), yearbuilt, NULL) AS yearbuilt,
    if(isfinite(taxamount), taxamount, NULL) AS taxamount,
    if(isfinite(fips), fips, NULL) AS fips
FROM property_revisions
