SELECT parcelid, propertylandusetypeid, bedroomcnt, bathroomcnt, calculatedfinishedsquarefeet,
    taxvaluedollarcnt, yearbuilt, taxamount, fips, revision_id
FROM $stack_roll_and_revisions
QUALIFY is_deleted IS NOT TRUE AND 1 = row_number() OVER (
    PARTITION BY parcelid ORDER BY revised_at DESC NULLS LAST, revision_id DESC
)
