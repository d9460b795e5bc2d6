SELECT parcelid, bedroomcnt AS bedrooms, bathroomcnt AS bathrooms,
    calculatedfinishedsquarefeet AS area, taxvaluedollarcnt AS tax_value, yearbuilt AS year_built,
    taxamount, fips
FROM $finite_roll JOIN propertylandusetype USING (propertylandusetypeid)
WHERE propertylandusedesc IN ('Single Family Residential', 'Inferred Single Family Residential')
