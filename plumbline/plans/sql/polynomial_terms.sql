SELECT parcelid, 1::DOUBLE AS bias,
    bedroomcnt AS bedrooms, bathroomcnt AS bathrooms, calculatedfinishedsquarefeet AS area,
    bedrooms * bedrooms AS bedrooms_sq, bedrooms * bathrooms AS bedrooms_bathrooms,
    bedrooms * area AS bedrooms_area, bathrooms * bathrooms AS bathrooms_sq,
    bathrooms * area AS bathrooms_area, area * area AS area_sq
FROM $finite_roll
