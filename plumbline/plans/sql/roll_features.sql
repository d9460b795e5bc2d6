-- The roll's numeric columns that are not ids, numbered in table order.
SELECT feature, ordinal::INT AS ordinal
FROM unnest([
    'bedroomcnt', 'bathroomcnt', 'calculatedfinishedsquarefeet', 'taxvaluedollarcnt', 'yearbuilt',
    'taxamount', 'fips', 'lotsizesquarefeet', 'garagecarcnt', 'poolcnt', 'assessmentyear'
]) WITH ORDINALITY AS listed(feature, ordinal)
