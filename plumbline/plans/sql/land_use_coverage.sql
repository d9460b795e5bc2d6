SELECT p.propertylandusetypeid, propertylandusedesc,
    u.propertylandusetypeid IS NOT NULL AS is_listed,
    coalesce(
        propertylandusedesc IN ('Single Family Residential', 'Inferred Single Family Residential'),
        false
    ) AS is_home,
    count(*) AS n_parcels
FROM properties_2017 p LEFT JOIN propertylandusetype u USING (propertylandusetypeid)
GROUP BY ALL
