SELECT numbers[1] AS bedrooms, numbers[2] AS bathrooms, numbers[3] AS area,
    numbers[4] AS tax_value, numbers[5] AS year_built, numbers[6] AS taxamount, numbers[7] AS fips
FROM $classified_lines
WHERE kind = 'good'
