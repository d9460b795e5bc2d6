-- Each valuation that has an estimate and an actual value, once.
SELECT DISTINCT *
FROM valuations
WHERE isfinite(tax_value) AND isfinite(estimate)
