-- One row per parcel and pair of a categorical and a quantitative feature that it has both of.
WITH kinds AS (
    SELECT *, min(v) OVER (PARTITION BY feature) AS lo, max(v) OVER (PARTITION BY feature) AS hi
    FROM $roll_values JOIN $classify_features USING (feature)
)
SELECT c.feature AS cat_feature, q.feature AS quant_feature, c.v AS cat_value, q.v, q.lo, q.hi
FROM kinds c JOIN kinds q USING (parcelid)
WHERE c.kind = 'categorical' AND q.kind = 'quantitative'
