SELECT valuation_id, model_name,
    (row_number() OVER (
        PARTITION BY model_name ORDER BY abs(estimate - tax_value) DESC, valuation_id
    ))::INT AS error_rank,
    parcelid, tax_value, estimate, estimate - tax_value AS residual
FROM $scored_valuations
QUALIFY error_rank <= 100
