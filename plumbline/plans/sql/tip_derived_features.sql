SELECT bill_id,
    if(isfinite(tip) AND isfinite(total_bill),
        round_even(tip / nullif(total_bill, 0) * 100, 0) / 100, NULL) AS tip_percentage,
    if(isfinite(total_bill),
        round_even(total_bill / nullif(guests, 0) * 100, 0) / 100, NULL) AS price_per_person,
    (smoker IS NOT DISTINCT FROM 'Yes')::INT AS is_smoker,
    (meal IS NOT DISTINCT FROM 'Dinner')::INT AS is_dinner
FROM tips
