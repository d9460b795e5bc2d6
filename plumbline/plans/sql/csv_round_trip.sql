SELECT * REPLACE (
    if(isfinite(total_bill), total_bill, NULL) AS total_bill,
    if(isfinite(tip), tip, NULL) AS tip,
    nullif(sex, '') AS sex,
    nullif(smoker, '') AS smoker,
    nullif(day_name, '') AS day_name,
    nullif(meal, '') AS meal,
    nullif(remark, '') AS remark
)
FROM tips
