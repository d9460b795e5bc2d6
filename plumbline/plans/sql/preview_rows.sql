SELECT (row_number() OVER (ORDER BY parcelid))::INT AS row_no, *
FROM $finite_roll
QUALIFY row_no <= 5
