-- The appraisals' numeric columns, numbered in table order from 0.
SELECT if(i = 0, 'appraised_value', printf('m%02d', i)) AS feature, i AS ordinal
FROM range(41) AS numbers(i)
