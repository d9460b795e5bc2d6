FROM $finite_roll
UNION ALL BY NAME
FROM $finite_revisions
