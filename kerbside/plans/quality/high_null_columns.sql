-- The columns that are more than a tenth null.
SELECT * FROM ($null_profile) WHERE null_pct > 10
