-- The week around the turn of the year.
SELECT * FROM ($event_date_parts)
WHERE make_date(year, month, day) BETWEEN DATE '2025-12-29' AND DATE '2026-01-04'
