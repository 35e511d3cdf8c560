-- Bronze, parsed.
WITH bronze AS (SELECT * FROM ride_payloads)
SELECT * FROM ($parsed_bronze)
