-- The topic, parsed.
WITH bronze AS ($bronze_envelope)
SELECT * FROM ($parsed_bronze)
