-- Each event of the topic as its earliest valid message told it.
WITH ride_payloads AS ($bronze_envelope)
SELECT * FROM ($silver_replay)
