-- The daily cancellation rate over the topic's events.
WITH ride_events AS (SELECT * EXCLUDE (year, month, day) FROM ($topic_to_silver))
SELECT * FROM ($daily_cancellation_rate)
