-- The history with the date that each event is filed under.
WITH chosen AS (SELECT * FROM ride_events)
$filed_events
