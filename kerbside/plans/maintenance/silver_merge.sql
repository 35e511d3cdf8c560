-- The distinct history, and the events of bronze that it lacks.
SELECT DISTINCT *, false AS inserted FROM ($event_date_parts)
UNION ALL
SELECT *, true FROM ($silver_replay) ANTI JOIN ride_events USING (ride_id, event_time)
