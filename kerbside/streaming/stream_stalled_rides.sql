-- Unfinished rides last heard of more than two hours before the newest event.
SELECT ride_id, status AS last_status, driver_id, updated_at AS last_seen
FROM ($stream_ride_state)
WHERE NOT finished
  AND (SELECT epoch_us(max(event_time)) FROM ride_events) - epoch_us(updated_at) > 7200000000
