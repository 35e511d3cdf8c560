-- Each null in a required field of the outbox.
SELECT outbox_id, column_name, ride_id, event_time
FROM (
    UNPIVOT (SELECT outbox_id, COLUMNS(* EXCLUDE (outbox_id, rating)) IS NULL FROM ride_outbox)
    ON COLUMNS(* EXCLUDE (outbox_id)) INTO NAME column_name VALUE is_missing
) JOIN ride_outbox USING (outbox_id)
WHERE is_missing
