-- The last version of every event, stored or queued, and how it compares with the stored one.
WITH chosen AS (
    SELECT * FROM (SELECT * FROM ride_outbox UNION ALL BY NAME SELECT * FROM ride_events)
    WHERE ride_id IS NOT NULL AND status IS NOT NULL AND event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ride_id, event_time
                               ORDER BY outbox_id DESC NULLS LAST) = 1
),
latest AS ($filed_events),
previous AS (SELECT DISTINCT * FROM ($event_date_parts))
SELECT latest.*,
       CASE WHEN previous.ride_id IS NULL THEN 'inserted'
            WHEN latest IS DISTINCT FROM previous THEN 'updated'
            ELSE 'unchanged'
       END AS change_kind
FROM latest LEFT JOIN previous USING (ride_id, event_time)
