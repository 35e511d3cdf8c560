-- A full rebuild of the daily rate over the history and the outbox's new events.
WITH history AS (SELECT * FROM ride_events),
additions AS (
    SELECT * EXCLUDE (outbox_id, year, month, day, copy_count)
    FROM ($event_dedup) ANTI JOIN history USING (ride_id, event_time)
)
SELECT *,
       make_date(year, month, day) IN (SELECT timezone('UTC', event_time)::DATE FROM additions)
           AS refreshed
FROM (
    WITH ride_events AS (SELECT * FROM history UNION ALL BY NAME SELECT * FROM additions)
    SELECT * FROM ($daily_cancellation_rate)
)
