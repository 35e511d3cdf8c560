-- The first valid copy of each queued event.
SELECT *,
       year(timezone('UTC', event_time))::INT AS year,
       month(timezone('UTC', event_time))::INT AS month,
       day(timezone('UTC', event_time))::INT AS day,
       count(*) OVER copies AS copy_count
FROM ride_outbox
WHERE ride_id IS NOT NULL AND status IS NOT NULL AND event_time IS NOT NULL
WINDOW copies AS (PARTITION BY ride_id, event_time)
QUALIFY outbox_id = min(outbox_id) OVER copies
