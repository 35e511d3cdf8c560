-- Totals per passenger, and the driver of most of their completions.
WITH known AS (SELECT * FROM ($distinct_events) WHERE passenger_id IS NOT NULL),
favourites AS (
    SELECT passenger_id, driver_id AS top_driver_id
    FROM known
    WHERE status = 'completed' AND driver_id IS NOT NULL
    GROUP BY passenger_id, driver_id
    QUALIFY row_number() OVER (PARTITION BY passenger_id ORDER BY count(*) DESC, driver_id) = 1
)
SELECT passenger_id, min(event_time) AS first_seen, max(event_time) AS last_seen,
       count(DISTINCT ride_id) AS ride_count,
       count(DISTINCT ride_id) FILTER (status = 'completed') AS completed_count,
       count(DISTINCT ride_id) FILTER (status = 'cancelled') AS cancelled_count,
       coalesce(sum(fare) FILTER (status = 'completed' AND isfinite(fare)), 0) AS spend,
       top_driver_id
FROM known LEFT JOIN favourites USING (passenger_id)
GROUP BY ALL
