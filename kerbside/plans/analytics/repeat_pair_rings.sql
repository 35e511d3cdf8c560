-- Each linked driver with all the drivers that they can reach through shared passengers.
WITH RECURSIVE links AS (
    SELECT driver_id, passenger_id
    FROM ride_events
    WHERE status = 'completed' AND driver_id IS NOT NULL AND passenger_id IS NOT NULL
    GROUP BY ALL
    HAVING count(DISTINCT ride_id) >= 4
),
reach(driver_id, other) AS (
    SELECT driver_id, driver_id FROM links
    UNION
    SELECT reach.driver_id, b.driver_id
    FROM reach JOIN links a ON a.driver_id = other JOIN links b USING (passenger_id)
),
ring_links AS (
    SELECT * FROM links
    JOIN (SELECT driver_id, min(other) AS ring_id FROM reach GROUP BY ALL) USING (driver_id)
),
members(member_kind, member_id, ring_id, link_count) AS (
    SELECT 'driver', driver_id, ring_id, count(*)
    FROM ring_links GROUP BY driver_id, ring_id
    UNION ALL
    SELECT 'passenger', passenger_id, ring_id, count(*)
    FROM ring_links GROUP BY passenger_id, ring_id
)
SELECT member_kind, member_id, ring_id,
       count(*) FILTER (member_kind = 'driver') OVER (PARTITION BY ring_id) AS driver_count,
       count(*) FILTER (member_kind = 'passenger') OVER (PARTITION BY ring_id) AS passenger_count,
       link_count
FROM members
