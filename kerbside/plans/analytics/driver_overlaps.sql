-- Each trip against every other trip of its driver.
WITH trips AS ($plausible_trips)
SELECT a.ride_id, driver_id, a.started_at, a.completed_at, count(*) AS overlap_count
FROM trips a JOIN trips b USING (driver_id)
WHERE a.ride_id <> b.ride_id AND a.started_at < b.completed_at AND b.started_at < a.completed_at
GROUP BY ALL
