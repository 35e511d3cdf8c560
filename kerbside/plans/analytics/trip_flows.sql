-- Trips per pair of zones.
SELECT floor(origin_lat * 20)::INT AS from_lat, floor(origin_lon * 20)::INT AS from_lon,
       floor(dest_lat * 20)::INT AS to_lat, floor(dest_lon * 20)::INT AS to_lon,
       count(*) AS trip_count, count(DISTINCT passenger_id) AS passenger_count,
       sum(fare) AS revenue, avg(km) AS mean_km
FROM ($distinct_events)
WHERE status = 'completed' AND isfinite(fare) AND from_city AND to_city
GROUP BY ALL
