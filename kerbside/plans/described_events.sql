-- Every row of the history with its UTC time and date, whether its points lie in the city, and
-- the length of its route.
SELECT *,
       timezone('UTC', event_time) AS utc_time,
       timezone('UTC', event_time)::DATE AS event_date,
       origin_lat BETWEEN -23.68 AND -23.46 AND origin_lon BETWEEN -46.82 AND -46.36 AS from_city,
       dest_lat BETWEEN -23.68 AND -23.46 AND dest_lon BETWEEN -46.82 AND -46.36 AS to_city,
       CASE WHEN from_city AND to_city THEN 2 * 6371 * asin(sqrt(
           sin(radians(dest_lat - origin_lat) / 2) ^ 2
           + cos(radians(origin_lat)) * cos(radians(dest_lat))
             * sin(radians(dest_lon - origin_lon) / 2) ^ 2))
       END AS km
FROM ride_events
