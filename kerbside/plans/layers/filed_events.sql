-- The silver columns of a relation named chosen.
SELECT ride_id, status, event_time, driver_id, passenger_id,
       origin_lat, origin_lon, dest_lat, dest_lon, fare, rating,
       year(timezone('UTC', event_time))::INT AS year,
       month(timezone('UTC', event_time))::INT AS month,
       day(timezone('UTC', event_time))::INT AS day
FROM chosen
