-- Each ride's earliest request, and how the ride ended.
SELECT *,
       ride_id IN (SELECT ride_id FROM ride_events WHERE status = 'completed') AS completed,
       ride_id IN (SELECT ride_id FROM ride_events WHERE status = 'cancelled') AS cancelled
FROM ($first_events)
WHERE status = 'requested'
