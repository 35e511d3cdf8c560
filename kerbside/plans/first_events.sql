-- Each ride's earliest event of each status.
SELECT * FROM ($described_events)
QUALIFY row_number() OVER (PARTITION BY ride_id, status ORDER BY event_time) = 1
