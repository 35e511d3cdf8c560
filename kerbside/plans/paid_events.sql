-- Completions with a driver and a finite fare, copies included.
SELECT * FROM ($described_events)
WHERE status = 'completed' AND driver_id IS NOT NULL AND isfinite(fare)
