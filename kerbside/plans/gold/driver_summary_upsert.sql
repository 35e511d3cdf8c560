-- A full rebuild of the driver dimension over the corrected history.
WITH corrected AS ($silver_upsert)
SELECT * FROM (
    WITH ride_events AS (SELECT * EXCLUDE (year, month, day, change_kind) FROM corrected)
    SELECT * FROM ($driver_summary)
)
