-- The profile of silver and the inventory of gold.
(WITH subject AS ($event_date_parts)
 SELECT 'silver' AS layer, 'ride_events' AS table_name, * EXCLUDE (null_count)
 FROM ($column_statistics))
UNION ALL BY NAME
SELECT 'gold' AS layer, * FROM ($catalog_inventory)
