-- Range and mean per numeric silver column.
WITH subject AS ($event_date_parts)
SELECT column_name, min_value, max_value, mean_value FROM ($column_statistics)
WHERE data_type IN ('double', 'int', 'bigint')
