-- Nulls per silver column.
WITH subject AS ($event_date_parts)
SELECT column_name, row_count, null_count, null_pct FROM ($column_statistics)
