-- The ten highest ranks of each week.
WITH weekly AS (
    SELECT date_trunc('week', event_date)::DATE AS week_start, driver_id, count(*) AS ride_count,
           sum(try_cast(fare::VARCHAR AS DECIMAL(19, 2)) * 100)::BIGINT AS revenue_cents
    FROM ($paid_events)
    GROUP BY ALL
)
SELECT week_start, driver_id,
       rank() OVER (PARTITION BY week_start ORDER BY revenue_cents DESC)::INT AS week_rank,
       ride_count, revenue_cents,
       revenue_cents / nullif(sum(revenue_cents) OVER (PARTITION BY week_start), 0) AS revenue_share
FROM weekly
QUALIFY week_rank <= 10
