-- Each day against the paid rides of the month that ends with it.
WITH paid AS ($paid_events),
recent AS (
    SELECT days.event_date, days.event_date - paid.event_date AS age, fare, passenger_id
    FROM (SELECT DISTINCT event_date FROM paid) days
    JOIN paid ON paid.event_date BETWEEN days.event_date - 30 AND days.event_date
)
SELECT event_date,
       sum(fare) FILTER (age = 0) AS revenue,
       sum(fare) FILTER (age < 7) AS revenue_7d,
       count(DISTINCT passenger_id) FILTER (age < 7) AS passengers_7d,
       sum(fare) FILTER (age < day(event_date)) AS month_to_date,
       revenue / nullif(sum(fare) FILTER (age = 7), 0) AS week_ratio
FROM recent
GROUP BY event_date
