"""Data catalog descriptions for the silver and gold tables and their columns."""

TABLE_DESCRIPTIONS = {
    "ride_events": "A row per stored step of a ride, repeats included, filed by its UTC date.",
    "completed_rides": "A row per completion that has a driver and a fare; the basis of revenue.",
    "cancelled_rides": "A row per cancellation, whether or not a driver had been found.",
    "driver_summary": "A row per driver with completions: rides, revenue, mean fare and rating.",
    "driver_ratings": "A row per driver who has been rated, with the mean and range of the stars.",
    "hourly_demand": "A row per hour of the day, with all dates pooled.",
    "daily_cancellation_rate": "A row per day, with its cancellations per hundred rides.",
}

_COLUMN_DESCRIPTIONS = {
    "ride_id": "The ride, as the sender named it.",
    "status": "The stage that the ride reached.",
    "event_time": "When it happened, by the device's clock.",
    "completed_at": "When the ride was completed, by the device's clock.",
    "cancelled_at": "When the ride was cancelled, by the device's clock.",
    "driver_id": "The driver's account.",
    "passenger_id": "The passenger's account.",
    "origin_lat": "Latitude of the pickup, in degrees.",
    "origin_lon": "Longitude of the pickup, in degrees.",
    "dest_lat": "Latitude of the destination, in degrees.",
    "dest_lon": "Longitude of the destination, in degrees.",
    "fare": "The price: final on a completion, and a quote before.",
    "rating": "The passenger's stars, meant to be 1 to 5; null if none were given.",
    "year": "Year of the UTC date.",
    "month": "Month of the UTC date.",
    "day": "Day of the month of the UTC date.",
    "hour_of_day": "UTC hour, from 0 to 23.",
    "event_count": "Events of any status.",
    "ride_count": "Completions; a ride that was completed twice counts twice.",
    "completed_count": "Events that complete a ride.",
    "cancelled_count": "Events that cancel a ride.",
    "cancellation_pct": "Cancellations per hundred rides; repeated ones can lift it above 100.",
    "revenue": "Sum of the fares, to the cent.",
    "avg_fare": "Mean fare, to the cent.",
    "rating_count": "Completions that were rated.",
    "avg_rating": "Mean of the ratings, to two decimals; null without any.",
    "min_rating": "Worst rating.",
    "max_rating": "Best rating.",
}

_COLUMN_DESCRIPTION_OVERRIDES = {
    ("daily_cancellation_rate", "ride_count"): "Distinct rides with an event that day."
}


def get_column_description(table: str, column: str) -> str | None:
    """Return the description of a column of a table in ``TABLE_DESCRIPTIONS``, or None if unknown."""
    return (
        _COLUMN_DESCRIPTION_OVERRIDES.get(
            (table, column), _COLUMN_DESCRIPTIONS.get(column)
        )
        if table in TABLE_DESCRIPTIONS
        else None
    )
