"""Detect distribution drift in incoming numeric fields against a historical baseline."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, least, try_divide

from kerbside.functions.clock import utc_date
from kerbside.operators.drift import compute_ks_distances
from kerbside.plans.layers.silver import parse_valid_events
from kerbside.schemas import ESSENTIAL_FIELDS, EVENT_KEY, ROUTE_FIELDS

MONITORED_FIELDS = [*ROUTE_FIELDS, "fare", "rating"]


def drift_alerts(
    bronze: DataFrame,
    history: DataFrame,
    tolerance: Fraction = Fraction(1, 10),
    min_count: int = 1000,
) -> DataFrame:
    """Return the Kolmogorov-Smirnov ``distance`` from history per landing date and numeric field.

    The distance is the maximum difference between the empirical CDFs of the finite values, or null
    if either sample has none. Historical events are deduplicated; valid incoming messages are not.
    A distance above ``tolerance`` sets ``alert`` if both samples have at least ``min_count`` values.
    """
    incoming = parse_valid_events(
        bronze, ["msg_time"], ESSENTIAL_FIELDS + MONITORED_FIELDS
    )
    incoming = incoming.withColumn("landed_date", utc_date("msg_time"))
    baseline = history.select(*EVENT_KEY, *MONITORED_FIELDS).distinct()

    gap, scale = col("gap"), col("scale")
    exceeds_tolerance = gap * tolerance.denominator > scale * tolerance.numerator
    has_enough_samples = isnotnull(gap) & (
        least("value_count", "baseline_count") >= min_count
    )
    return (
        compute_ks_distances(incoming, "landed_date", baseline, MONITORED_FIELDS)
        .withColumn("distance", try_divide(gap.cast("double"), scale.cast("double")))
        .withColumn("alert", has_enough_samples & exceeds_tolerance)
        .drop("gap", "scale")
    )
