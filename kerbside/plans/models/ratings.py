"""Additive rating model: global mean plus a driver effect and a passenger effect."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from kerbside.functions.events import RATING_RANGE, is_rated_completion
from kerbside.functions.exact import clamp
from kerbside.operators.dedup import all_not_null
from kerbside.operators.effects import fit_effects
from kerbside.operators.joins import lookup_join
from kerbside.plans.rides import distinct_events

# Shrinks each effect as if the driver or passenger had this many extra zero-effect ratings.
RIDGE_PENALTY = 5.0

_PARTICIPANT_COLUMNS = ["driver_id", "passenger_id"]


def adjusted_ratings(events: DataFrame, penalty: float = RIDGE_PENALTY) -> DataFrame:
    """Return each driver's raw mean rating and expected rating from an average passenger."""
    effects = fit_effects(
        _get_distinct_ratings(events), *_PARTICIPANT_COLUMNS, "rating", penalty
    )
    return effects.first.select(
        "driver_id",
        col("row_count").alias("rating_count"),
        col("raw_mean").alias("raw_rating"),
        (col("effect") + effects.mean).alias("adjusted_rating"),
    )


def predict_ratings(
    events: DataFrame, score_from: dt.datetime, penalty: float = RIDGE_PENALTY
) -> DataFrame:
    """Predict ratings from ``score_from`` onwards. Unseen participants get an effect of zero."""
    ratings = _get_distinct_ratings(events)
    train_df = ratings.filter(col("event_time") < score_from)
    effects = fit_effects(train_df, *_PARTICIPANT_COLUMNS, "rating", penalty)

    score_df = ratings.filter(col("event_time") >= score_from)
    prediction = lit(sum(RATING_RANGE) / 2 if effects.mean is None else effects.mean)
    for id_col, effects_df in zip(
        _PARTICIPANT_COLUMNS, (effects.first, effects.second)
    ):
        effect_col = f"{id_col}_effect"
        lookup_df = effects_df.select(id_col, col("effect").alias(effect_col))
        score_df = lookup_join(score_df, lookup_df, [id_col], "left")
        prediction += coalesce(effect_col, lit(0.0))
    clamped_prediction = clamp(prediction, *RATING_RANGE)
    return score_df.select(
        *ratings.columns, clamped_prediction.alias("predicted_rating")
    )


def _get_distinct_ratings(events: DataFrame) -> DataFrame:
    return distinct_events(
        events.filter(is_rated_completion() & all_not_null(_PARTICIPANT_COLUMNS)),
        *_PARTICIPANT_COLUMNS,
        "rating",
    )
