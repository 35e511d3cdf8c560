"""Ridge regression on two crossed factors, each of which may have billions of levels.

The model is ``value = mean + first effect + second effect``, with an L2 penalty on the effects.
MLlib keeps all coefficients in one vector on one machine, so here they are stored in DataFrames.
Given the first effects, the second ones have a closed form. Substituting it leaves a positive
definite system for the first effects, which is solved by the Chronopoulos and Gear (1989) variant
of preconditioned conjugate gradients. Each iteration needs one checkpoint and two inner products.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, monotonically_increasing_id

from kerbside.operators.joins import lookup_join
from kerbside.sources.scratch import (
    checkpoint_with_metrics,
    materialize,
    materialize_with_metrics,
)

# Broadcast vectors with up to this many levels. Each level takes two 8-byte numbers.
MAX_BROADCAST_LEVELS = 2_000_000

_MAX_ITERATIONS = 500

# A squared residual this small is rounding noise, and another iteration would divide by it.
_EPSILON = 1e-24


@dataclass(frozen=True)
class EffectsModel:
    """A fitted model. Each DataFrame has its factor, ``row_count``, ``raw_mean`` and ``effect``."""

    mean: float | None
    first: DataFrame
    second: DataFrame


def fit_effects(
    df: DataFrame,
    first_col: str,
    second_col: str,
    value_col: str,
    penalty: float,
    tolerance: float = 1e-8,
    broadcast_levels: int = MAX_BROADCAST_LEVELS,
) -> EffectsModel:
    """Fit the effects of both factors, iterating until the relative residual is within ``tolerance``."""
    aggs = [F.count("*").alias("rows"), F.sum(value_col).alias("total")]
    pairs, metrics = materialize_with_metrics(
        df.groupBy(first_col, second_col).agg(*aggs),
        mean=F.sum("total") / F.sum("rows"),
    )
    mean = metrics["mean"]
    first, second = (
        _Factor.of(pairs, name, id_col, mean or 0.0, penalty, broadcast_levels)
        for name, id_col in ((first_col, "first_level"), (second_col, "second_level"))
    )
    system = _System.of(pairs, first, second)
    solution = _solve(system, tolerance)
    return EffectsModel(
        mean, first.describe(solution), second.describe(system.second_effects(solution))
    )


@dataclass(frozen=True)
class _Factor:
    """A factor's levels, with numeric IDs in the column ``number`` to avoid shuffling strings.

    A level's ``excess`` is the sum of its deviations from the global mean, and its ``weight`` is
    its row count plus the penalty.
    """

    name: str
    number: str
    levels: DataFrame
    is_small: bool

    @classmethod
    def of(
        cls,
        pairs: DataFrame,
        name: str,
        id_col: str,
        mean: float,
        penalty: float,
        broadcast_levels: int,
    ) -> "_Factor":
        count, total = F.sum("rows"), F.sum("total")
        levels = pairs.groupBy(name).agg(
            count.alias("row_count"),
            (total / count).alias("raw_mean"),
            (total - mean * count).alias("excess"),
            (count + float(penalty)).alias("weight"),
        )
        indexed = levels.withColumn(id_col, monotonically_increasing_id())
        materialized, metrics = materialize_with_metrics(indexed, levels=F.count("*"))
        return cls(name, id_col, materialized, metrics["levels"] <= broadcast_levels)

    def attach(self, df: DataFrame, vector: DataFrame) -> DataFrame:
        """Join the vector's ``amount`` to ``df`` on this factor's level ID."""
        vector = vector.select(self.number, "amount")
        if self.is_small:
            return df.join(broadcast(vector), self.number)
        return lookup_join(df, vector, [self.number])

    def describe(self, effects: DataFrame) -> DataFrame:
        joined = self.levels.join(effects.select(self.number, "effect"), self.number)
        return joined.select(self.name, "row_count", "raw_mean", "effect")


@dataclass(frozen=True)
class _System:
    """The linear system for the first effects, after eliminating the second effects.

    ``links`` has one row per pair of co-occurring levels. ``rows`` is the pair's row count, and
    ``pull`` is that count divided by the second level's weight.
    """

    firsts: _Factor
    seconds: _Factor
    links: DataFrame

    @classmethod
    def of(cls, pairs: DataFrame, first: _Factor, second: _Factor) -> "_System":
        pairs = lookup_join(
            pairs, first.levels.select(first.name, "first_level"), [first.name]
        )
        links = lookup_join(pairs, second.levels, [second.name]).selectExpr(
            "first_level", "second_level", "rows", "rows / weight as pull", "excess"
        )
        return cls(first, second, materialize(links))

    def start(self) -> DataFrame:
        """Return the initial solver state, with zero effects and the diagonal preconditioner."""
        corrections = self.links.groupBy("first_level").agg(
            expr("sum(pull * excess) as lost_excess"),
            expr("sum(pull * rows) as lost_weight"),
        )
        return self.firsts.levels.join(corrections, "first_level").selectExpr(
            "first_level",
            "weight",
            "weight - lost_weight as diagonal",
            "excess - lost_excess as residual",
            *[f"0d as {name}" for name in ("effect", "direction", "direction_image")],
        )

    def with_image(self, state: DataFrame) -> DataFrame:
        """Add the preconditioned residual ``guess`` and its matrix-vector product ``image``."""
        state = state.withColumn("guess", expr("residual / diagonal"))
        second_sums = self._to_seconds(state.withColumnRenamed("guess", "amount"))
        links_with_sums = self.seconds.attach(self.links, second_sums)
        terms = state.withColumn("image", expr("weight * guess")).unionByName(
            links_with_sums.selectExpr("first_level", "-pull * amount as image"),
            allowMissingColumns=True,
        )
        sums = [expr(f"sum({name}) as {name}") for name in terms.columns[1:]]
        return terms.groupBy("first_level").agg(*sums)

    def second_effects(self, first_effects: DataFrame) -> DataFrame:
        """Compute the second effects from the first effects by back-substitution."""
        explained = self._to_seconds(
            first_effects.withColumnRenamed("effect", "amount")
        )
        joined = self.seconds.levels.join(explained, "second_level")
        return joined.withColumn("effect", expr("(excess - amount) / weight"))

    def _to_seconds(self, vector: DataFrame) -> DataFrame:
        by_second = self.firsts.attach(self.links, vector).groupBy("second_level")
        return by_second.agg(expr("sum(rows * amount) as amount"))


def _solve(system: _System, tolerance: float) -> DataFrame:
    dot_products = {
        "error": expr("sum(guess * residual)"),
        "curvature": expr("sum(guess * image)"),
    }
    state = system.start()
    initial_error = None
    prev_error = None
    alpha = None
    for _ in range(_MAX_ITERATIONS):
        state, metrics = checkpoint_with_metrics(
            system.with_image(state), **dot_products
        )
        error = metrics["error"]
        if not error or error < _EPSILON:
            return state

        beta = error / prev_error if prev_error else 0.0
        alpha = error / (
            metrics["curvature"] - (beta * error / alpha if alpha else 0.0)
        )
        initial_error = initial_error or error
        prev_error = error
        state = state.selectExpr(
            "first_level",
            "weight",
            "diagonal",
            f"residual - {alpha}d * (image + {beta}d * direction_image) as residual",
            f"effect + {alpha}d * (guess + {beta}d * direction) as effect",
            f"guess + {beta}d * direction as direction",
            f"image + {beta}d * direction_image as direction_image",
        )
        if error <= tolerance**2 * initial_error:
            return state
    raise ArithmeticError(f"The effects did not converge in {_MAX_ITERATIONS} steps")
