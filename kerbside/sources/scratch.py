"""Scratch storage for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from kerbside.session import is_single_machine, preferring
from kerbside.sources.files import Location

# Allow AQE to coalesce small partitions in cached plans, as it does for uncached plans.
_CACHE_SETTINGS = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}


def get_scratch_root(spark: SparkSession) -> str:
    """This application's part of the folder that ``spark.checkpoint.dir`` names.

    Only a single-machine session may go without that setting; it is given a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not is_single_machine(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="kerbside-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back.

    This truncates the lineage in a way that survives executor loss. It also gives the planner
    accurate size statistics, so the result is broadcast only if it is small.
    """
    spark = rows.sparkSession
    path = scratch_folder(spark, "step")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and compute aggregate metrics in the same pass."""
    observed_df, observation = _observe(rows, aggregates)
    return materialize(observed_df), observation.get


def checkpoint_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Write a reliable checkpoint of ``rows`` and compute aggregate metrics in the same pass.

    Faster than ``materialize_with_metrics``, but the planner gets no accurate size statistics.
    """
    get_scratch_root(rows.sparkSession)
    observed_df, observation = _observe(rows, aggregates)
    return observed_df.checkpoint(), observation.get


def _observe(
    rows: DataFrame, aggregates: dict[str, Column]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    metric_columns = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return rows.observe(observation, *metric_columns), observation


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` until the context exits. Lost cache blocks are recomputed from lineage."""
    with preferring(rows.sparkSession, _CACHE_SETTINGS):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


class ScratchFolder:
    """A new, randomly named directory. No other kind of directory is ever deleted."""

    def __init__(self, parent: Location, prefix: str = ""):
        self.location = parent / f"{prefix}{uuid.uuid4().hex}"
        self.location.make_folder()

    def discard(self, marker: str | None = None) -> None:
        """Delete any marker file, then the directory, so a partial delete never looks committed."""
        for location in (
            [self.location / marker, self.location] if marker else [self.location]
        ):
            fs, path = location.resolve()
            fs.delete(path, True)


class IterationStore:
    """Materializes each iteration's result in scratch storage, retaining only the latest."""

    def __init__(self, spark: SparkSession):
        self._root = Location(spark, get_scratch_root(spark))
        self._latest = None

    def store(self, rows: DataFrame, **aggregates: Column) -> tuple[DataFrame, dict]:
        """Like ``materialize_with_metrics``, but invalidates the previously returned DataFrame."""
        folder, (observed_df, observation) = ScratchFolder(
            self._root, "pass-"
        ), _observe(rows, aggregates)
        path = (folder.location / "rows").path
        observed_df.write.parquet(path)
        if self._latest:
            self._latest.discard()
        self._latest = folder
        return rows.sparkSession.read.schema(rows.schema).parquet(path), observation.get
