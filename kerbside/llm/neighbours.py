"""Approximate nearest neighbour search by inner product, over learned partitions.

A router trained on a sample assigns each vector to one partition and routes each query to several
likely partitions, where candidates are reranked exactly. A partition's vectors and queries are both
split into blocks, and each task handles one pair, so a skewed partition is spread across tasks.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)
from pyspark.sql.types import StructType

from kerbside.functions.names import column
from kerbside.llm.frames import store
from kerbside.llm.router import Router, fit_router

_SAMPLE_ROWS_PER_PARTITION = 32
_SCORES_PER_BATCH = 500_000


@dataclass(frozen=True)
class NeighbourIndex:
    """Index of stored ``vectors`` (``id``, ``vector``, ``part``) and their partition ``sizes``."""

    vectors: DataFrame
    router: Router
    sizes: tuple[int, ...]

    def search(
        self,
        queries: DataFrame,
        k: int = 20,
        key: str = "vec_id",
        vector: str = "embedding",
        block_rows: int = 4096,
    ) -> DataFrame:
        """Return each query's top ``k``: ``query_id``, 1-based ``rank``, ``key`` and ``score``.

        The score is the double-precision inner product, with ties broken by ascending key. The row
        with the query's own key is excluded. A query always gets ``k`` rows if that many exist.
        Queries are validated and deduplicated like the indexed rows; see ``build_index``.
        """
        router, sizes = self.router, np.array(self.sizes)
        dimension = len(router.weights)

        @arrow_udf("array<int>")
        def route(vectors: pa.Array) -> pa.Array:
            ranked = router.ranked(_to_matrix(vectors, dimension))
            cutoffs = (sizes[ranked].cumsum(axis=1) <= k).sum(axis=1)
            probed = [
                row[: max(router.probes, cutoff + 1)]
                for row, cutoff in zip(ranked, cutoffs)
            ]
            return pa.array(probed, pa.list_(pa.int32()))

        def rerank(query_block: pa.Table, index_block: pa.Table) -> pa.Table:
            index_block = index_block.sort_by("id")
            matrices = [
                _to_matrix(block["vector"], dimension)
                for block in (query_block, index_block)
            ]
            rows, columns, scores = _top_k_inner_products(*matrices, k + 1)
            result_cols = [
                query_block["id"].take(rows),
                index_block["id"].take(columns),
                scores,
            ]
            return pa.table(result_cols, ["query_id", "id", "score"])

        routed = store(
            _select_valid_vectors(queries, key, vector).withColumn(
                "parts", route("vector")
            )
        )
        probes = routed.select("id", "vector", explode("parts").alias("part"))
        query_blocks = _block_count(_partition_sizes(probes, len(sizes)), block_rows)
        index_blocks = _block_count(self.sizes, block_rows)
        query_df = probes.select(
            "*",
            _assign_block(query_blocks).alias("row"),
            _explode_blocks(index_blocks, "column"),
        )
        index_df = self.vectors.select(
            "*",
            _explode_blocks(query_blocks, "row"),
            _assign_block(index_blocks).alias("column"),
        )

        schema = StructType().add("query_id", probes.schema["id"].dataType)
        schema.add("id", index_df.schema["id"].dataType).add("score", "double")
        group_keys = ["part", "row", "column"]
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "id")
        return (
            query_df.groupBy(*group_keys)
            .cogroup(index_df.groupBy(*group_keys))
            .applyInArrow(rerank, schema)
            .filter(col("query_id") != col("id"))
            .withColumn("rank", row_number().over(rank_window))
            .filter(col("rank") <= k)
            .select("query_id", "rank", col("id").alias(key), "score")
        )

    def exhaustive(self) -> "NeighbourIndex":
        """Return a copy that probes every partition, as an exact baseline for measuring recall."""
        return replace(self, router=replace(self.router, probes=len(self.sizes)))


def build_index(
    df: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    k: int = 20,
    recall: float = 0.97,
    sample_rows: int = 10_000,
    num_partitions: int = 64,
) -> NeighbourIndex:
    """Index every row, using a router trained on at most ``sample_rows`` rows.

    The router probes enough partitions to reach the target ``recall`` at ``k``. ``num_partitions``
    is rounded down to a power of two that leaves a few dozen sampled rows per partition.

    Rows are dropped if the key is null, or if the vector is null, empty, zero, or has a null or
    non-finite component. Rows are deduplicated by key, keeping the greatest vector. Shorter vectors
    are zero-padded. Other columns are ignored, and an empty index returns no results.
    """
    valid_df = store(_select_valid_vectors(df, key, vector))
    dimension = valid_df.agg(F.max(F.size("vector"))).first()[0] or 1
    sample = valid_df.orderBy(xxhash64("id"), "id").limit(sample_rows).toArrow()
    num_partitions = max(
        1, min(num_partitions, len(sample) // _SAMPLE_ROWS_PER_PARTITION)
    )
    router = fit_router(
        _to_matrix(sample["vector"], dimension),
        int(math.log2(num_partitions)),
        k,
        recall,
    )

    @arrow_udf("int")
    def assign_partition(vectors: pa.Array) -> pa.Array:
        return pa.array(router.ranked(_to_matrix(vectors, dimension))[:, 0], pa.int32())

    index_df = store(valid_df.withColumn("part", assign_partition("vector")))
    return NeighbourIndex(
        index_df, router, _partition_sizes(index_df, len(router.bias))
    )


def _select_valid_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    vectors = df.select(column(key).alias("id"), column(vector).alias("vector"))
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    is_nonzero = exists("vector", lambda value: value != 0)
    valid_df = vectors.filter(col("id").isNotNull() & is_finite & is_nonzero)
    return valid_df.groupBy("id").agg(F.max("vector").alias("vector"))


def _partition_sizes(df: DataFrame, num_partitions: int) -> tuple[int, ...]:
    counts = dict(df.groupBy("part").count().collect())
    return tuple(counts.get(partition, 0) for partition in range(num_partitions))


def _block_count(sizes: tuple[int, ...], block_rows: int) -> Column:
    """Return the number of blocks in each row's partition."""
    return lit([size // block_rows + 1 for size in sizes])[col("part")]


def _assign_block(num_blocks: Column) -> Column:
    return pmod(F.hash("id"), num_blocks)


def _explode_blocks(num_blocks: Column, name: str) -> Column:
    return explode(sequence(lit(0), num_blocks - 1)).alias(name)


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dimension))
    for row, values in zip(matrix, vectors.to_numpy(zero_copy_only=False)):
        row[: len(values)] = values[:dimension]
    return matrix


def _top_k_inner_products(
    queries: np.ndarray, points: np.ndarray, k: int
) -> list[np.ndarray]:
    """Return query indices, point indices and inner products for each query's top ``k`` points.

    Ties are broken by point index. Matrix multiplication may round identical vectors differently,
    so it is only used to select candidates. Their scores are then recomputed in component order,
    which makes them deterministic across tasks.
    """
    results = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    k = min(k, len(points))
    batch_size = _SCORES_PER_BATCH // (len(points) + 1) + 1
    for start in range(0, len(queries) if k else 0, batch_size):
        batch = queries[start : start + batch_size]
        approx_scores = batch @ points.T
        tolerance = 1e-12 * (np.abs(batch) @ np.abs(points).max(axis=0))
        cutoff = np.partition(approx_scores, -k)[:, -k] - tolerance
        rows, columns = np.nonzero(approx_scores >= cutoff[:, None])
        scores = sum(
            left[rows] * right[columns] for left, right in zip(batch.T, points.T)
        )
        order = np.lexsort((columns, -scores, rows))
        top_k = order[np.arange(len(rows)) - rows.searchsorted(rows) < k]
        results.append((start + rows[top_k], columns[top_k], scores[top_k]))
    return [np.concatenate(arrays) for arrays in zip(*results)]
