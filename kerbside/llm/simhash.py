"""Near-duplicate document detection by exact Hamming distance between SimHash fingerprints.

Distinct fingerprints are sorted by population count (popcount) and split into tiles. Each task
computes the pairwise Hamming distances for a pair of tiles with NumPy. Fingerprints whose popcounts
differ by more than the radius cannot match, so those tile pairs are pruned.

On its own, this is quadratic in corpus size. However, matching fingerprints are identical in at
least one of ``radius + 1`` bands, so tiles are built within buckets keyed on a few bits of a band.
Larger corpora use more bits, which limits each bucket to a few tiles without missing any match.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    pmod,
    sequence,
    sha2,
    shiftright,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from kerbside.functions.exact import int_div
from kerbside.functions.names import column
from kerbside.llm.frames import store, text_or_empty, row_struct
from kerbside.operators.graph import connected_components
from kerbside.operators.joins import lookup_join

SHINGLE_WORDS = 3
HAMMING_RADIUS = 3
TILE_ROWS = 2048

_HASH_SEED = 42
_TILES_PER_BUCKET = 8
_SHINGLES_PER_BATCH = 60_000
_COMPARISONS_PER_BATCH = 131_072


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash fingerprint of non-null text as a signed integer.

    Text is lower-cased (A-Z only) and split on ASCII whitespace. A bit is set if it is set in the
    XXH64 hash of more than half of the shingles. Text with fewer than ``shingle_words`` words is
    treated as a single shingle, and text with no words hashes to zero.
    """

    @arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text, shingle_words) for text in texts.to_pylist()], pa.int64()
        )

    return compute_fingerprints(text.cast("binary"))


def near_duplicate_groups(
    docs: DataFrame,
    key_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
) -> DataFrame:
    """Return each input row's ``key_col``, ``fingerprint`` and ``component_id``.

    Fingerprints are connected if their Hamming distance is at most ``radius``, and the component ID
    is the minimum key in the connected component. Null and blank texts share the fingerprint zero.
    Keys may be null or duplicated; a component ID is null only if all its keys are null. Other
    columns are ignored.
    """
    fingerprint = simhash(text_or_empty(text_col), shingle_words).alias("fingerprint")
    fingerprints_df = store(docs.select(column(key_col).alias("key"), fingerprint))
    groups_df = _group_fingerprints(
        fingerprints_df.groupBy("fingerprint").agg(F.min("key").alias("first")), radius
    )
    component_ids_df = groups_df.groupBy("group").agg(
        F.min("first").alias("component_id")
    )
    labelled_df = lookup_join(
        fingerprints_df,
        lookup_join(groups_df, component_ids_df, ["group"]),
        ["fingerprint"],
    )
    return labelled_df.select(col("key").alias(key_col), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    key_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group found by ``near_duplicate_groups``.

    The row with the minimum key is kept (nulls last). Ties are broken by a hash of the row.
    """
    digest = unhex(sha2(to_json(struct("*")), 256)).alias("digest")
    rank = struct(
        column(key_col).isNull().alias("last"), column(key_col).alias("key"), digest
    )
    fingerprints_df = docs.select(
        rank, simhash(text_or_empty(text_col), shingle_words)
    ).toDF("rank", "fingerprint")
    min_rank = F.min("rank").alias("rank")
    canonical_df = (
        _group_fingerprints(
            fingerprints_df.groupBy("fingerprint").agg(min_rank), radius
        )
        .groupBy("group")
        .agg(min_rank)
    )
    distinct_df = docs.select(digest, row_struct()).dropDuplicates(["digest"])
    return distinct_df.join(
        canonical_df.select("rank.digest"), "digest", "left_semi"
    ).select("row.*")


def build_hamming_edges(
    fingerprints_df: DataFrame, radius: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Build ``src``, ``dst`` edges connecting distinct ``fingerprint`` values within the radius.

    Each tile pair emits a spanning forest of its matches, so the edge count for a cluster of
    near-duplicates is roughly linear in its size. The input is read three times.
    """
    if not 0 <= radius < 64:
        raise ValueError("The radius must be from 0 to 63 bits")

    def build_tile_edges(group_key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        fingerprints = table["fingerprint"].to_numpy()
        tile_ids = table["tile"].to_numpy()
        left_indices, right_indices = (
            np.flatnonzero(tile_ids == tile_id.as_py()) for tile_id in group_key[1:]
        )
        roots = _find_component_roots(
            fingerprints.view(np.uint64), left_indices, right_indices, radius
        )
        is_non_root = fingerprints != fingerprints[roots]
        return pa.table(
            {"src": fingerprints[is_non_root], "dst": fingerprints[roots][is_non_root]}
        )

    tile_pairs = assign_tile_pairs(fingerprints_df, radius, tile_rows).groupBy(
        "bucket", "low", "high"
    )
    return tile_pairs.applyInArrow(build_tile_edges, "src long, dst long")


def assign_tile_pairs(
    fingerprints_df: DataFrame, radius: int, tile_rows: int
) -> DataFrame:
    """Assign each ``fingerprint`` a ``tile`` and replicate it per tile pair (``low``, ``high``).

    Tiles have roughly equal row counts, even in a skewed ``bucket``.
    """
    num_fingerprints = fingerprints_df.count()
    band_bits = 64 // (radius + 1)
    bucket_bits = min(
        band_bits, (num_fingerprints // (_TILES_PER_BUCKET * tile_rows)).bit_length()
    )
    tile_rows = max(tile_rows, (num_fingerprints >> bucket_bits) // _TILES_PER_BUCKET)
    buckets = [
        shiftright("fingerprint", band * band_bits).bitwiseAND(2**bucket_bits - 1)
        + (band << bucket_bits)
        for band in range(radius + 1 if bucket_bits else 1)
    ]
    bucketed_df = fingerprints_df.select(
        "fingerprint",
        bit_count("fingerprint").alias("ones"),
        explode(array(*buckets)).alias("bucket"),
    )

    popcount_window = Window.partitionBy("bucket").orderBy("ones")
    radius_window = popcount_window.rangeBetween(-radius, radius)
    offsets_df = (
        bucketed_df.groupBy("bucket", "ones")
        .agg(count("*").alias("rows"))
        .withColumn("start", F.sum("rows").over(popcount_window) - col("rows"))
        .withColumn("first", F.min("start").over(radius_window))
        .withColumn("last", F.max(col("start") + col("rows") - 1).over(radius_window))
    )
    position = col("start") + pmod(xxhash64("fingerprint"), col("rows"))
    candidate_tiles = sequence(
        *[int_div(col(bound), tile_rows) for bound in ("first", "last")]
    )
    return (
        lookup_join(bucketed_df, offsets_df, ["bucket", "ones"])
        .withColumn("tile", int_div(position, tile_rows))
        .withColumn("partner", explode(candidate_tiles))
        .select(
            "bucket",
            least("tile", "partner").alias("low"),
            greatest("tile", "partner").alias("high"),
            "tile",
            "fingerprint",
        )
    )


def _group_fingerprints(distinct_df: DataFrame, radius: int) -> DataFrame:
    """Label each distinct fingerprint with ``group``, the minimum in its connected component."""
    distinct_df = store(distinct_df)
    components_df = connected_components(build_hamming_edges(distinct_df, radius))
    labelled_df = distinct_df.join(
        components_df.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return labelled_df.withColumn("group", coalesce("component", "fingerprint"))


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(_HASH_SEED)
    )
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return np.packbits(2 * bit_counts > num_shingles).view(np.int64).item()


def _find_component_roots(
    fingerprints: np.ndarray,
    left_indices: np.ndarray,
    right_indices: np.ndarray,
    radius: int,
) -> np.ndarray:
    """Map each index to its component's minimum, using union-find on matching left-right pairs."""
    parent = np.arange(len(fingerprints))
    right_fingerprints = fingerprints[right_indices]
    batch_size = _COMPARISONS_PER_BATCH // (len(right_indices) + 1) + 1
    for start in range(0, len(left_indices), batch_size):
        batch_indices = left_indices[start : start + batch_size]
        within_radius = (
            np.bitwise_count(fingerprints[batch_indices, None] ^ right_fingerprints)
            <= radius
        )
        rows, columns = np.divmod(np.flatnonzero(within_radius), len(right_indices))
        edges = np.stack([batch_indices[rows], right_indices[columns]])
        while ((roots := parent[edges])[0] != roots[1]).any():
            np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
            while (parent[parent] != parent).any():
                parent = parent[parent]
    return parent
