"""Near-duplicate detection using locality-sensitive fingerprints for edit distance.

A fingerprint is an array of *bands*, each a 64-bit integer packing eight sampled bytes of a text's
edit embedding. Texts that share a band are candidate pairs, which are verified by exact edit
distance. The lower its edit ratio, the more likely a near-duplicate is to become a candidate.

Two texts are *near-duplicates* if their edit distance is at most ``max_edits``. The default
threshold is a quarter of the longer text's length, with a minimum of 16.
"""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    arrow_udf,
    bit_count,
    coalesce,
    col,
    first,
    greatest,
    least,
    length,
    lit,
    lower,
    lpad,
    min_by,
    posexplode,
    sha2,
    shiftrightunsigned,
    struct,
    transform,
    unhex,
    xxhash64,
    zip_with,
)

from kerbside.functions.names import column
from kerbside.llm.edit_embedding import (
    SAMPLES_PER_WALK,
    NUM_WALKS,
    EditEmbedding,
    edit_distance,
)
from kerbside.llm.frames import store, text_or_empty
from kerbside.operators.graph import connected_components
from kerbside.operators.joins import lookup_join

NUM_BANDS = NUM_WALKS * SAMPLES_PER_WALK // 8
MAX_EDIT_RATIO = 0.25
MIN_EDIT_THRESHOLD = 16

_BUCKET_COLUMNS = ["band", "value"]
# Another pivot iteration pays off while at least this fraction of candidate pairs become edges.
_MIN_YIELD = 0.1
_BYTE_LSB_MASK = 0x0101010101010101


def fingerprint(text: Column, seed: int = 0) -> Column:
    """Compute a deterministic fingerprint of the full text. Null is treated as empty."""

    @arrow_udf("array<long>")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return _to_list_array(_compute_bands(texts.fill_null("").to_pylist(), seed))

    return compute_fingerprints(text)


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching samples: 1 for identical texts, near 0 for unrelated ones."""

    def count_differing_bytes(left_band: Column, right_band: Column) -> Column:
        difference = left_band.bitwiseXOR(right_band)
        for shift in (4, 2, 1):
            difference = difference.bitwiseOR(shiftrightunsigned(difference, shift))
        return bit_count(difference.bitwiseAND(_BYTE_LSB_MASK))

    mismatch_counts = zip_with(left, right, count_differing_bytes)
    return 1 - aggregate(mismatch_counts, lit(0), lambda acc, x: acc + x) / (
        8 * NUM_BANDS
    )


def fingerprint_to_hex(bands: Column | str) -> Column:
    """Format a fingerprint as a lowercase hex string."""
    return lower(
        array_join(transform(bands, lambda band: lpad(F.hex(band), 16, "0")), "")
    )


def compare_texts(
    left: Column, right: Column, max_edits: int | None = None, seed: int = 0
) -> Column:
    """Compare two texts by fingerprint and verify their edit distance. Null is treated as empty.

    Returns a struct with the ``left`` and ``right`` fingerprints, the number of ``shared_bands``,
    and the exact number of ``edits`` if the texts share a band and are near-duplicates.
    """

    @arrow_udf("left array<long>, right array<long>, shared_bands long, edits int")
    def compare(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        texts = pa.concat_arrays([left_texts, right_texts]).fill_null("").to_pylist()
        left_bands, right_bands = _compute_bands(texts, seed).reshape(2, -1, NUM_BANDS)
        shared_bands = (left_bands == right_bands).sum(axis=1)
        edits = [
            (
                _bounded_edit_distance(left_text, right_text, max_edits)
                if num_shared
                else None
            )
            for num_shared, left_text, right_text in zip(
                shared_bands, texts, texts[len(left_texts) :]
            )
        ]
        fields = [
            _to_list_array(left_bands),
            _to_list_array(right_bands),
            shared_bands,
            pa.array(edits, pa.int32()),
        ]
        return pa.StructArray.from_arrays(
            fields, ["left", "right", "shared_bands", "edits"]
        )

    return compare(left, right)


def cluster_by_edit_distance(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    max_edits: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return each input row's ``key`` and ``class_id``, the minimum key in its connected component.

    Texts are connected if they are identical, or are near-duplicates that share a band. Null is
    treated as empty, keys may be null or duplicated, and other columns are ignored.

    Each iteration verifies a bucket's texts against one pivot, skipping those already in its
    cluster, so a few iterations resolve a large duplicate group in linear work. Once the match rate
    drops, texts outside a bucket's largest cluster are compared with all other members of similar
    length, so no connection is missed.
    """
    content_hash = unhex(sha2(text_or_empty(text), 256)).alias("node")
    hashed_docs = docs.select(
        column(key).alias("key"), content_hash, text_or_empty(text).alias("text")
    )
    unique_texts = hashed_docs.groupBy("node").agg(
        F.min("key").alias("first"), first("text").alias("text")
    )
    unique_texts = store(
        unique_texts.withColumn("bands", fingerprint(col("text"), seed))
    )
    unique_texts = _with_cluster_id(
        unique_texts.select("node", "first"),
        _build_similarity_edges(unique_texts, max_edits),
    )
    canonical_keys = unique_texts.groupBy("own").agg(F.min("first").alias("class_id"))
    clustered_docs = lookup_join(
        hashed_docs.drop("text"),
        lookup_join(unique_texts, canonical_keys, ["own"]),
        ["node"],
    )
    return clustered_docs.select(col("key").alias(key), "class_id")


def _build_similarity_edges(texts: DataFrame, max_edits: int | None) -> DataFrame:
    """Build enough verified (``src``, ``dst``) edges to connect all near-duplicate candidates."""
    text_length = length("text").alias("size")
    band = posexplode("bands").alias(*_BUCKET_COLUMNS)
    members = _filter_unresolved_buckets(
        texts.select("node", col("node").alias("own"), text_length, band)
    )
    member_struct = struct("node", "own", "size")
    edges = None
    for iteration in count():
        pivot = min_by(member_struct, xxhash64("node", lit(iteration))).alias("other")
        pivot_pairs = _candidate_pairs(
            lookup_join(
                members, members.groupBy(*_BUCKET_COLUMNS).agg(pivot), _BUCKET_COLUMNS
            ),
            max_edits,
        )
        new_edges = _verify_pairs(pivot_pairs, texts, max_edits)
        edges = new_edges if edges is None else edges.union(new_edges)
        if not (num_new_edges := new_edges.count()):
            break
        members = _filter_unresolved_buckets(
            _with_cluster_id(members.drop("own"), edges)
        )
        if num_new_edges < _MIN_YIELD * pivot_pairs.count():
            break

    cluster_sizes = members.groupBy(*_BUCKET_COLUMNS, "own").count()
    largest_clusters = cluster_sizes.groupBy(*_BUCKET_COLUMNS).agg(
        F.max(struct("count", "own"))["own"].alias("own")
    )
    remaining_members = lookup_join(
        members, largest_clusters, [*_BUCKET_COLUMNS, "own"], "left_anti"
    )
    remaining_pairs = remaining_members.join(
        members.select(*_BUCKET_COLUMNS, member_struct.alias("other")), _BUCKET_COLUMNS
    )
    return edges.union(
        _verify_pairs(_candidate_pairs(remaining_pairs, max_edits), texts, max_edits)
    )


def _filter_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Keep the members of buckets that still contain more than one cluster."""
    bucket_flags = members.groupBy(*_BUCKET_COLUMNS).agg(
        (F.min("own") != F.max("own")).alias("mixed")
    )
    return store(
        lookup_join(members, bucket_flags.filter("mixed"), _BUCKET_COLUMNS, "left_semi")
    )


def _candidate_pairs(pairs: DataFrame, max_edits: int | None) -> DataFrame:
    """Return distinct cross-cluster (member, ``other``) pairs that pass the length filter."""
    is_cross_cluster = col("own") != col("other.own")
    default_threshold = greatest(
        greatest("size", "other.size") * MAX_EDIT_RATIO, lit(MIN_EDIT_THRESHOLD)
    )
    threshold = default_threshold if max_edits is None else max_edits
    has_similar_length = F.abs(col("size") - col("other.size")) <= threshold
    endpoints = least("node", "other.node").alias("src"), greatest(
        "node", "other.node"
    ).alias("dst")
    return store(
        pairs.filter(is_cross_cluster & has_similar_length)
        .select(*endpoints)
        .distinct()
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, max_edits: int | None
) -> DataFrame:
    @arrow_udf("boolean")
    def is_near_duplicate(src_texts: pa.Array, dst_texts: pa.Array) -> pa.Array:
        text_pairs = zip(src_texts.to_pylist(), dst_texts.to_pylist())
        return pa.array(
            [
                _bounded_edit_distance(*pair, max_edits) is not None
                for pair in text_pairs
            ],
            pa.bool_(),
        )

    for endpoint in ("src", "dst"):
        pairs = lookup_join(
            pairs,
            texts.select("node", "text").toDF(endpoint, f"{endpoint}_text"),
            [endpoint],
        )
    return store(
        pairs.filter(is_near_duplicate("src_text", "dst_text")).select("src", "dst")
    )


def _with_cluster_id(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each ``node``'s cluster id as ``own``, defaulting to the node id if it has no edges."""
    labelled = lookup_join(
        nodes, connected_components(edges).toDF("node", "own"), ["node"], "left"
    )
    return labelled.withColumn("own", coalesce("own", "node"))


def _bounded_edit_distance(left: str, right: str, max_edits: int | None) -> int | None:
    """Return the edit distance between two texts, or None if it exceeds the threshold."""
    default_threshold = max(
        int(max(len(left), len(right)) * MAX_EDIT_RATIO), MIN_EDIT_THRESHOLD
    )
    return edit_distance(
        left, right, default_threshold if max_edits is None else max_edits
    )


def _compute_bands(texts: list[str], seed: int) -> np.ndarray:
    return EditEmbedding(seed).fingerprints(texts).view("<i8")


def _to_list_array(bands: np.ndarray) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(bands.ravel(), NUM_BANDS).cast(
        pa.list_(pa.int64())
    )
