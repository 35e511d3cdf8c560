"""Tests for SimHash grouping against a brute-force reference implementation."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from kerbside.llm import queries, simhash
from kerbside.operators.graph import connected_components
from kerbside.sources.frames import create_literal_df
from tests.llm.corpus import (
    make_edge_case_documents,
    count_occurrences,
    make_df,
    read_rows,
)


def _fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def _group_by_hamming_distance(fingerprints, radius=3):
    groups = {value: {value} for value in fingerprints}
    for left, right in combinations(groups, 2):
        if ((left ^ right) % 2**64).bit_count() <= radius and groups[
            left
        ] is not groups[right]:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return groups


def _make_clustered_fingerprints():
    """Generate random fingerprints, a dense cluster, and a chain with neighbours 3 bits apart."""
    rng = random.Random(3)

    def flip_random_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    fingerprints = [0, 2**64 - 1, *[rng.getrandbits(64) for _ in range(400)]]
    fingerprints += [
        flip_random_bits(value, rng.randint(1, 6)) for value in fingerprints
    ]
    fingerprints += [
        flip_random_bits(fingerprints[5], rng.randint(1, 4)) for _ in range(400)
    ]
    for _ in range(20):
        fingerprints.append(flip_random_bits(fingerprints[-1], 3))
    return sorted({(value + 2**63) % 2**64 - 2**63 for value in fingerprints})


def test_query_matches_brute_force(spark, corpus):
    rows = [
        (doc_id, _fingerprint(text))
        for doc_id, text, *_ in read_rows(corpus, "documents")
    ]
    groups = _group_by_hamming_distance(value for _, value in rows)
    canonical_ids = {
        value: min(
            (doc_id for doc_id, other in rows if other in group and doc_id is not None),
            default=None,
        )
        for value, group in groups.items()
    }
    expected = Counter(
        (doc_id, f"{value:016x}", canonical_ids[value]) for doc_id, value in rows
    )
    assert count_occurrences(queries.simhash_groups(spark, corpus)) == expected


@pytest.mark.parametrize("radius, tile_rows", [(3, 20), (3, 200), (5, 50)])
def test_tiling_and_bucketing_preserve_connected_components(spark, radius, tile_rows):
    fingerprints = _make_clustered_fingerprints()
    edges_df = simhash.build_hamming_edges(
        create_literal_df(spark, fingerprint=fingerprints), radius, tile_rows
    )
    groups = _group_by_hamming_distance(fingerprints, radius)
    expected = {value: min(group) for value, group in groups.items() if len(group) > 1}
    assert dict(connected_components(edges_df).collect()) == expected


def test_tile_size_is_bounded_and_distant_pairs_are_pruned(spark):
    fingerprints_df = create_literal_df(
        spark, fingerprint=_make_clustered_fingerprints()
    )
    pairs_df = (
        simhash.assign_tile_pairs(fingerprints_df, 3, 150)
        .groupBy("bucket", "low", "high")
        .count()
    )
    tile_count = pairs_df.filter("low = high").count()
    assert pairs_df.count() < 0.8 * tile_count * (tile_count + 1) / 2
    assert pairs_df.agg(F.max("count")).first()[0] < 2.5 * 150


def test_deduplication_keeps_one_row_per_group(spark):
    rows = make_edge_case_documents()
    docs_df = make_df(spark, "documents", rows)
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    dropped = Counter(row[:2] for row in rows) - count_occurrences(
        deduplicated_df, "doc_id", "text"
    )
    assert Counter(row[0] for row in dropped.elements()) == Counter(
        [9, 101, 102, 105, 106, None]
    )
