"""Test edit-distance fingerprints and match verification against a full Levenshtein computation."""

import random

import numpy as np
from pyspark.sql.functions import col, lit

from kerbside.llm import fingerprints
from kerbside.llm.edit_embedding import EditEmbedding, edit_distance
from tests.llm.corpus import (
    make_edge_case_documents,
    count_occurrences,
    make_df,
    generate_text,
    make_documents_df,
)


def _levenshtein(left, right):
    code_points = np.array([ord(char) for char in right])
    offsets = np.arange(len(right) + 1)
    row = offsets
    for char in left:
        row = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (code_points != ord(char)))
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return row[-1]


def _apply_random_edits(rng, text, num_edits):
    for _ in range(num_edits):
        pos = rng.randrange(len(text) + 1)
        text = text[:pos] + rng.choice(["", "x", "😀"]) + text[pos + rng.randrange(2) :]
    return text


def test_edit_distance_is_exact_up_to_limit():
    rng = random.Random(7)
    for _ in range(4000):
        left, right = (
            "".join(rng.choices("aab😀", k=rng.randrange(9))) for _ in range(2)
        )
        limit = rng.randrange(10)
        distance = _levenshtein(left, right)
        assert edit_distance(left, right, limit) == (
            distance if distance <= limit else None
        )


def test_edit_distance_is_exact_for_long_texts_across_edit_counts():
    rng = random.Random(10)
    text = generate_text(6, 300)
    for num_edits in (2, 3, 5, 8, 13, 40, 400, 4000):
        edited = _apply_random_edits(rng, text, num_edits)
        distance = int(_levenshtein(text, edited))
        actual = [
            edit_distance(text, edited, distance + margin) for margin in (-1, 0, 500)
        ]
        assert actual == [None, distance, distance]


def test_default_edit_limit_scales_with_text_length(spark):
    text = generate_text(7, 600)
    near_duplicates = [text[:-100] + "#" * 100, text + "#" * 60]
    docs = make_documents_df(spark, [text, *near_duplicates, generate_text(8, 600)])
    pairs = (
        fingerprints.compare_texts(lit(text), col("text"), *limit_args)
        for limit_args in ([], [16])
    )
    actual = sorted(docs.select("doc_id", *(pair["edits"] for pair in pairs)).collect())
    assert actual == [(0, 0, 0), (1, 100, None), (2, 60, None), (3, None, None)]
    assert dict(fingerprints.cluster_by_edit_distance(docs).collect()) == {
        0: 0,
        1: 0,
        2: 0,
        3: 3,
    }


def test_fingerprints_are_independent_of_batching():
    texts = ["", "a", generate_text(1, 500), "😀" * 70, generate_text(2, 9)]
    embedding = EditEmbedding(0)
    unbatched = [EditEmbedding(0).fingerprints([text])[0] for text in texts]
    assert np.array_equal(embedding.fingerprints(texts), unbatched)


def test_similarity_decreases_with_edits_and_tolerates_shift(spark):
    rng = random.Random(8)
    text = generate_text(3, 4000)
    variants = [
        text,
        "x" + text,
        _apply_random_edits(rng, text, 400),
        text[:9000] + generate_text(4, 2700),
    ]
    docs = make_documents_df(spark, [*variants, generate_text(5, 4000), None])
    pair = fingerprints.compare_texts(lit(text), col("text")).alias("pair")
    similarity = fingerprints.fingerprint_similarity("pair.left", "pair.right")
    actual = sorted(
        docs.select("doc_id", pair).select("doc_id", similarity, "pair.edits").collect()
    )
    _, (identical, shifted, edited, shared_prefix, unrelated, empty), edits = zip(
        *actual
    )
    assert (
        identical == 1
        and shifted > 0.9 > edited
        and 0.5 > shared_prefix > 0.2 > unrelated
        and empty < 0.05
    )
    assert edits == (0, 1, None, None, None, None)


def test_clusters_match_connected_components_of_verified_pairs(spark):
    rng = random.Random(9)
    texts = [
        _apply_random_edits(rng, generate_text(n % 4, 60), rng.randrange(6))
        for n in range(80)
    ]
    bands, cluster_ids = EditEmbedding(0).fingerprints(texts).view(np.int64), list(
        range(len(texts))
    )
    similar_pairs = [
        (i, j)
        for i in range(len(texts))
        for j in range(i % 4, i, 4)
        if _levenshtein(texts[i], texts[j]) <= 3
    ]
    candidates = [(i, j) for i, j in similar_pairs if (bands[i] == bands[j]).any()]
    assert len(candidates) >= 0.9 * len(similar_pairs)
    for pair in candidates:
        low, high = sorted(cluster_ids[doc_id] for doc_id in pair)
        cluster_ids = [low if label == high else label for label in cluster_ids]
    result = fingerprints.cluster_by_edit_distance(
        make_documents_df(spark, texts), max_edits=3
    )
    assert dict(result.collect()) == dict(enumerate(cluster_ids))


def test_clustering_handles_edge_cases_and_empty_input(spark):
    rows = make_edge_case_documents()
    counts = count_occurrences(
        fingerprints.cluster_by_edit_distance(make_df(spark, "documents", rows))
    )
    assert counts.total() == len(rows) and counts[9, 9] == 2 and counts[None, None] == 1
    assert {pair for pair in counts if pair[0] != pair[1]} == {
        (101, 100),
        (None, 100),
        (105, 30),
    }
    assert (
        fingerprints.cluster_by_edit_distance(make_df(spark, "documents", [])).collect()
        == []
    )
