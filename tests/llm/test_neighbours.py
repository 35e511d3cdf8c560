"""Test approximate nearest neighbour search against brute-force inner product search."""

import math
from collections import defaultdict

import numpy as np
import pytest

from kerbside.llm import queries
from kerbside.llm.neighbours import build_index
from kerbside.llm.router import partition_graph
from tests.llm.corpus import make_df, read_rows


def _exact_neighbours(vectors, k=20):
    ids = np.array(list(vectors))
    points = np.array(list(vectors.values()), np.float64)
    neighbours = {}
    for query_id in ids[ids % 20 == 0]:
        scores = sum(
            np.float64(x) * column for x, column in zip(vectors[query_id], points.T)
        )
        order = [n for n in np.lexsort((ids, -scores)) if ids[n] != query_id]
        neighbours[query_id] = [(ids[n], scores[n]) for n in order[:k]]
    return neighbours


def _to_neighbour_lists(df):
    neighbours = defaultdict(list)
    for row in sorted(df.collect()):
        neighbours[row.query_id].append((row.vec_id, row.score))
        assert row.rank == len(neighbours[row.query_id])
    return neighbours


def _recall(retrieved, exact):
    hits = sum(
        len(set(retrieved[query_id]) & set(top_k)) for query_id, top_k in exact.items()
    )
    return hits / sum(map(len, exact.values()))


def test_recall_on_shared_sample(spark, large_sample_dir):
    exact = _exact_neighbours(dict(read_rows(large_sample_dir, "embeddings")))
    assert (
        _recall(
            _to_neighbour_lists(queries.nearest_neighbours(spark, large_sample_dir)),
            exact,
        )
        >= 0.9
    )


def test_clustered_search_uses_few_probes_and_breaks_ties_by_id(spark):
    rng = np.random.default_rng(6)
    points = rng.normal(size=(40, 24))[rng.integers(40, size=3000)] + rng.normal(
        0, 0.3, (3000, 24)
    )
    points = (points * rng.uniform(0.8, 1.2, (3000, 1))).astype(np.float32)
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    vectors_df = make_df(spark, "embeddings", list(vectors.items()))
    exact = _exact_neighbours(vectors)
    index = build_index(vectors_df, sample_rows=2000)
    queries_df = vectors_df.filter("vec_id % 20 = 0")

    assert sum(index.sizes) == 3000 and index.router.probes <= len(index.sizes) / 4
    assert _recall(_to_neighbour_lists(index.search(queries_df)), exact) >= 0.9
    assert (
        _to_neighbour_lists(index.exhaustive().search(queries_df, block_rows=100))
        == exact
    )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [(20 * (i + 1), vector) for i, vector in enumerate(invalid_vectors)]
    rows += [(0, [1.0, 2.0]), (0, [1.0, 2.0]), (None, [9.0, 9.0])]
    rows += [(1, [3.0]), (2, [-1.0, 0.5, 7.0])]
    vectors_df = make_df(spark, "embeddings", rows)
    result = build_index(vectors_df).search(vectors_df.filter("vec_id % 20 = 0"))
    assert _to_neighbour_lists(result) == {0: [(1, 3.0), (2, 0.0)]}


def test_empty_table_returns_no_neighbours(spark, empty_corpus):
    assert queries.nearest_neighbours(spark, empty_corpus).collect() == []


@pytest.mark.parametrize("levels", [1, 3])
def test_graph_partitions_are_balanced_and_preserve_cliques(levels):
    graph = np.arange(320).reshape(-1, 10).repeat(10, axis=0)
    partition_ids = partition_graph(graph, levels)
    assert (
        set(np.bincount(partition_ids)) == {320 >> levels}
        and (partition_ids[graph] == partition_ids[:, None]).all()
    )
