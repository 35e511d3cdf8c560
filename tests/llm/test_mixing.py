"""Test source mixing against iterative budget redistribution and sequential Sainte-Lague allocation."""

import random
import re
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from kerbside.llm import queries
from kerbside.llm.mixing import MixPlan, MixConfig, allocate_sainte_lague
from tests.llm.corpus import (
    make_edge_case_documents,
    count_occurrences,
    make_document,
    make_df,
    generate_text,
    read_rows,
)
from tests.rows import get_executed_plan


def _size(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def _expected_target_sizes(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {
        source: [5, 2, 1][n % 3] for n, source in enumerate(sorted_sources)
    }, {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        shares = {
            s: remaining_budget * weight / sum(weights.values())
            for s, weight in weights.items()
        }
        over_cap = {s: 2 * sizes[s] for s in shares if shares[s] > 2 * sizes[s]}
        if not over_cap:
            return capped | shares
        capped, weights = capped | over_cap, {
            s: weight for s, weight in weights.items() if s not in over_cap
        }


def test_sampled_size_per_source_is_close_to_target(spark, corpus):
    rows = [
        (doc_id, _size(text), source)
        for doc_id, text, _, source, _ in read_rows(corpus, "documents")
    ]
    sizes, sampled_sizes = Counter(), Counter()
    for _, size, source in rows:
        sizes[source] += size
    sources = {(doc_id, size, sizes[source]): source for doc_id, size, source in rows}
    targets = _expected_target_sizes(sizes)
    report = queries.source_mix(spark, corpus)

    actual = report.collect()
    assert Counter(row[:3] for row in actual) == Counter(
        (doc_id, s, sizes[name]) for doc_id, s, name in rows
    )
    for row in actual:
        assert row.target == pytest.approx(targets[sources[row[:3]]])
        assert 0 <= row.taken <= 2 * row.size
        sampled_sizes[sources[row[:3]]] += row.taken
    assert dict(sampled_sizes) == pytest.approx(targets, rel=0.002)
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", get_executed_plan(report))


def test_sainte_lague_allocates_seats_by_highest_quotient(spark):
    rng, rows, expected = random.Random(2), [], {}
    for election in range(60):
        votes = [
            rng.choice([1, 3, 3, rng.randint(1, 10**4)])
            for _ in range(rng.randint(1, 12))
        ]
        seats, total_seats = [0] * len(votes), rng.choice([0, 1, 7, 500])
        for _ in range(total_seats):
            seats[
                max(range(len(votes)), key=lambda p: votes[p] / (2 * seats[p] + 1))
            ] += 1
        rows += [
            (election, party, count, total_seats) for party, count in enumerate(votes)
        ]
        expected |= {
            (election, party, num_seats): 1 for party, num_seats in enumerate(seats)
        }
    votes_df = spark.createDataFrame(
        rows, "election int, party int, votes long, house long"
    )
    allocations = allocate_sainte_lague(votes_df, "election", "party")
    assert count_occurrences(allocations, "election", "party", "seats") == expected


def test_shards_have_proportional_quotas_and_equal_block_sizes(spark):
    rows = [
        make_document(n, generate_text(n, 100), source="ab"[n % 2]) for n in range(80)
    ]
    config = MixConfig(
        expr("if(source = 'a', 3, 1)"), budget=0.5, shards=4, blocks_per_shard=10
    )
    mix = MixPlan(make_df(spark, "documents", rows), config)
    quotas = {(shard, source): quota for shard, source, quota in mix.quotas().collect()}
    assert [quotas[shard, "a"] for shard in range(4)] == [8, 7, 8, 7]
    assert [quotas[shard, "b"] for shard in range(4)] == [2, 3, 2, 3]
    blocks = mix.pieces().groupBy("source", "draw").agg(F.sum("words").alias("words"))
    assert count_occurrences(blocks, "words") == {(mix.block_words,): 40}


def test_samples_every_source_when_sources_outnumber_requested_blocks(spark):
    rows = [
        make_document(n, generate_text(n, 40), source=f"s{n // 3:03}")
        for n in range(270)
    ]
    config = replace(queries.training_recipe(), shards=4, blocks_per_shard=10)
    mix = MixPlan(make_df(spark, "documents", rows), config)
    report = mix.report().collect()
    sampled_sizes = Counter()
    for row in report:
        sampled_sizes[rows[row.doc_id][3]] += row.taken
    targets = _expected_target_sizes(dict.fromkeys(sampled_sizes, 120))
    assert dict(sampled_sizes) == pytest.approx(targets, rel=0.1)

    words_per_doc = mix.pieces().groupBy("doc_id").agg(F.sum("words")).collect()
    assert dict(words_per_doc) == {row.doc_id: row.taken for row in report if row.taken}


def test_sampling_depends_on_seed_not_partitioning(spark):
    docs = make_df(
        spark, "documents", [make_document(n, generate_text(n, 20)) for n in range(100)]
    )
    baseline, repartitioned, reseeded = (
        count_occurrences(
            MixPlan(df, MixConfig(lit(1), budget=0.5, seed=seed)).documents(), "doc_id"
        )
        for df, seed in ((docs, 1), (docs.repartition(7), 1), (docs, 2))
    )
    assert baseline == repartitioned != reseeded and abs(baseline.total() - 50) <= 1


def test_returns_whole_documents_and_excludes_unweighted_sources(spark):
    rows = make_edge_case_documents()
    docs = make_df(spark, "documents", rows)
    config = MixConfig(expr("if(source is null, 1, null)"), budget=9.0, max_passes=3)
    mixed = MixPlan(docs, config).documents()
    assert mixed.columns == docs.columns
    expected = Counter(3 * [row[:2] for row in rows if row[3] is None and row[1]])
    assert count_occurrences(mixed, "doc_id", "text") == expected
