"""Mix sources to target weights by allocating fixed-size blocks of words.

1. Each source gets a target: its weighted share of the budget, capped by the pass limit.
2. Each source's documents are concatenated in a seeded order and split into blocks.
3. Blocks are allocated to sources by the Sainte-Laguë method. An allocation never shrinks as the
   total grows, so allocating cumulatively over the shards gives every shard integer quotas without
   accumulating rounding errors.
4. Each source fills its quotas with consecutive blocks, starting at a seeded offset and wrapping
   around. No word repeats until all are used, and at most two of its documents are partly sampled.

Only ids and sizes are shuffled, and the only unpartitioned step processes one row per source.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    get,
    greatest,
    lag,
    least,
    lit,
    pmod,
    regexp_count,
    row_number,
    sequence,
    shiftright,
    struct,
    try_divide,
    try_mod,
    when,
    xxhash64,
)

from kerbside.functions.exact import int_div
from kerbside.functions.names import column
from kerbside.llm.frames import store, text_or_empty, row_struct
from kerbside.operators.joins import lookup_join
from kerbside.operators.ordered import before_now, running_totals

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Each source's documents are sorted in 2 ** _SLICE_BITS independent buckets.
_SLICE_BITS = 12

# A target that ends mid-pass spans at least this many blocks, unless blocks are single words.
_MIN_BLOCKS = 8

# Composite document key. ``pool`` wraps the source in a struct so that null is a valid source.
_DOCUMENT_COLUMNS = ["pool", "key", "lot"]


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing sources.

    ``weight`` is evaluated on a table with one row per source and the columns ``source`` and
    ``source_size``; null or negative weights count as zero. ``budget`` is the size of the mix as a
    multiple of the corpus size. The mix is split into ``shards * blocks_per_shard`` blocks, or into
    more, smaller blocks if a source's target would otherwise be lost to rounding. No word is
    sampled more than ``max_passes`` times, even if that leaves the mix under budget.
    """

    weight: Column
    budget: float = 1.0
    max_passes: int = 1
    shards: int = 64
    blocks_per_shard: int = 1024
    seed: int = 0


def cyclic_weights(weights: Sequence[float]) -> Column:
    """Build a ``MixConfig.weight`` that assigns weights round-robin by source name, nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return get(lit([float(weight) for weight in weights]), source_index % len(weights))


class MixPlan:
    """Sampling plan for a mix of documents, with sizes measured in words.

    A null source is treated as a separate source. Null or blank texts have size 0 and are never
    sampled. Rows with the same key, source and text are sampled as one long document and split the
    sampled words evenly. Keys may be null. The plan depends on the seed, but not on partitioning
    or on other columns.
    """

    def __init__(
        self,
        docs: DataFrame,
        config: MixConfig,
        key: str = "doc_id",
        text: str = "text",
        source: str = "source",
    ):
        self._docs = docs
        self._recipe = config
        self._key = key
        self._identity = [
            struct(column(source).cast("string").alias("source")).alias("pool"),
            column(key).alias("key"),
            xxhash64(lit(config.seed), column(key), text_or_empty(text)).alias("lot"),
        ]
        word_count = (
            regexp_count(text_or_empty(text), lit(_WORD_PATTERN))
            .cast("long")
            .alias("size")
        )
        self._sizes = store(docs.select(*self._identity, word_count))

        targets = store(_compute_source_targets(self._sizes, config))
        self.block_words = _words_per_block(targets, config)
        num_blocks = ceil(col("source_size") / self.block_words)
        self._sources = targets.withColumn("blocks", num_blocks)
        self._quotas = store(self._apportion())

    def quotas(self) -> DataFrame:
        """Return the block ``quota`` for each ``shard`` and each ``source`` it contains."""
        return self._quotas.select("shard", "pool.source", "quota")

    def pieces(self) -> DataFrame:
        """Return the document segments for each ``shard``: ``words`` words from ``first_word``.

        ``draw`` is the sequence number of each block sampled from a ``source``.
        """
        key = col("key").alias(self._key)
        return self._pieces().select(
            "shard", "pool.source", "draw", key, "first_word", "words"
        )

    def report(self) -> DataFrame:
        """Return each input row's key, ``size``, ``source_size``, ``target`` and words ``taken``."""
        joined = lookup_join(self._sizes, self._taken(), _DOCUMENT_COLUMNS, "left")
        joined = lookup_join(joined, self._sources, ["pool"])
        sampled_words = coalesce("taken", lit(0)).alias("taken")
        return joined.select(
            col("key").alias(self._key), "size", "source_size", "target", sampled_words
        )

    def documents(self) -> DataFrame:
        """Return the input rows with all columns, each repeated as many times as it is sampled.

        Texts are never truncated: partial documents are rounded to a whole number of copies.
        """
        copies = F.round(col("taken") / col("own_size")).cast("int")
        joined = lookup_join(
            self._docs.select(*self._identity, row_struct()),
            self._taken(),
            _DOCUMENT_COLUMNS,
        )
        return joined.select("row", explode(array_repeat(lit(0), copies))).select(
            "row.*"
        )

    def _apportion(self) -> DataFrame:
        """Compute the block ``quota`` and ``first_draw`` index for each source and shard."""
        # The last block of a pass may be short, so full passes are requested by block count.
        passes = floor(col("target") / col("source_size"))
        remainder = (col("target") - passes * col("source_size")) / self.block_words
        active_sources = self._sources.filter(col("target") > 0)
        votes = active_sources.select(
            "pool", "blocks", (passes * col("blocks") + remainder).alias("votes")
        )
        total_blocks = round(votes.agg(F.sum("votes")).first()[0] or 0)
        num_shards = self._recipe.shards

        shard = explode(sequence(lit(0), lit(num_shards - 1))).alias("shard")
        cumulative_blocks = int_div(
            (col("shard") + 1).cast("long") * total_blocks, num_shards
        ).alias("house")
        allocations = allocate_sainte_lague(
            votes.select("*", shard).select("*", cumulative_blocks), "shard", "pool"
        )
        end_draw = least("seats", col("blocks") * self._recipe.max_passes)
        first_draw = lag(end_draw, default=0).over(
            Window.partitionBy("pool").orderBy("shard")
        )
        quota_cols = [
            first_draw.alias("first_draw"),
            (end_draw - first_draw).alias("quota"),
        ]
        return allocations.select("pool", "blocks", "shard", *quota_cols).filter(
            col("quota") > 0
        )

    def _opening(self) -> Column:
        """Return the seeded index of the first block sampled from a source."""
        return pmod(xxhash64(lit(self._recipe.seed), "pool"), col("blocks"))

    def _laid_out(self) -> DataFrame:
        """Return each document's row ``count`` and ``start`` and ``end`` offsets in its source."""
        length = col("size") * col("count")
        documents = (
            self._sizes.filter(col("size") > 0)
            .groupBy(*_DOCUMENT_COLUMNS, "size")
            .count()
        )
        bucket = shiftright("lot", 64 - _SLICE_BITS)
        offsets = running_totals(
            documents, ["pool"], ["lot", "key"], bucket, {"end": length}
        )
        return offsets.withColumn("start", col("end") - length)

    def _pieces(self) -> DataFrame:
        last_draw = col("first_draw") + col("quota") - 1
        draws = self._quotas.withColumn(
            "draw", explode(sequence("first_draw", last_draw))
        )
        draws = draws.withColumn(
            "block", (self._opening() + col("draw")) % col("blocks")
        )

        start = col("start")
        end = col("end")
        block_size = self.block_words
        block_index = explode(
            sequence(int_div(start, block_size), int_div(end - 1, block_size))
        )
        segment_start = greatest(start, col("block") * block_size)
        segment_end = least(end, (col("block") + 1) * block_size)
        segments = (
            self._laid_out()
            .withColumn("block", block_index)
            .join(draws, ["pool", "block"])
        )
        return segments.withColumns(
            {"first_word": segment_start - start, "words": segment_end - segment_start}
        )

    def _taken(self) -> DataFrame:
        """Return each sampled document's ``own_size`` and the number of words ``taken`` per row.

        A source's draws are consecutive, so blocks are never enumerated, however small they are.
        """

        def count_words_before(block: Column) -> Column:
            """Count the document's words that precede a block, including earlier passes."""
            passes = call_function("div", block, col("blocks"))
            offset = block % col("blocks") * self.block_words - col("start")
            length = col("end") - col("start")
            return passes * length + least(greatest(offset, lit(0)), length)

        draw_counts = self._quotas.groupBy("pool", "blocks").agg(
            F.sum("quota").alias("draws")
        )
        sampled_words = count_words_before(
            self._opening() + col("draws")
        ) - count_words_before(self._opening())
        words_per_row = call_function("div", sampled_words, col("count")).alias("taken")
        return (
            lookup_join(self._laid_out(), draw_counts, ["pool"])
            .select(*_DOCUMENT_COLUMNS, col("size").alias("own_size"), words_per_row)
            .filter(col("taken") > 0)
        )


def allocate_sainte_lague(
    votes: DataFrame, group_col: str, party_col: str
) -> DataFrame:
    """Add ``seats``: each party's share of its group's ``house`` total, by its positive ``votes``.

    Seat ``n`` of a party has the quotient ``votes / (2n - 1)``. Seats go to the highest quotients,
    with ties broken by ``party_col``. Rounding changes the total by at most half a seat per party,
    so only a few seats per party are undecided. Only those are enumerated and ranked.
    """
    group_window = Window.partitionBy(group_col)
    share = col("votes") / F.sum("votes").over(group_window)
    margin = count("*").over(group_window) / 2
    bounds = {
        "sure": greatest(floor((col("house") - margin) * share), lit(0)),
        "most": ceil((col("house") + margin) * share),
    }
    quotient = col("votes") / (2 * col("seat") - 1)
    return (
        votes.withColumns(bounds)
        .withColumn("open", col("house") - F.sum("sure").over(group_window))
        .withColumn("seat", explode(sequence(col("sure") + 1, "most")))
        .withColumn(
            "rank", row_number().over(group_window.orderBy(quotient.desc(), party_col))
        )
        .groupBy(*votes.columns)
        .agg((F.max("sure") + count_if(col("rank") <= col("open"))).alias("seats"))
    )


def _words_per_block(targets: DataFrame, config: MixConfig) -> int:
    """Choose the block size in words. Full passes are requested in whole blocks, so fit any size."""
    partial_target = when(try_mod("target", "source_size") > 0, col("target"))
    total_words, min_target = targets.agg(
        F.sum(F.round("target")), F.min(partial_target)
    ).first()
    default_size = math.ceil(
        (total_words or 1) / (config.shards * config.blocks_per_shard)
    )
    return (
        default_size
        if min_target is None
        else min(default_size, max(int(min_target / _MIN_BLOCKS), 1))
    )


def _compute_source_targets(sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's ``source_size`` and ``target`` in words.

    Sources are exhausted in order of capacity per unit weight. For each source, assuming that all
    earlier ones are exhausted gives a candidate number of words per unit weight for the rest. The
    largest candidate is the actual rate.
    """
    sources = (
        sizes.groupBy("pool")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source", col("pool.source"))
        .withColumn("weight", greatest(config.weight.cast("double"), lit(0.0)))
    )
    capacity = col("source_size") * config.max_passes
    ordered_window = Window.orderBy(
        try_divide(capacity, "weight").asc_nulls_last(), "pool"
    )
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def sum_preceding(amount: Column) -> Column:
        return coalesce(F.sum(amount).over(before_now(ordered_window)), lit(0))

    remaining_words = config.budget * F.sum("source_size").over(
        full_window
    ) - sum_preceding(capacity)
    remaining_weight = F.sum("weight").over(full_window) - sum_preceding(col("weight"))
    words_per_weight = coalesce(F.max("level").over(full_window), lit(0.0))
    return sources.withColumn(
        "level", try_divide(remaining_words, remaining_weight)
    ).select(
        "pool",
        "source_size",
        least(capacity, words_per_weight * col("weight")).alias("target"),
    )
