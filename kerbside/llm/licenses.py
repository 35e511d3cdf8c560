"""Detect license texts and notices using the Dice coefficient of word bigrams.

A license can appear anywhere in a much longer text, so templates are compared with every
*passage*: any range of consecutive lines, from a single line to the whole text.

Two sets can reach a coefficient ``t`` only if their sizes are within a factor of ``(2 - t) / t``,
and the lower bound also applies to their intersection. Templates with too little overlap are
therefore pruned, and a passage stops growing at the upper bound. Only matches are shuffled, never
the texts.
"""

import json
import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_min,
    arrays_overlap,
    arrays_zip,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    exists,
    explode,
    expr,
    flatten,
    floor,
    from_json,
    get,
    greatest,
    inline,
    lit,
    ln,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from kerbside.functions.names import column
from kerbside.llm.frames import evaluate_once, text_or_empty
from kerbside.llm.license_templates import TEMPLATES
from kerbside.operators.joins import lookup_join

MATCH_THRESHOLD = 0.8

_BAND_RATIO = 2
_MAX_BIGRAMS = 2**31
_WORD_PATTERN = r"[\p{L}\p{N}]+"

# A match's weight is size * (score - _ZERO_WEIGHT_SCORE). With a value of at least 0.5, unrelated
# words always lower the weight, so a match gains nothing by extending into the surrounding text.
_ZERO_WEIGHT_SCORE = 2 / 3

# Copyright holders and years vary between copies of the same license.
_COPYRIGHT_HOLDER_PATTERN = (
    r"(?m)^[^\p{L}\p{N}\n]*+(?:copyright|c\)|(?<=© ))[ (c)©]*+\d{4}.*?(?=all rights|$)"
)


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    threshold: float = MATCH_THRESHOLD,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the ``key``, best ``license`` and ``score``, and all ``licenses`` for each input row.

    ``templates`` maps each license to its text variants. A passage is assigned to the most similar
    license if the score reaches the threshold, with ties broken by license name. Licenses quote and
    extend each other, so each line belongs to at most one match, and long, high-scoring matches
    take priority. Rows without a match, including null or empty texts, get a null license, a score
    of 0 and an empty list. Keys may be null or duplicated, and other columns are ignored.
    """
    texts = docs.select(column(key).alias("key"), text_or_empty(text).alias("text"))
    texts = texts.withColumn("digest", xxhash64("text"))
    neg_weight = (-col("weight")).alias("lightness")
    neg_score = -col("score")
    span = (col("last") - col("first")).alias("span")
    match = struct(
        neg_weight, span, "first", "last", neg_score.alias("shortfall"), "license"
    )
    best_match = array_min(arrays_zip("kept.shortfall", "kept.license")).alias("best")
    matches = (
        find_matching_passages(texts, templates, threshold)
        .groupBy("key", "digest")
        .agg(_drop_overlapping_matches(sort_array(collect_set(match))).alias("kept"))
        .select(
            "key",
            "digest",
            best_match,
            array_distinct("kept.license").alias("licenses"),
        )
    )
    return lookup_join(texts.drop("text"), matches, ["key", "digest"], "left").select(
        col("key").alias(key),
        "best.license",
        coalesce(-col("best.shortfall"), lit(0.0)).alias("score"),
        coalesce(sort_array("licenses"), array()).alias("licenses"),
    )


def find_matching_passages(
    texts: DataFrame, templates: Mapping[str, Sequence[str]], threshold: float
) -> DataFrame:
    """Replace ``text`` with each match's line range, ``license``, ``score`` and ``weight``.

    ``first`` and ``last`` are line indices, counting only lines that contain words. A match that
    only extends a higher-weight match may be omitted.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    passthrough_cols = texts.drop("text").columns
    # The templates come from driver memory, so they are small enough to broadcast.
    candidates = _template_bands(texts.sparkSession, templates, threshold)
    tokenised = _with_bigrams(
        texts.withColumn("text", evaluate_once(_normalise_text(col("text"))))
    )
    filtered = tokenised.withColumn(
        "bigrams", evaluate_once(_filter_template_bigrams(candidates))
    )
    banded = filtered.withColumn("band", _band(F.size("bigrams")))

    shared_count = when(
        F.size("bigrams") >= col("smallest"), F.size(_shared_bigrams(col("bigrams")))
    )
    matches = flatten(
        transform(
            _candidate_start_lines(), lambda first: _matches_from_line(first, threshold)
        )
    )
    return (
        banded.join(broadcast(candidates), "band")
        .filter(shared_count >= col("smallest"))
        .withColumn("lines", evaluate_once(_bigrams_by_line(col("text"))))
        .select(*passthrough_cols, "license", inline(matches))
    )


def _filter_template_bigrams(candidates: DataFrame) -> Column:
    """Filter ``bigrams`` to those that occur in any template, using one lookup per bigram."""
    bigram_rows = candidates.select(explode("wording")).distinct().collect()
    in_list = ", ".join(f"{bigram}L" for (bigram,) in bigram_rows) or "null"
    return expr(f"filter(bigrams, bigram -> bigram in ({in_list}))")


def _candidate_start_lines() -> Column:
    """Return indices of ``lines`` that overlap the template and leave enough bigrams to match."""

    def binary_search_step(first: Column, step: Column) -> Column:
        remaining = _shared_bigrams(
            flatten(F.slice("lines", first + step + 1, F.size("lines")))
        )
        can_match = (first + step < F.size("lines")) & (
            F.size(remaining) >= col("smallest")
        )
        return when(can_match, first + step).otherwise(first)

    def overlaps_template(first: Column) -> Column:
        return arrays_overlap(flatten(F.slice("lines", first + 1, 2)), "wording")

    last_start = aggregate(
        lit([2**power for power in reversed(range(30))]), lit(0), binary_search_step
    )
    return F.filter(sequence(lit(0), last_start), overlaps_template)


def _matches_from_line(first: Column, threshold: float) -> Column:
    """Return the passages that start at line ``first`` and match the template."""

    def slice_passage(length: Column) -> Column:
        first_line = get("lines", first)
        inner_bigrams = F.slice(first_line, 2, F.size(first_line))
        return concat(array(inner_bigrams), F.slice("lines", first + 2, length - 1))

    def null_if_too_short(lines: Column) -> Column:
        too_large = F.size(array_distinct(flatten(lines))) > col("largest")
        return when((first + F.size(lines) == F.size("lines")) | too_large, lines)

    # Duplicate lines add no distinct bigrams, so exceeding the size bound may take all remaining lines.
    lengths = [
        ceil(col("largest") * factor).cast("int") + 1
        for factor in (1 / 6, 1 / 2, 4, 64)
    ]
    passage = coalesce(
        *(_let(slice_passage(n), null_if_too_short) for n in lengths),
        slice_passage(F.size("lines")),
    )
    return _let(passage, lambda lines: _matching_prefixes(lines, first, threshold))


def _matching_prefixes(lines: Column, first: Column, threshold: float) -> Column:
    """Return each matching prefix of ``lines`` with a higher weight than all shorter matches.

    Distinct bigrams are ordered by first occurrence, so the ones a line adds are always next in
    the array. The accumulator therefore needs only two counts to track the bigrams seen so far.
    """
    no_matches = array().cast(
        "array<struct<first:int,last:int,score:double,weight:double>>"
    )

    def make_state(
        last: Column, size: Column, shared: Column, matches: Column
    ) -> Column:
        fields = {"last": last, "size": size, "shared": shared, "found": matches}
        return struct(*(value.alias(name) for name, value in fields.items()))

    def record_match(state: Column) -> Column:
        score = 2 * state["shared"] / (state["size"] + F.size("wording"))
        weight = state["size"] * (score - _ZERO_WEIGHT_SCORE)
        improves_weight = coalesce(weight > get(state["found"], 0)["weight"], lit(True))
        fields = {
            "first": first,
            "last": state["last"],
            "score": score,
            "weight": weight,
        }
        match = struct(*(value.alias(name) for name, value in fields.items()))
        updated = state.withField("found", concat(array(match), state["found"]))
        return when((score >= threshold) & improves_weight, updated).otherwise(state)

    def update_count(count: Column, bigrams: Column, line: Column) -> Column:
        # Inside a lambda, ``slice`` would copy the whole array for every line.
        next_bigrams = transform(line, lambda _, offset: get(bigrams, count + offset))
        return count + F.size(array_intersect(next_bigrams, line))

    def search(distinct: Column, shared: Column) -> Column:
        def add_line(state: Column, line: Column) -> Column:
            counts = update_count(state["size"], distinct, line), update_count(
                state["shared"], shared, line
            )
            next_state = _let(
                make_state(state["last"] + 1, *counts, state["found"]), record_match
            )
            can_improve = (state["size"] < col("largest")) & (
                state["shared"] < F.size(shared)
            )
            return when(can_improve, next_state).otherwise(state)

        matches = aggregate(
            lines, make_state(first - 1, lit(0), lit(0), no_matches), add_line
        )["found"]
        return when(F.size(shared) >= col("smallest"), matches).otherwise(no_matches)

    bigrams = array_distinct(flatten(lines))
    return _let(
        bigrams,
        lambda distinct: _let(
            _shared_bigrams(distinct), lambda shared: search(distinct, shared)
        ),
    )


def _drop_overlapping_matches(matches: Column) -> Column:
    """Greedily select matches in the given order, dropping any that overlap a selected match."""

    def add_if_disjoint(selected: Column, match: Column) -> Column:
        def overlaps(other: Column) -> Column:
            return (other["first"] <= match["last"]) & (match["first"] <= other["last"])

        return when(exists(selected, overlaps), selected).otherwise(
            concat(selected, array(match))
        )

    return _let(
        matches,
        lambda ordered: aggregate(ordered, F.slice(ordered, 1, 0), add_if_disjoint),
    )


def _template_bands(
    spark: SparkSession, templates: Mapping[str, Sequence[str]], threshold: float
) -> DataFrame:
    """Return each template's bigrams as ``wording``, once per text size ``band`` it can match."""
    by_license = from_json(
        lit(json.dumps(dict(templates))), "map<string,array<string>>"
    )
    template_df = spark.range(1, numPartitions=1).select(
        explode(by_license).alias("license", "text")
    )
    template_df = template_df.withColumn("text", explode("text"))
    size = F.size("bigrams")
    factor = (2 - threshold) / threshold
    return (
        _with_bigrams(
            template_df.withColumn("text", _normalise_text(text_or_empty("text")))
        )
        .select(
            "license",
            col("bigrams").alias("wording"),
            greatest(floor(size / factor), lit(1)).alias("smallest"),
            ceil(size * factor).alias("largest"),
        )
        .withColumn(
            "band", explode(sequence(_band("smallest"), _band(lit(_MAX_BIGRAMS))))
        )
    )


def _normalise_text(text: Column) -> Column:
    """Lowercase the text, standardise the spelling of "license" and strip copyright holders."""
    normalised = replace(lower(text), lit("licenc"), lit("licens"))
    return regexp_replace(normalised, _COPYRIGHT_HOLDER_PATTERN, "")


def _with_bigrams(texts: DataFrame) -> DataFrame:
    """Add the 64-bit hashes of the distinct word bigrams in ``text``, dropping rows with none."""
    words = regexp_extract_all("text", lit(_WORD_PATTERN), 0)
    word_slices = [F.slice("words", start, F.size("words") - 1) for start in (1, 2)]
    return (
        texts.withColumn("words", evaluate_once(words))
        .filter(F.size("words") > 1)
        .withColumn(
            "bigrams", evaluate_once(array_distinct(zip_with(*word_slices, _hash_pair)))
        )
        .drop("words")
    )


def _bigrams_by_line(text: Column) -> Column:
    """Group bigrams by the line they end on, skipping lines without words.

    Each line's first bigram starts on the previous line.
    """

    def to_bigrams(lines: Column) -> Column:
        def line_bigrams(words: Column, index: Column) -> Column:
            previous_word = array(try_element_at(get(lines, index - 1), lit(-1)))
            return zip_with(
                F.slice(concat(previous_word, words), 1, F.size(words)),
                words,
                _hash_pair,
            )

        return transform(lines, line_bigrams)

    lines = split(text, "\n")
    words_by_line = transform(
        lines, lambda line: regexp_extract_all(line, lit(_WORD_PATTERN), 0)
    )
    return _let(F.filter(words_by_line, lambda words: F.size(words) > 0), to_bigrams)


def _shared_bigrams(bigrams: Column) -> Column:
    return array_intersect(bigrams, "wording")


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often it is referenced."""
    return transform(array(value), func)[0]


def _hash_pair(first: Column, second: Column) -> Column:
    return xxhash64(first, second)


def _band(size: Column | str) -> Column:
    return floor(ln(size) / math.log(_BAND_RATIO))
