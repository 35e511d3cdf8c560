"""URL filtering against an arbitrarily large list of host and path allow/block rules.

To avoid a cross join, each URL is expanded into the few *expressions* that a matching rule could
have: a host suffix followed by a path prefix. These are semi-joined to the rules' SHA-256 prefixes,
a table that stays small enough to broadcast even when the full rule list is too large. The
remaining candidates are verified against the full digest.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    conv,
    explode,
    left,
    length,
    lit,
    regexp_count,
    regexp_extract,
    sha2,
    struct,
    substring,
    transform,
    translate,
    when,
)

from kerbside.functions.names import column
from kerbside.llm.frames import store, text_or_empty
from kerbside.operators.joins import lookup_join

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    key_col: str = "page_id",
    url_col: str = "url",
    default: str = ALLOW,
    prefix_bytes: int = 4,
) -> DataFrame:
    """Return each input row's ``key_col``, ``host``, ``path``, matched ``rule`` and ``verdict``.

    The host follows the first ``://`` and is lower-cased (A-Z only); the path ends at ``?`` or
    ``#``. Both are empty if the URL is null or has no ``://``. Keys may be null or duplicated, and
    other columns are ignored.

    ``rules`` has the columns ``host``, ``path`` and ``verdict``. A rule matches its host and all
    subdomains if its path is a prefix of the URL's path. The longest rule takes precedence; ties go
    to block rules, then to the lexicographically first rule. If none matches, the rule is null and
    the verdict is ``default``. A rule without a path matches any path; rules without a host or
    verdict are ignored.
    """
    if not 1 <= prefix_bytes <= 7:
        raise ValueError("A hash prefix takes 1 to 7 bytes")
    hash_prefix = (
        conv(substring("digest", 1, 2 * prefix_bytes), 16, 10)
        .cast("long")
        .alias("prefix")
    )
    rules = store(_normalise_rules(rules))
    prefixes_df = store(rules.select(hash_prefix).distinct())

    host, path = (
        regexp_extract(text_or_empty(url_col), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    urls_df = pages.select(
        column(key_col).alias("key"),
        _ascii_lower(host).alias("host"),
        path.alias("path"),
    )
    expressions_df = _expand_url_expressions(
        urls_df.select("host", "path").distinct(), rules
    ).select("*", hash_prefix)
    candidates_df = lookup_join(expressions_df, prefixes_df, ["prefix"], "left_semi")
    matches_df = lookup_join(
        candidates_df, rules.select("digest", "rule", "verdict"), ["digest"]
    )

    precedence = struct(-length("rule"), col("verdict") != BLOCK, "rule", "verdict")
    best_matches_df = matches_df.groupBy("host", "path").agg(
        F.min(precedence).alias("winner")
    )
    return lookup_join(urls_df, best_matches_df, ["host", "path"], "left").select(
        col("key").alias(key_col),
        "host",
        "path",
        "winner.rule",
        coalesce("winner.verdict", lit(default)).alias("verdict"),
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _normalise_rules(rules: DataFrame) -> DataFrame:
    """Drop invalid rules and add the normalised expression as ``rule``, with its ``digest``."""
    host = _ascii_lower(text_or_empty("host")).alias("host")
    path = text_or_empty("path").alias("path")
    is_valid = col("host").rlike("^[^/]+$") & substring("path", 1, 1).isin("", "/")
    return (
        rules.select(host, path, "verdict")
        .filter(is_valid & col("verdict").isNotNull())
        .withColumn("rule", concat("host", "path"))
        .withColumn("digest", sha2("rule", 256))
    )


def _expand_url_expressions(urls_df: DataFrame, rules: DataFrame) -> DataFrame:
    """Explode each URL into one row per expression, with the expression's ``digest``.

    Hosts and paths are truncated only at sizes that occur in the rules: a host label count, a path
    depth or, for rules without a trailing slash, a path length. The number of expressions per URL
    is therefore bounded by the rules, regardless of URL length.
    """
    is_directory = col("path").endswith("/")
    rule_sizes = rules.agg(
        collect_set(regexp_count("host", lit(r"\.")) + 1),
        collect_set(when(is_directory, regexp_count("path", lit("/")))),
        collect_set(when(~is_directory, length("path"))),
    ).first()
    label_counts, path_depths, path_lengths = (
        lit(sorted(sizes)).cast("array<int>") for sizes in rule_sizes
    )

    def substring_index(col_name: str, delimiter: str, count: Column) -> Column:
        return call_function("substring_index", col(col_name), lit(delimiter), count)

    host_suffixes = transform(
        label_counts, lambda count: substring_index("host", ".", -count)
    )
    directory_ends = transform(
        path_depths, lambda depth: length(substring_index("path", "/", depth)) + 1
    )
    path_prefixes = transform(
        concat(directory_ends, path_lengths), lambda end: left("path", end)
    )
    return (
        urls_df.withColumn("suffix", explode(array_distinct(host_suffixes)))
        .withColumn("beginning", explode(array_distinct(path_prefixes)))
        .select(
            "host", "path", sha2(concat("suffix", "beginning"), 256).alias("digest")
        )
    )
