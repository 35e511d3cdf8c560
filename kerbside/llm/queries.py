"""Queries that run the corpus operators with standard settings on a directory of tables.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id, url,
html) and ``embeddings`` (vec_id, embedding), each stored as ``<name>.parquet``.
"""

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    get_json_object,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
    when,
)

from kerbside.llm import (
    language,
    licenses,
    mixing,
    neighbours,
    secrets,
    simhash,
    urls,
    warc,
)
from kerbside.llm.bpe import WordBpe
from kerbside.llm.frames import store, text_or_empty
from kerbside.operators.joins import lookup_join
from kerbside.sources.scratch import scratch_folder

TOKENIZER_FILE = "word_bpe_49k.json"

URL_RULES = """
VALUES ('com', '/', 'allow'),
       ('example.com', '/en/', 'block'),
       ('www.example.com', '/en/', 'allow'),
       ('net', '/es/', 'block'),
       ('net', '/fr/', 'block') AS rules(host, path, verdict)
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best-matching license and all detected licenses for each document."""
    results = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    return results.withColumn("licenses", array_join("licenses", ","))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page with the URL rule that applies to it; unmatched pages are allowed."""
    return urls.apply_url_rules(
        read_table(spark, data_dir, "pages"), spark.sql(URL_RULES)
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of each vector whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.build_index(vectors, k=20).search(
        vectors.filter("vec_id % 20 = 0"), k=20
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's source target and the number of its words sampled into the mix."""
    return mixing.MixPlan(
        read_table(spark, data_dir, "documents"), training_recipe()
    ).report()


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the first document in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on 80% and flagging the rest as ``held_out``."""
    docs = read_table(spark, data_dir, "documents")
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    prediction = language.fit_language_model(docs.filter(~held_out)).predict(
        text_or_empty("text")
    )
    return docs.select(
        "doc_id",
        coalesce(held_out, lit(False)).alias("held_out"),
        prediction.alias("found"),
    ).select("doc_id", "held_out", col("found.lang").alias("lang_pred"), "found.score")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the pages to WARC archives, read them back and report each page's capture."""
    archive_dir = scratch_folder(spark, "archives")
    warc.write_archives(
        read_table(spark, data_dir, "pages"), archive_dir, datetime.now(UTC)
    )
    captures = warc.assemble_captures(
        warc.read_records(spark, archive_dir), payloads=False
    )

    metadata = col("metadata")[0]["payload"].cast("string")
    payload_record = coalesce("original", "capture")
    pages = store(
        captures.select(
            get_json_object(metadata, "$.page_id").cast("long").alias("page_id"),
            payload_record["payload_bytes"].alias("payload_bytes"),
            payload_record["payload_digest"].alias("payload_digest"),
            "capture.record_type",
            "capture.record_id",
            payload_record["record_id"].alias("stored_in"),
        )
    )
    page_lookup = (
        pages.select("record_id", "page_id").toDF("stored_in", "refers_to").distinct()
    )
    return (
        lookup_join(pages, page_lookup, ["stored_in"])
        .withColumn(
            "refers_to", when(col("record_type") == "revisit", col("refers_to"))
        )
        .drop("record_id", "stored_in")
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts and spans, plus a digest of the base rules' spans."""
    ledger = secrets.SecretLedger(spark, scratch_folder(spark, "ledger"))
    base_kinds = [rule.kind for rule in secrets.BASE_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return array_join(spans, ",")

    return ledger.scan(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_spans(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return token_digests(read_table(spark, data_dir, "documents"))


def training_recipe() -> mixing.MixConfig:
    """Return a mix config with a 1.5x budget, cyclic weights 5, 2 and 1, and at most two passes."""
    return mixing.MixConfig(mixing.cyclic_weights([5, 2, 1]), budget=1.5, max_passes=2)


def token_digests(
    docs: DataFrame, with_ids: bool = False, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode documents using ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    bpe = WordBpe.from_file(
        f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"
    )
    encoded = bpe.encode(docs).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        col("ids").alias("to_decode"),
        *(["ids"] if with_ids else []),
    )
    decoded = bpe.decode(encoded, "to_decode")
    return decoded.withColumn("decoded_sha256", sha2("decoded", 256)).drop("decoded")
