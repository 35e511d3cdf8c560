"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
except the last preserve the input columns and return an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, when

from kerbside.llm import language, mixing, queries, secrets, simhash
from kerbside.llm.frames import store
from kerbside.session import build_session
from kerbside.sources.scratch import scratch_folder

# Set this config to a persistent directory so that later runs scan only new texts.
LEDGER_SETTING = "spark.kerbside.secretLedger"


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that match none of the labelled languages, including null or empty ones."""
    return language.filter_by_language_score(docs, language.fit_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the lowest id per group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=3)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a redaction marker and update ``n_chars``. Other rows are unchanged."""
    ledger_path = spark.conf.get(LEDGER_SETTING, None) or scratch_folder(
        spark, "ledger"
    )
    redacted_length = when(
        col("text").contains(secrets.REDACTION_MARKER), length("text")
    )
    redacted_df = secrets.SecretLedger(spark, ledger_path).redact(docs)
    return redacted_df.withColumn("n_chars", coalesce(redacted_length, "n_chars"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to approximate each source's target word count."""
    return mixing.MixPlan(docs, queries.training_recipe()).documents()


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token ids, token count, and id and text digests for each row, including duplicates."""
    return queries.token_digests(docs, with_ids=True)


STAGES = [
    ("language_id", identify_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materializing intermediate results as Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    for stage in upstream_stages:
        docs = store(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the tokenized mix")
    args = parser.parse_args()
    with build_session("corpus-pipeline") as spark:
        run(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
