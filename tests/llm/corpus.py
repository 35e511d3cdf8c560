"""Helpers for building small corpus tables. All content is synthetic test data."""

import random
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
}

SYLLABLES = {
    "en": "th ing er sh wh ea ly and of".split(),
    "fr": "eau oi é ç ment que ier aux le".split(),
    "de": "sch ung ä ü ß ei keit pf der".split(),
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """row key digest blob block words ids size pool lot fingerprint component_id found score
    identity findings host path rule verdict license id vector part payload content a.b""".split()


def generate_text(seed: int, num_words: int, lang: str = "en") -> str:
    """Generate random pseudo-words that resemble the given language."""
    rng = random.Random(seed)
    syllables = SYLLABLES[lang]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_document(doc_id, text, lang="en", source="web") -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


def make_edge_case_documents() -> list[tuple]:
    """Build typical documents plus nulls, blanks, a long text, and duplicate texts, ids and rows."""
    languages = list(SYLLABLES)
    sources = ["web", "web", "books", "Äther", None]
    base_docs = [
        make_document(
            n,
            generate_text(n, 30 + 7 * n, languages[n % 3]),
            languages[n % 3],
            sources[n % 5],
        )
        for n in range(45)
    ]
    return base_docs + [
        make_document(100, None),
        make_document(101, ""),
        make_document(102, " \t\r\n"),
        make_document(103, "1234 ... 5678", lang=None),
        make_document(104, generate_text(104, 70_000)),
        make_document(105, base_docs[30][1]),
        make_document(106, base_docs[30][1].upper()),
        make_document(-7, "Ünï 😀 x\u00a0y"),
        make_document(2**62, "one"),
        make_document(3, generate_text(200, 50)),
        make_document(None, generate_text(201, 60)),
        (None, None, None, None, None),
        base_docs[9],
    ]


def table(name: str, rows: list[tuple]) -> pa.Table:
    schema = SCHEMAS[name]
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    """Build a three-partition DataFrame with extra columns that collide with operator column names."""
    extra_columns = [lit("extra").alias(name) for name in CONFLICTING_COLUMNS]
    return (
        spark.createDataFrame(table(name, rows))
        .repartition(3)
        .select("*", *extra_columns)
    )


def make_documents_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential ids starting at zero."""
    return make_df(
        spark,
        "documents",
        [make_document(*id_and_text) for id_and_text in enumerate(texts)],
    )


def write_corpus(data_dir: Path, **rows_by_table: list[tuple]) -> str:
    """Write the corpus tables as Parquet and return the directory. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            table(name, rows_by_table.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_rows(data_dir: str, name: str) -> list[tuple]:
    arrow_table = pq.read_table(
        f"{data_dir}/{name}.parquet", columns=SCHEMAS[name].names
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def run_sql_on_pages(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.register("pages", pq.read_table(f"{data_dir}/pages.parquet"))
        return pa.table(connection.sql(sql))


def count_occurrences(df: DataFrame, *columns: str) -> Counter:
    """Count occurrences of each row, or of each combination of values in ``columns`` if given."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))
