"""Test each stage of the corpus pipeline."""

from collections import Counter

import corpus_pipeline
from kerbside.llm.frames import store
from tests.llm.corpus import (
    make_edge_case_documents,
    make_document,
    make_df,
    generate_text,
)


def test_each_stage_transforms_previous_stage_output(spark):
    # The password is a dummy test value.
    doc_with_secret = make_document(
        300, generate_text(300, 80) + " password=not-a-real-one", source="books"
    )
    docs = input_docs = make_df(
        spark, "documents", [*make_edge_case_documents(), doc_with_secret]
    )
    results = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_docs.dtypes
        docs = store(stage(spark, docs, ""))
        results.append(docs.collect())
    raw, filtered, deduplicated, redacted, mixed, tokenized = (
        Counter(row.doc_id for row in rows) for rows in (input_docs.collect(), *results)
    )

    assert (
        {100, 101, 102, 103}
        <= set(raw - filtered)
        <= {100, 101, 102, 103, None, -7, 2**62}
    )
    assert filtered - deduplicated == Counter([9, 105, 106])
    assert redacted == deduplicated
    (redacted_doc,) = set(results[2]) - set(results[1])
    assert redacted_doc.text.endswith(
        "password=[REDACTED]"
    ) and redacted_doc.n_chars == len(redacted_doc.text)
    assert set(results[3]) <= set(results[2]) and mixed[300] == 2
    assert tokenized == mixed and all(
        len(row.ids) == row.n_tokens > 0 for row in results[4]
    )


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    result = corpus_pipeline.run(spark, empty_corpus)
    assert result.columns == [
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "ids",
        "decoded_sha256",
    ]
    assert result.collect() == []
