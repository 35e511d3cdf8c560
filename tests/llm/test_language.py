"""Test language identification on held-out documents, and its kernel against exact n-gram sets."""

import math
import zlib

import numpy as np
import pytest

from kerbside.llm import language, queries
from tests.llm.corpus import (
    make_edge_case_documents,
    count_occurrences,
    make_document,
    make_df,
    generate_text,
    read_rows,
    make_documents_df,
    write_corpus,
)


@pytest.fixture(scope="module")
def model(spark):
    return language.fit_language_model(
        make_df(spark, "documents", make_edge_case_documents())
    )


def test_predicts_language_of_held_out_documents(spark, corpus):
    rows, predictions = read_rows(corpus, "documents"), queries.language_predictions(
        spark, corpus
    )
    predictions = predictions.collect()
    assert [row.doc_id for row in predictions] == [row[0] for row in rows]
    correct = []
    for (doc_id, text, lang, *_), row in zip(rows, predictions):
        assert row.held_out == (
            doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 0
        )
        assert 0 <= row.score <= 1
        assert (row.lang_pred == "und") == (not any(map(str.isalpha, text or "")))
        if row.held_out and row.lang_pred != "und":
            correct.append(row.lang_pred == lang)
    assert sum(correct) >= 0.98 * len(correct)


def test_held_out_labels_do_not_leak_into_predictions(spark, tmp_path, awkward_corpus):
    relabelled = [
        (
            doc_id,
            text,
            "xx" if zlib.crc32(str(doc_id).encode()) % 5 == 0 else lang,
            "other",
            n_chars,
        )
        for doc_id, text, lang, _, n_chars in reversed(make_edge_case_documents())
    ]
    data_dirs = awkward_corpus, write_corpus(tmp_path, documents=relabelled)
    baseline, actual = (
        count_occurrences(queries.language_predictions(spark, data_dir))
        for data_dir in data_dirs
    )
    assert baseline == actual


def test_kernel_approximates_ngram_cosine_similarity(spark):
    def extract_ngrams(text):
        padded = f" {text.lower()} "
        return {
            padded[start : start + n]
            for n in range(1, 5)
            for start in range(len(padded))
        }

    landmark = generate_text(0, 40)
    texts = [
        landmark.upper(),
        generate_text(1, 90),
        generate_text(2, 30, "de"),
        "",
        "a",
    ]
    kernel = language.fit_language_model(make_documents_df(spark, [landmark])).kernel
    ngrams = extract_ngrams(landmark)
    expected = [
        len(ngrams & extract_ngrams(t))
        / math.sqrt(len(ngrams) * len(extract_ngrams(t)))
        for t in texts
    ]
    assert np.allclose(kernel.matrix(texts).ravel(), expected, atol=0.02)


def test_learns_rare_language_from_small_sample(spark):
    rows = [make_document(n, generate_text(n, 40)) for n in range(600)] + [
        make_document(0, generate_text(0, 40, "fr"), "fr")
    ]
    model = language.fit_language_model(
        make_df(spark, "documents", rows), sample_rows=20, landmarks=8
    )
    assert model.languages == ("en", "fr") and model.weights.shape == (8, 2)


def test_filter_keeps_only_languages_seen_in_training(spark, model):
    texts = [
        generate_text(900, 80),
        generate_text(901, 6, "de"),
        None,
        "",
        "12 34",
        "这是为测试而编造的一段文字" * 9,
    ]
    docs = make_documents_df(spark, texts)
    filtered_docs = language.filter_by_language_score(docs, model)
    assert filtered_docs.columns == docs.columns and sorted(
        row.doc_id for row in filtered_docs.collect()
    ) == [0, 1]


def test_model_without_labels_rejects_only_non_alphabetic_texts(spark):
    docs = make_df(
        spark,
        "documents",
        [make_document(0, "some words", None), make_document(1, "42", None)],
    )
    model = language.fit_language_model(docs)
    assert count_occurrences(docs.select(model.predict(docs.text))) == {
        (("und", 0.0),): 2
    }
    assert count_occurrences(
        language.filter_by_language_score(docs, model), "doc_id"
    ) == {(0,): 1}
