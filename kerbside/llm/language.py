"""Language identification by kernel ridge regression on a string kernel.

The blended-spectrum presence kernel measures similarity as the fraction of character n-grams, up
to a maximum length, that two texts share. Each text is compared with only a few landmark texts
(Nyström's method), and a one-vs-rest regression per language learns the landmark weights.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, xxhash64

from kerbside.functions.names import column
from kerbside.llm.frames import evaluate_once, store, text_or_empty, row_struct
from kerbside.operators.joins import lookup_join

UNDETERMINED = "und"

_SLOT_BITS = 16
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CHARS_PER_BATCH = 100_000
_TEXTS_PER_BATCH = 128
_TEXTS_PER_TRAINING_TASK = 500


@dataclass(frozen=True)
class StringKernel:
    """A string kernel over fixed ``landmarks``, each a row of packed n-gram presence bits."""

    longest_gram: int
    landmarks: np.ndarray

    def matrix(self, texts: Sequence[str]) -> np.ndarray:
        """Compute the kernel matrix: one row per text, one column per landmark, values in [0, 1]."""
        active_features = np.flatnonzero(
            np.unpackbits(np.bitwise_or.reduce(self.landmarks))
        )
        landmarks = np.unpackbits(self.landmarks, axis=1)[:, active_features].astype(
            np.float32
        )
        shared_counts = np.empty((len(texts), len(landmarks)))
        ngram_counts = np.empty(len(texts))
        for start in range(0, len(texts), _TEXTS_PER_BATCH):
            batch = slice(start, start + _TEXTS_PER_BATCH)
            presence = [
                _ngram_presence(text, self.longest_gram) for text in texts[batch]
            ]
            ngram_counts[batch] = [np.count_nonzero(row) for row in presence]
            shared_counts[batch] = (
                np.array([row.take(active_features) for row in presence], np.float32)
                @ landmarks.T
            )
        return shared_counts / np.sqrt(np.outer(ngram_counts, landmarks.sum(axis=1)))


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier. ``weights`` has one row per landmark and one column per language."""

    kernel: StringKernel
    languages: tuple[str, ...]
    weights: np.ndarray

    def predict(self, text: Column) -> Column:
        """Predict the language of the full text as a struct of ``lang`` and ``score``.

        The score is the highest regression output, clipped to [0, 1]; it is low for unseen scripts
        or languages. Ties are broken by language name. Returns ``und`` with score 0 if the text is
        null or has no letters, or if the model has no trained languages.
        """

        @arrow_udf("lang string, score double")
        def identify_language(batch: pa.Array) -> pa.Array:
            texts = batch.fill_null("").to_pylist()
            has_letter = np.array([any(map(str.isalpha, text)) for text in texts])
            raw_scores = np.full((len(texts), 1 + len(self.languages)), -np.inf)
            raw_scores[has_letter, 1:] = (
                self.kernel.matrix(texts) @ self.weights
            ).round(6)[has_letter]
            labels = pa.array([UNDETERMINED, *self.languages]).take(
                raw_scores.argmax(axis=1)
            )
            scores = pa.array(raw_scores.max(axis=1).clip(0, 1))
            return pa.StructArray.from_arrays([labels, scores], ["lang", "score"])

        return identify_language(text)


def fit_language_model(
    docs: DataFrame,
    text: str = "text",
    label: str = "lang",
    sample_rows: int = 6000,
    landmarks: int = 192,
    max_ngram_length: int = 4,
    reg_param: float = 1e-3,
) -> LanguageModel:
    """Fit a model on at most ``sample_rows`` labelled texts, roughly balanced across languages.

    Sampling uses a hash of the text, so it is independent of ids and partitioning. Duplicates count
    once, and rows with no label or no letters are excluded. Texts stay on the executors; only the
    landmark bits and a ``sample_rows`` x ``landmarks`` kernel matrix are collected to the driver.
    """
    sample = _balanced_sample(docs, text, label, sample_rows)

    @arrow_udf("binary")
    def pack_presence_bits(texts: pa.Array) -> pa.Array:
        presence = (
            _ngram_presence(text, max_ngram_length) for text in texts.to_pylist()
        )
        return pa.array([np.packbits(row).tobytes() for row in presence], pa.binary())

    landmark_rows = (
        sample.orderBy("turn")
        .limit(landmarks)
        .select(pack_presence_bits("text"))
        .collect()
    )
    landmark_bits = np.frombuffer(
        b"".join(sorted(row[0] for row in landmark_rows)), np.uint8
    )
    kernel = StringKernel(
        max_ngram_length, landmark_bits.reshape(len(landmark_rows), 2**_SLOT_BITS // 8)
    )
    if not landmark_rows:
        return LanguageModel(kernel, (), np.zeros((0, 0)))

    @arrow_udf("array<double>")
    def compute_kernel_rows(texts: pa.Array) -> pa.Array:
        return pa.array(list(kernel.matrix(texts.to_pylist())), pa.list_(pa.float64()))

    training_data = sample.select(
        "turn", "label", compute_kernel_rows("text").alias("values")
    ).toArrow()
    training_data = training_data.sort_by(
        [("turn", "ascending"), ("label", "ascending")]
    )
    features = np.stack(training_data["values"].to_numpy())
    languages, label_indices = np.unique(
        training_data["label"].to_numpy(), return_inverse=True
    )

    feature_sums = np.zeros((len(languages), len(landmark_rows)))
    np.add.at(feature_sums, label_indices, features)
    normal_matrix = features.T @ features + reg_param * _landmark_kernel(
        kernel.landmarks
    )
    return LanguageModel(
        kernel, tuple(languages), np.linalg.lstsq(normal_matrix, feature_sums.T)[0]
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, text: str = "text", min_score: float = 0.4
) -> DataFrame:
    """Return the rows, unchanged, whose text scores at least ``min_score`` for a trained language.

    The default threshold accepts an even mix of two languages, which scores about 0.5. Texts that
    are null, empty or have no letters are dropped. A model with no languages drops only those.
    """
    if not model.languages:
        return docs.filter(_has_letter(text_or_empty(text)))
    predictions = docs.select(
        row_struct(), evaluate_once(model.predict(text_or_empty(text))).alias("found")
    )
    is_identified = (col("found.lang") != UNDETERMINED) & (
        col("found.score") >= min_score
    )
    return predictions.filter(is_identified).select("row.*")


def _balanced_sample(
    docs: DataFrame, text: str, label: str, sample_rows: int
) -> DataFrame:
    """Sample evenly across languages; ``turn`` estimates a text's hash rank within its language."""
    labelled = docs.select(
        column(label).cast("string").alias("label"), text_or_empty(text).alias("text")
    )
    labelled = labelled.filter(col("label").isNotNull())
    label_counts = store(labelled.groupBy("label").count())
    approx_rank = (xxhash64("text", "label") / 2.0**64 + 0.5) * col("count")
    return store(
        lookup_join(labelled, label_counts, ["label"])
        .select("label", "text", approx_rank.alias("turn"))
        .filter((col("turn") <= sample_rows) & _has_letter(col("text")))
        .distinct()
        .orderBy("turn")
        .limit(sample_rows)
        .repartition(sample_rows // _TEXTS_PER_TRAINING_TASK + 1)
    )


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _ngram_presence(text: str, max_ngram_length: int) -> np.ndarray:
    """Return a boolean presence vector of the text's hashed n-grams, ignoring case."""
    padded = f" {text.lower()} "
    presence = np.zeros(2**_SLOT_BITS, bool)
    for start in range(0, len(padded), _CHARS_PER_BATCH):
        chunk = padded[start : start + _CHARS_PER_BATCH + max_ngram_length]
        code_points = np.frombuffer(chunk.encode("utf-32-le"), np.uint32)
        ngram_hashes = np.ones(len(code_points) + 1, np.uint32)
        for offset in range(max_ngram_length):
            ngram_hashes = (ngram_hashes[:-1] + code_points[offset:]) * _HASH_MULTIPLIER
            presence[(ngram_hashes >> (32 - _SLOT_BITS)).astype(np.intp)] = True
    return presence


def _landmark_kernel(landmarks: np.ndarray) -> np.ndarray:
    bitsets = landmarks.view(np.uint64)
    shared_counts = np.array(
        [np.bitwise_count(bitsets & row).sum(axis=1) for row in bitsets]
    )
    return shared_counts / np.sqrt(
        np.outer(shared_counts.diagonal(), shared_counts.diagonal())
    )
