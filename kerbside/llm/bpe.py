"""BPE encoding via a join on distinct words, and decoding via a join on the vocabulary.

Spark splits the texts into words. Documents are then stored in dictionary-encoded *blocks*: each
holds its distinct words and a dictionary index for every occurrence. Only the distinct words are
joined with the word table, so even the most frequent word is shuffled at most once per block. The
token ids are collected in dictionary order and looked up by index for each occurrence.
"""

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_list,
    concat_ws,
    get,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType
from tokenizers import Tokenizer

from kerbside.functions.names import column
from kerbside.llm.frames import store, text_or_empty
from kerbside.sources.frames import create_literal_df

# No token spans whitespace or joins a lowercase letter to this trailing punctuation. Casing,
# accents and further splitting are left to the tokenizer, as the JVM's Unicode tables differ.
_TRAILING_PUNCTUATION_PATTERN = r"[.,;:!?](?<=[a-zß-öø-ÿ].)"

# Join blocks to the word table in waves, so only part of the shuffle is on disk at a time.
_TASK_WAVES = 3
# Bit offset of the partition id in ``monotonically_increasing_id``.
_TASK_SHIFT = 33
# Per-row overhead far exceeds the cost of an id lookup, so the decode join packs several per row.
_IDS_PER_ROW = 16
_WORDS_PER_BLOCK = 6_000_000


@dataclass(frozen=True)
class WordBpe:
    """A tokenizer that discards whitespace, stored as a tokenizers library JSON ``definition``.

    ``id_type`` is the smallest NumPy dtype that can hold its token ids.
    """

    definition: str
    id_type: np.dtype

    @classmethod
    def from_file(cls, path: str | Path) -> "WordBpe":
        """Load a tokenizer file. The path does not need to be accessible from executors.

        Raises ``ValueError`` if the tokens contain spaces or the tokenizer requires a decoder.
        """
        definition = Path(path).read_text(encoding="utf-8")
        tokenizer = _load(definition)
        per_word_ids = [
            token
            for word in ("An", "end", ".")
            for token in _encode_token_ids(tokenizer, word)
        ]
        if (
            tokenizer.decoder is not None
            or _encode_token_ids(tokenizer, "An \nend.") != per_word_ids
        ):
            raise ValueError(f"{path} is not a tokenizer that works word by word")
        return cls(definition, np.min_scalar_type(max(tokenizer.get_vocab().values())))

    def encode(
        self, docs: DataFrame, key: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Tokenize each input row, returning its ``key``, token ``ids`` and ``packed_ids``.

        ``packed_ids`` holds the ids as little-endian uint32, the format training loaders expect.
        No special tokens, truncation or padding are applied. Null or blank text yields no ids.
        The key is passed through, so it may be null or duplicated. Other columns are ignored.
        """
        single_line = replace(text_or_empty(text), lit("\n"), lit(" "))
        spaced_text = regexp_replace(single_line, _TRAILING_PUNCTUATION_PATTERN, " $0")
        doc_words = docs.select(column(key), split(spaced_text, " ")).toDF(
            "key", "words"
        )
        key_type = doc_words.schema["key"].dataType
        batch_schema = StructType().add("keys", ArrayType(key_type))
        batch_schema.add("word_counts", ArrayType(IntegerType())).add(
            "positions", "binary"
        )
        block_schema = StructType().add("batches", ArrayType(batch_schema))
        block_schema.add("words", ArrayType(StringType()))
        blocks = doc_words.mapInArrow(_to_blocks, block_schema)
        blocks = store(blocks.withColumn("block", monotonically_increasing_id()))

        block_words = blocks.select(
            "block", posexplode("words").alias("position", "word")
        )
        word_lookup = store(self.word_table(block_words))
        ordered_ids = sort_array(collect_list(struct("position", "ids")))["ids"]
        pack_udf = arrow_udf(_pack_word_ids, "lengths binary, ids binary")
        wave_key = shiftright("block", _TASK_SHIFT) + col("block") % 2**_TASK_SHIFT
        wave_results = [
            store(
                block_words.filter(wave_key % _TASK_WAVES == wave)
                .join(word_lookup, "word")
                .groupBy("block")
                .agg(pack_udf(ordered_ids).alias("answer"))
            )
            for wave in range(_TASK_WAVES)
        ]

        blocks_with_ids = blocks.drop("words").join(
            reduce(DataFrame.union, wave_results), "block"
        )
        schema = StructType().add("key", key_type).add("ids", ArrayType(IntegerType()))
        schema.add("packed_ids", "binary")
        encoded = blocks_with_ids.mapInArrow(
            partial(_from_blocks, self.id_type), schema
        )
        return encoded.withColumnRenamed("key", key)

    def word_table(self, words: DataFrame) -> DataFrame:
        """Build a lookup table from each distinct ``word`` to its ``ids`` as ``id_type`` bytes."""
        definition = self.definition
        id_type = self.id_type

        @arrow_udf("binary")
        def encode_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            # Spark already runs a task on every core.
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            tokenizer = _load(definition)
            for batch in batches:
                encodings = tokenizer.encode_batch_fast(
                    batch.to_pylist(), add_special_tokens=False
                )
                yield pa.array(
                    [np.array(enc.ids, id_type).tobytes() for enc in encodings],
                    pa.binary(),
                )

        return words.select("word").distinct().withColumn("ids", encode_words("word"))

    def decode(
        self, encoded: DataFrame, ids: str = "ids", output_col: str = "decoded"
    ) -> DataFrame:
        """Replace the ``ids`` column with its decoded tokens, joined by spaces.

        Null and unknown ids are skipped, and a null or empty array decodes to an empty string. An
        existing ``output_col`` is overwritten. The vocabulary table is no larger than the
        tokenizer file. It is broadcast, which keeps a row's tokens together and avoids a shuffle.
        """
        vocabulary = _load(self.definition).get_vocab()
        vocab_columns = {"id": list(vocabulary.values()), "piece": list(vocabulary)}
        # Materialize so the plan doesn't embed a copy of the rows for every join.
        vocab_lookup = store(
            create_literal_df(encoded.sparkSession, **vocab_columns).coalesce(1)
        )
        slots = [(f"id{slot}", f"piece{slot}") for slot in range(_IDS_PER_ROW)]
        passthrough_cols = encoded.drop(ids, output_col).columns

        def build_chunk(start: Column) -> Column:
            id_cols = [
                get("ids", start + slot).alias(name)
                for slot, (name, _) in enumerate(slots)
            ]
            return struct(start.alias("start"), *id_cols)

        # Add a placeholder field because Arrow can't transfer an empty struct.
        row = struct(*map(column, passthrough_cols), lit(True).alias(output_col)).alias(
            "row"
        )
        chunk_starts = sequence(
            lit(0), greatest(size("ids") - 1, lit(0)), lit(len(slots))
        )
        tokens = encoded.select(row, column(ids).alias("ids"))
        tokens = tokens.select("row", inline(transform(chunk_starts, build_chunk)))
        for slot_cols in slots:
            tokens = tokens.join(
                broadcast(vocab_lookup).toDF(*slot_cols), slot_cols[0], "left"
            )
        text_chunks = tokens.select(
            when(col("start") == 0, col("row")).alias("row"),
            concat_ws(" ", *[name for _, name in slots]).alias("text"),
        )
        restored_cols = [col("row")[name].alias(name) for name in passthrough_cols]
        decoded = text_chunks.mapInArrow(_concat_text_chunks, text_chunks.schema)
        return decoded.select(*restored_cols, col("text").alias(output_col))


def _load(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode_token_ids(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode(text, add_special_tokens=False).ids


def _to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group batches into blocks of a few million words, yielding one row per block."""
    buffered, num_words = [], 0
    for keys, words in (batch.columns for batch in batches):
        encoded_words = words.flatten().dictionary_encode()
        # Copy the keys so they don't keep the whole batch in memory.
        buffered.append(
            (pa.concat_arrays([keys]), words.value_lengths(), encoded_words)
        )
        if (num_words := num_words + len(encoded_words)) >= _WORDS_PER_BLOCK:
            yield _block(*zip(*buffered))
            buffered, num_words = [], 0
    if buffered:
        yield _block(*zip(*buffered))
    buffered.clear()
    pa.default_memory_pool().release_unused()


def _block(keys: tuple, word_counts: tuple, words: tuple) -> pa.RecordBatch:
    """Merge batches into one block. Frequent words get the lowest indices, which compress best."""
    index_maps = (
        pa.chunked_array([encoded.dictionary for encoded in words])
        .dictionary_encode()
        .chunks
    )
    dictionary = index_maps[0].dictionary
    counts = np.zeros(len(index_maps[0].dictionary), np.int64)
    for encoded, index_map in zip(words, index_maps):
        counts[index_map.indices] += np.bincount(encoded.indices)
    frequencies = pa.table({"count": counts, "word": dictionary})
    order = pc.sort_indices(
        frequencies, [("count", "descending"), ("word", "ascending")]
    )
    ranks = np.argsort(order.to_numpy())
    positions = [
        _compress(ranks[index_map.indices][encoded.indices])
        for encoded, index_map in zip(words, index_maps)
    ]
    fields = [
        pa.concat_arrays(list(map(_to_single_list_array, arrays)))
        for arrays in (keys, word_counts)
    ]
    batches = pa.StructArray.from_arrays(
        [*fields, positions], ["keys", "word_counts", "positions"]
    )
    columns = {
        "batches": _to_single_list_array(batches),
        "words": _to_single_list_array(dictionary.take(order)),
    }
    return pa.record_batch(columns)


def _from_blocks(
    id_type: np.dtype, rows: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Expand each block into its original batches, replacing words with token ids."""
    for block in (
        block for record_batch in rows for block in record_batch.to_struct_array()
    ):
        word_ids = _unpack_word_ids(block["answer"])
        for batch in block["batches"].values:
            encoded_words = word_ids.take(_decompress(batch["positions"].as_buffer()))
            offsets = np.append(0, batch["word_counts"].values).cumsum()
            encoded_docs = pa.ListArray.from_arrays(offsets, encoded_words)
            doc_buffers = pc.binary_join(
                encoded_docs, pa.scalar(b"", encoded_words.type)
            ).to_pylist()
            ids = [
                np.frombuffer(buffer, id_type).astype("<i4") for buffer in doc_buffers
            ]
            id_lists = pa.array(ids, pa.list_(pa.int32()))
            packed_ids = [row.tobytes() for row in ids]
            yield pa.record_batch(
                {"key": batch["keys"].values, "ids": id_lists, "packed_ids": packed_ids}
            )


def _concat_text_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate each document's chunks, which start at a non-null ``row`` and may span batches."""
    buffered = []
    for batch in batches:
        doc_starts = pc.indices_nonzero(batch["row"].is_valid())
        if len(doc_starts):
            last_start = doc_starts[-1].as_py()
            yield _concat_batch_chunks(
                pa.concat_batches([*buffered, batch.slice(0, last_start)])
            )
            buffered, batch = [], batch.slice(last_start)
        buffered.append(batch)
    if buffered:
        yield _concat_batch_chunks(pa.concat_batches(buffered))


def _concat_batch_chunks(batch: pa.RecordBatch) -> pa.RecordBatch:
    rows, chunks = batch.columns
    doc_starts = pc.indices_nonzero(rows.is_valid()).to_numpy().astype(np.int64)
    is_nonempty = pc.binary_length(chunks).to_numpy() > 0
    offsets = np.append(0, is_nonempty.cumsum())[np.append(doc_starts, len(chunks))]
    doc_chunks = pa.ListArray.from_arrays(offsets, chunks.filter(is_nonempty))
    texts = pc.binary_join(doc_chunks, pa.scalar(" ", chunks.type))
    return pa.record_batch([rows.take(doc_starts), texts], batch.schema)


def _pack_word_ids(answers: pa.Array) -> pa.Array:
    """Compress each block's per-word token ids, at a much better ratio than shuffle compression."""
    lengths = [
        _compress(pc.binary_length(word_ids.values).to_numpy()) for word_ids in answers
    ]
    concatenated = pc.binary_join(answers, pa.scalar(b"", answers.type.value_type))
    ids = [zstandard.compress(id_bytes.as_buffer()) for id_bytes in concatenated]
    return pa.StructArray.from_arrays([lengths, ids], ["lengths", "ids"])


def _unpack_word_ids(packed: pa.StructScalar) -> pa.Array:
    offsets = np.append(0, _decompress(packed["lengths"].as_buffer())).cumsum()
    buffers = [
        pa.py_buffer(offsets),
        pa.py_buffer(zstandard.decompress(packed["ids"].as_buffer())),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, *buffers])


def _to_single_list_array(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _compress(values: np.ndarray) -> bytes:
    """Compress 32-bit integers as four byte planes, since the high bytes are mostly zero."""
    return zstandard.compress(
        values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1
    )


def _decompress(data: pa.Buffer) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1)
    return byte_planes.T.copy().view("<u4").ravel()
