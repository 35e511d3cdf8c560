"""Test BPE encoding and decoding against the tokenizers library run on unsplit texts."""

import hashlib
import os
import random
import struct
from collections import Counter

import pytest
from tokenizers import Tokenizer

from kerbside.llm import queries
from kerbside.llm.bpe import WordBpe
from tests.llm.corpus import count_occurrences, read_rows, make_documents_df
from tests.rows import get_executed_plan

FRAGMENTS = [
    *"aZé İΣςß.,!?'s1²<|> \t\n\x0b\x00\x1c\x85\u00a0\u2003\u0301\u030cJ\u0958中😀\U0001e4d0",
    *["'ll", "<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>", "word", "</w>"],
]


@pytest.fixture(scope="module")
def path():
    return f"{os.environ['TOKENIZER_DIR']}/{queries.TOKENIZER_FILE}"


def test_digests_match_reference_tokenizer(spark, corpus, path):
    tokenizer = Tokenizer.from_file(path)
    expected = Counter()
    for doc_id, text, *_ in read_rows(corpus, "documents"):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False).encode()
        packed = struct.pack(f"<{len(ids)}I", *ids)
        digests = [hashlib.sha256(data).hexdigest() for data in (packed, decoded)]
        expected[doc_id, len(ids), *digests] += 1
    assert count_occurrences(queries.bpe_round_trip(spark, corpus)) == expected


def test_encoding_fuzzed_text_matches_reference_across_batches(spark, path):
    rng = random.Random(1)
    tokenizer = Tokenizer.from_file(path)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(60))) for _ in range(1500)]
    encoded = WordBpe.from_file(path).encode(make_documents_df(session, texts))
    assert {row.doc_id: row.ids for row in encoded.collect()} == {
        n: tokenizer.encode(text, add_special_tokens=False).ids
        for n, text in enumerate(texts)
    }


def test_decoding_skips_unknown_ids_and_avoids_shuffle(spark, path):
    tokenizer = Tokenizer.from_file(path)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    id_lists = [
        None,
        [],
        [320],
        [10**6] * 20 + [5, None, 49407],
        list(range(200)),
        [7] * 8,
        [7] * 9,
    ]
    rows = [(row_id, ids, "stale") for row_id, ids in enumerate(id_lists)]
    decoded = WordBpe.from_file(path).decode(
        session.createDataFrame(rows, "row int, ids array<int>, decoded string")
    )
    assert dict(decoded.collect()) == {
        row_id: tokenizer.decode(
            [i for i in ids or [] if i is not None], skip_special_tokens=False
        )
        for row_id, ids in enumerate(id_lists)
    }
    assert "hashpartitioning" not in get_executed_plan(decoded)


def test_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="word by word"):
        WordBpe.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
