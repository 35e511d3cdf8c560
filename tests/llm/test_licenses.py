"""Test license scanning against a brute-force comparison of every line span with every template."""

import random
import re
import textwrap
from collections import Counter
from itertools import pairwise

import pytest

from kerbside.llm import queries
from kerbside.llm.license_templates import TEMPLATES
from kerbside.llm.licenses import scan_licenses
from tests.llm.corpus import (
    count_occurrences,
    generate_text,
    read_rows,
    make_documents_df,
)
from tests.rows import get_executed_plan


def _bigrams(text):
    return set(pairwise(re.findall(r"[^\W_]+", text.lower())))


def _rewrap_text(text):
    """Rewrap text and remove blank lines, keeping each copyright notice on its own line."""
    parts = re.split(r"(?m)^( *Copyright \(C\) \d{4}.*)$", text)
    parts[::2] = [
        textwrap.fill(part, 60, break_long_words=False) for part in parts[::2]
    ]
    return "\n".join(parts)


def _line_span_stats(text, template_bigrams):
    """Yield each line span's start, length, bigram count and bigram overlap with each template."""
    lines = [
        words
        for line in text.lower().split("\n")
        if (words := re.findall(r"[^\W_]+", line))
    ]
    for start in range(len(lines)):
        span_bigrams, prev_tail, overlaps = set(), [], [0] * len(template_bigrams)
        for length, words in enumerate(lines[start:], 1):
            new_bigrams, prev_tail = (
                set(pairwise(prev_tail + words)) - span_bigrams,
                words[-1:],
            )
            span_bigrams |= new_bigrams
            overlaps = [
                count + len(new_bigrams & bigrams)
                for count, bigrams in zip(overlaps, template_bigrams)
            ]
            yield start, length, len(span_bigrams), overlaps


def _make_scanner(templates, threshold):
    license_bigrams = [
        (name, _bigrams(text)) for name, texts in templates.items() for text in texts
    ]

    def scan(text):
        candidates = []
        for start, length, size, overlaps in _line_span_stats(
            text, [bigrams for _, bigrams in license_bigrams]
        ):
            score, name = min(
                (-2 * s / (size + len(t)), n)
                for s, (n, t) in zip(overlaps, license_bigrams)
            )
            if -score >= threshold:
                candidates.append((size * (score + 2 / 3), length, start, score, name))
        matches, matched_lines = [], set()
        for _, length, start, score, name in sorted(candidates):
            if matched_lines.isdisjoint(range(start, start + length)):
                matched_lines.update(range(start, start + length))
                matches.append((score, name))
        score, name = min(matches, default=(0, None))
        return name, -score, ",".join(sorted({name for _, name in matches}))

    return scan


def test_query_matches_brute_force(spark, corpus):
    scan = _make_scanner(TEMPLATES, 0.8)
    result = queries.license_scan(spark, corpus)
    rows = read_rows(corpus, "documents")
    assert count_occurrences(result) == Counter(
        (doc_id, *scan(text or "")) for doc_id, text, *_ in rows
    )
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", get_executed_plan(result))


@pytest.mark.parametrize("threshold", [0.4, 0.8, 1.0])
def test_size_pruning_preserves_all_matches(spark, threshold):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(150)]
    templates = {f"L{size}": [" ".join(words[:size])] for size in (2, 3, 4, 7, 31, 61)}
    texts = [" ".join(words[rng.randrange(2) : size]) for size in range(150)]
    actual = scan_licenses(
        make_documents_df(spark, texts), templates, threshold
    ).collect()
    scan = _make_scanner(templates, threshold)
    assert {
        n: (name, score, ",".join(licenses)) for n, name, score, licenses in actual
    } == {n: scan(text) for n, text in enumerate(texts)}


def test_detects_licenses_in_common_formats(spark):
    def format_as_comment(text):
        return textwrap.indent(textwrap.fill(text, 60), " * ")

    cases = {
        f"MIT License\n\nCopyright (c) 2020 Someone Made Up\n{TEMPLATES['MIT'][-1]}": [
            "MIT"
        ],
        f"/*\n{format_as_comment(TEMPLATES['GPL-2.0'][1])}\n */\n{generate_text(1, 500)}": [
            "GPL-2.0"
        ],
        f"{generate_text(2, 90_000)}\nRELEASED UNDER THE MIT LICENCE": ["MIT"],
        "Copyright © 2021 Nobody Real Ltd. All rights reserved.": [
            "LicenseRef-Proprietary"
        ],
        "Licensed under CC BY-NC 4.0.\nLicensed under the MIT License": [
            "CC-BY-NC-4.0",
            "MIT",
        ],
        "She studied at MIT and lost her driving license.": [],
    }
    result = scan_licenses(make_documents_df(spark, list(cases))).select(
        "doc_id", "licenses"
    )
    assert dict(result.collect()) == dict(enumerate(cases.values()))


@pytest.mark.parametrize("threshold", [0.4, 0.8])
def test_spans_of_short_or_repeated_lines_match_brute_force(spark, threshold):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(40)]
    templates = {
        f"L{end}": [" ".join(words[end // 3 : end])] for end in (2, 6, 9, 20, 24, 40)
    }
    texts = ["w2 w3\n" * 1000 + "w4\nw5"]
    scan = _make_scanner(templates, threshold)
    expected = [scan("w2 w3\n" * 20 + "w4\nw5")]
    for _ in range(100):
        parts = [
            word
            for _ in range(4)
            for word in words[rng.randrange(15) : rng.randrange(41)]
        ]
        texts.append(
            "".join(word + rng.choice([" ", " ", " ", "\n", "\n\n"]) for word in parts)
        )
        expected.append(scan(texts[-1]))
    actual = sorted(
        scan_licenses(make_documents_df(spark, texts), templates, threshold).collect()
    )
    assert [
        (name, score, ",".join(licenses)) for _, name, score, licenses in actual
    ] == expected


def test_detects_every_template_embedded_in_long_text(spark):
    prefix, suffix = (textwrap.fill(generate_text(seed, 600), 80) for seed in (1, 2))
    cases = [
        (name, f"{prefix}{separator}{license_text}{separator}{suffix}")
        for name, variants in TEMPLATES.items()
        for text in variants
        for license_text, separator in ((text, "\n\n"), (_rewrap_text(text), "\n"))
    ]
    actual = scan_licenses(
        make_documents_df(spark, [text for _, text in cases])
    ).collect()
    assert sorted(actual) == [
        (n, name, 1.0, [name]) for n, (name, _) in enumerate(cases)
    ]


def test_license_match_includes_copyright_line_but_not_other_notices(spark):
    # The copyright holder is fictional.
    terms = re.sub(
        "(?i)the copyright holders?", "Nobody Real Ltd", TEMPLATES["BSD-3-Clause"][2]
    )
    header = textwrap.indent(
        f"Copyright 2011 Nobody Real Ltd\nAll rights reserved.\n{terms}", "# "
    )
    texts = [
        header + generate_text(1, 900),
        f"{header}Licensed under CC BY 4.0.\n{generate_text(1, 900)}",
    ]
    result = scan_licenses(make_documents_df(spark, texts)).select("doc_id", "licenses")
    assert dict(result.collect()) == {
        0: ["BSD-3-Clause"],
        1: ["BSD-3-Clause", "CC-BY-4.0"],
    }


def test_detects_full_license_texts_without_their_quoted_notices(spark):
    names = """Apache-2.0 CC-BY-4.0 CC-BY-SA-4.0 CC0-1.0 GPL-2.0 GPL-3.0 ISC LGPL-2.1 LGPL-3.0
        MPL-2.0 Unlicense""".split()
    full_text_words = [max(TEMPLATES[name], key=len).split() for name in names]
    assert min(map(len, full_text_words)) > 100
    texts = [" ".join(words[: len(words) * 5 // 6]) for words in full_text_words]
    result = scan_licenses(make_documents_df(spark, texts)).select("doc_id", "licenses")
    assert dict(result.collect()) == {n: [name] for n, name in enumerate(names)}
