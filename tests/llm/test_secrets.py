"""Test secret detection and redaction. All credentials in these tests are fake."""

import hashlib
import random
import re
import statistics
import string

import pytest
from pyspark.sql import functions as F

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    collect_by_doc_id,
    sample_texts,
    write_documents,
)
from thermogrid.llm import queries, randomness
from thermogrid.llm.secrets import redact_secrets, scan_secrets

HEX_SECRET = "9f3c07be41d8a25e6b70c4d19a8f5e23"
SAMPLE_ACCESS_KEY = "AKIA" + "EXAMPLE0" * 2
SECRET_PATTERN_TEXTS = [
    f"😀é token = \"{HEX_SECRET}\" and PASSWORD:hunter22, Api_Key'  =  '{SAMPLE_ACCESS_KEY}'",
    "secret=short token=password=abcdefg passwd: 123456 apikey=12345",
    f"{HEX_SECRET[:23]} {HEX_SECRET[:24]}g {SAMPLE_ACCESS_KEY[:19]} x{SAMPLE_ACCESS_KEY}y ſecret=abcdefg to\u212aen=abcdefg",
    f"{HEX_SECRET} " * 5000,
]
NON_RANDOM_TOKENS = [
    "AbstractSingletonProxyFactoryBean",
    "getElementsByTagNameAndAttributeValue",
    "usr/local/share/applications/defaults",
    "a-very-long-article-title-with-dashes-2024",
    "MAXIMUM_NUMBER_OF_RETRIES_PER_REQUEST",
    "donaudampfschifffahrtsgesellschaft",
    "12345678901234567890123",
    "abcdefghijklmnopqrstuvwxyz0123456789",
    "A1B2A1B2A1B2A1B2A1B2A1B2A1B2",
    "-" * 40,
]


def brute_force_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        (m.start(), 0, "assign", m.end())
        for m in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(m[2]) >= 6
    ]
    spans += [
        (m.start(), 1, "access", m.end())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        (m.start(), 2, "hex", m.end())
        for m in re.finditer("[0-9a-f]+", text)
        if len(m[0]) >= 24
    ]
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans)]


def random_tokens(alphabet, length, count):
    rng = random.Random(f"{alphabet}{length}")
    return ["".join(rng.choices(alphabet, k=length)) for _ in range(count)]


def test_pattern_spans_match_brute_force(spark, tmp_path):
    texts = [*SECRET_PATTERN_TEXTS, *EDGE_CASE_TEXTS, *sample_texts()]
    rows = collect_by_doc_id(
        queries.document_secrets(spark, write_documents(tmp_path, texts))
    )
    for text, row in zip(texts, rows, strict=True):
        spans = brute_force_spans(text or "")
        assert row[1:4] == tuple(
            sum(span.startswith(kind) for span in spans)
            for kind in ("assign", "access", "hex")
        )
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("random")
        ] == spans


def test_detects_random_tokens_and_ignores_structured_tokens(spark):
    alphabets = [first + second for _, first, second in randomness.ENCODINGS[1:]]
    tokens = [
        token for alphabet in alphabets for token in random_tokens(alphabet, 40, 40)
    ]
    tokens += [
        "sk_test_" + token
        for token in random_tokens(string.ascii_letters + string.digits, 36, 20)
    ]
    rows = collect_by_doc_id(
        scan_secrets(
            documents(
                spark, [f"see {token} here" for token in [*tokens, *NON_RANDOM_TOKENS]]
            )
        )
    )
    detections = [
        [(span.kind, span.start, span.end) for span in row.spans] for row in rows
    ]
    assert sum(
        spans == [("random", 4, 4 + len(token))]
        for spans, token in zip(detections, tokens)
    ) >= 0.93 * len(tokens)
    assert [
        token
        for token, spans in zip(NON_RANDOM_TOKENS, detections[len(tokens) :])
        if spans
    ] == []


def test_detects_and_redacts_keys_embedded_in_paths(spark):
    base62 = string.ascii_letters + string.digits
    cases = [
        ("api.example.com/v1/", "sk_live_" + key, "/charges")
        for key in random_tokens(base62, 32, 20)
    ]
    cases += [
        ("example.com/reset_password/", key, "/confirm")
        for key in random_tokens(base62 + "-_", 40, 20)
    ]
    cases += [
        ("example.com/x_signature-", key, "-v2")
        for key in random_tokens(base62 + "+/", 40, 20)
    ]
    cases += [
        (f"{NON_RANDOM_TOKENS[2]}/", key, f"/{NON_RANDOM_TOKENS[2]}")
        for key in random_tokens(base62, 36, 20)
    ]
    texts = [text for case in cases for text in (case[1], "".join(case))] + [
        "/".join(NON_RANDOM_TOKENS)
    ]
    *spans, non_random_spans = (
        row.spans for row in collect_by_doc_id(scan_secrets(documents(spark, texts)))
    )
    detections = [
        (case, path_spans)
        for case, key_spans, path_spans in zip(cases, spans[::2], spans[1::2])
        if key_spans
    ]
    assert len(detections) >= 0.9 * len(cases) and non_random_spans == []
    for (prefix, key, _), path_spans in detections:
        assert (
            len(path_spans) == 1
            and path_spans[0].start <= len(prefix)
            and path_spans[0].end >= len(prefix + key)
        )
    [row] = redact_secrets(documents(spark, ["".join(detections[0][0])])).collect()
    assert (
        row.text.startswith("api.example.com/v1/[REDACTED]")
        and detections[0][0][1][-8:] not in row.text
    )


def test_scores_of_random_tokens_are_standard_normal(spark):
    tokens = documents(
        spark, random_tokens(string.ascii_letters + string.digits, 64, 600)
    )
    rows = tokens.select(
        F.inline(F.array(randomness.run_randomness_tests(F.col("text"))))
    ).collect()
    assert {row.encoding for row in rows} == {"base62"}
    for name in ("uniformity", "class_balance", "runs", "serial", "score"):
        scores = [row[name] for row in rows]
        assert (statistics.mean(scores), statistics.stdev(scores)) == pytest.approx(
            (0, 1), abs=0.15
        ), name


def test_selection_controls_false_discovery_rate(spark):
    error_probs = [[0.3, 0.0, 0.02, 0.25], [0.2], [0.0] * 9 + [0.6], []]
    df = spark.createDataFrame(
        [([(prob,) for prob in probs],) for probs in error_probs],
        "found array<struct<doubt double>>",
    )
    selected = df.select(
        randomness.select_within_fdr(F.col("found"), 0.1).doubt
    ).collect()
    assert [row[0] for row in selected] == [[0.0, 0.02, 0.25], [], [0.0] * 9, []]


def test_redaction_replaces_only_secrets(spark):
    cases = {
        SECRET_PATTERN_TEXTS[
            0
        ]: "😀é token = \"[REDACTED]\" and PASSWORD:[REDACTED], Api_Key'  =  '[REDACTED]'",
        f"{HEX_SECRET}\ufeff and {HEX_SECRET}": "[REDACTED]\ufeff and [REDACTED]",
        f"secret=x.{HEX_SECRET}.y!": "secret=[REDACTED]!",
        SECRET_PATTERN_TEXTS[3]: "[REDACTED] " * 5000,
        **{text: text for text in EDGE_CASE_TEXTS},
    }
    rows = collect_by_doc_id(
        redact_secrets(
            documents(spark, cases).withColumn("n_chars", F.length("text").cast("long"))
        )
    )
    assert [row.text for row in rows] == list(cases.values())
    assert all(row.n_chars == len(row.text) for row in rows if row.text is not None)
