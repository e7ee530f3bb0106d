import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    collect_by_doc_id,
    sample_texts,
    write_documents,
)
from thermogrid.llm import language_model, queries, word_frequencies
from thermogrid.llm.mixing import ModelConfig, ContextMixer

SMALL_CONFIG = ModelConfig(table_bits=20)


@pytest.fixture(scope="module")
def model(spark):
    return language_model.train(documents(spark, sample_texts()[:150]), SMALL_CONFIG)


def bits_per_byte(mixer, texts):
    return mixer.code_lengths(pa.array(texts)).sum() / sum(
        len(text.encode()) + 1 for text in texts
    )


def test_word_scores_match_brute_force_for_frequent_and_rare_words(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(word_frequencies, "FREQUENT_WORDS", 100)
    texts = [*EDGE_CASE_TEXTS, *sample_texts()[:80], "The same line again. " * 20_000]
    tokens_by_doc = [[*(text or "").encode().lower().split(), b""] for text in texts]
    held_out_mask = [
        zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id in range(len(texts))
    ]
    counts = Counter(
        token
        for tokens, is_held_out in zip(tokens_by_doc, held_out_mask)
        if not is_held_out
        for token in tokens
    )
    denominator = counts.total() + 0.5 * (len(counts) + 1)
    rows = collect_by_doc_id(
        queries.language_scores(spark, write_documents(tmp_path, texts))
    )
    for row, tokens, is_held_out in zip(
        rows, tokens_by_doc, held_out_mask, strict=True
    ):
        assert row[1:5] == (
            is_held_out,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((counts[token] + 0.5) / denominator) for token in tokens)
        )
        assert -math.inf < row.score < 0


def test_every_bit_is_counted_once_per_order(model):
    n_bytes = sum(len(text.encode()) + 1 for text in sample_texts()[:150])
    assert model.rare is None and model.table.totals[-1] == n_bytes * len(
        SMALL_CONFIG.orders
    )


def test_context_counts_match_brute_force_for_seen_and_unseen_contexts(model):
    def count_ngrams(texts):
        streams = [b"\xff" * 4 + text.encode().lower() + b"\xff" for text in texts]
        return Counter(
            stream[i : i + 5] for stream in streams for i in range(len(stream) - 4)
        )

    def get_context_keys(ngram):
        return [
            (ngram[4 - order : 4], (256 + ngram[4]) >> shift)
            for shift in range(7, -1, -1)
            for order in SMALL_CONFIG.orders
        ]

    train_ngrams = count_ngrams(sample_texts()[:150])
    counts = Counter()
    for ngram, n in train_ngrams.items():
        counts.update(dict.fromkeys(get_context_keys(ngram), n))
    ngrams = [
        *train_ngrams,
        *count_ngrams([*sample_texts()[150:160], *EDGE_CASE_TEXTS[1:]]),
    ]
    expected_odds = [
        (counts[context, bits] + 0.4) / (counts[context, bits ^ 1] + 0.4)
        for ngram in ngrams
        for context, bits in get_context_keys(ngram)
    ]
    log_odds = ContextMixer(SMALL_CONFIG, model.table, model.parameters).evidence(
        np.array([int.from_bytes(ngram) for ngram in ngrams])
    )
    assert np.allclose(log_odds[..., :-1].ravel(), np.log(expected_odds), atol=1e-4)


def test_scores_are_independent_of_broadcast_table_size(spark, monkeypatch):
    monkeypatch.setattr(language_model, "GRAMS_PER_SHARD", 8000)
    monkeypatch.setattr(language_model, "TEXT_BYTES_PER_SHARD", 50_000, raising=False)
    train_docs = documents(spark, sample_texts()[:40])
    eval_docs = documents(spark, [*sample_texts()[20:60], *EDGE_CASE_TEXTS])
    models = [
        language_model.train(train_docs, config)
        for config in (SMALL_CONFIG, ModelConfig(table_bits=12))
    ]
    broadcast_scores, join_scores = (
        [
            row.bits
            for row in collect_by_doc_id(
                language_model.score(eval_docs.union(eval_docs), trained_model)
            )
        ]
        for trained_model in models
    )
    assert join_scores == pytest.approx(broadcast_scores, rel=1e-6)
    assert models[0].rare is None and len(models[1].table.keys) <= 1 << 12 < len(
        models[0].table.keys
    )


def test_next_byte_probabilities_sum_to_one(model):
    ngrams = (int.from_bytes(b" the") << 8) + np.arange(256)
    log_odds = (
        ContextMixer(SMALL_CONFIG, model.table, model.parameters)
        .evidence(ngrams)[..., -1]
        .astype(float)
    )
    assert (1 / (1 + np.exp(-log_odds))).prod(axis=1).sum() == pytest.approx(
        1, abs=1e-4
    )


def test_training_and_adaptation_reduce_bits_per_byte_on_unseen_text(model):
    unseen = [text for text in sample_texts()[150:] if text not in sample_texts()[:150]]
    shuffled = ["".join(random.Random(0).sample(text, len(text))) for text in unseen]
    static_config = ModelConfig(table_bits=20, adaptation_rate=0)
    untrained, trained = (
        ContextMixer(static_config, model.table, params)
        for params in (static_config.untrained_parameters(), model.parameters)
    )
    adaptive = ContextMixer(SMALL_CONFIG, model.table, model.parameters)
    assert (
        bits_per_byte(adaptive, unseen)
        < bits_per_byte(trained, unseen)
        < 0.95 * bits_per_byte(untrained, unseen)
    )
    assert bits_per_byte(adaptive, unseen) < 3
    assert (
        4 < bits_per_byte(adaptive, shuffled) < 0.9 * bits_per_byte(trained, shuffled)
    )


def test_blockwise_code_lengths_match_bytewise_reference(model):
    mixer = ContextMixer(SMALL_CONFIG, model.table, model.parameters)
    text = sample_texts()[170][:700].lower()
    stream = b"\xff" * 4 + text.encode() + b"\xff"
    weights = np.array([0.0] * 5 + [1.0])
    gradient = np.zeros(6)
    expected_bits = 0.0
    for i in range(len(stream) - 4):
        if i % 256 == 0:
            weights[:5], gradient = weights[
                :5
            ] + SMALL_CONFIG.adaptation_rate * gradient[:5] / 2048, np.zeros(6)
        [log_odds] = mixer.evidence(np.array([int.from_bytes(stream[i : i + 5])]))
        probabilities = 1 / (1 + np.exp(-log_odds @ weights))
        expected_bits = expected_bits - np.log2(probabilities).sum()
        gradient = gradient + (1 - probabilities) @ log_odds
    assert mixer.code_lengths(pa.array(["before", text, "", text]))[
        [1, 3]
    ] == pytest.approx(expected_bits, rel=1e-4)


def test_model_is_independent_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(language_model, "GRAMS_PER_SHARD", 4000)
    docs = documents(spark, sample_texts()[:20])
    first, second = (
        language_model.train(docs.repartition(n_partitions), SMALL_CONFIG)
        for n_partitions in (1, 3)
    )
    np.testing.assert_equal(vars(first.table), vars(second.table))
    assert np.allclose(first.parameters, second.parameters)


def test_empty_training_set_yields_uniform_bit_probabilities(spark):
    model = language_model.train(documents(spark, []), SMALL_CONFIG)
    rows = collect_by_doc_id(
        language_model.score(documents(spark, [None, "abc"]), model)
    )
    assert [row.bits for row in rows] == pytest.approx([8, 32])
