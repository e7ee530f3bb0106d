import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    collect_by_doc_id,
    generate_random_words,
    sample_texts,
)
from thermogrid.llm import classes, near_duplicates, shingles, spreading
from thermogrid.llm.alignment import is_within_edit_distance
from thermogrid.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from thermogrid.llm.order_minhash import OrderMinHash


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def brute_force_clusters(texts):
    word_lists = [(text or "").encode().lower().split() for text in texts]
    ngrams = [
        [tuple(words[pos : pos + 5]) for pos in range(max(len(words) - 4, 1))]
        for words in word_lists
    ]
    ngram_sets, cluster_ids = [set(doc_ngrams) for doc_ngrams in ngrams], list(
        range(len(texts))
    )
    for i, j in combinations(range(len(texts)), 2):
        max_len = max(len(ngrams[i]), len(ngrams[j]))
        is_candidate = (
            cluster_ids[i] != cluster_ids[j]
            and 5 * sum(ngram in ngram_sets[j] for ngram in ngrams[i]) >= 4 * max_len
        )
        if is_candidate and (
            ngrams[i] == ngrams[j] or 5 * edit_distance(ngrams[i], ngrams[j]) <= max_len
        ):
            min_id, max_id = sorted((cluster_ids[i], cluster_ids[j]))
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return cluster_ids


def apply_random_edits(words, num_edits, seed):
    rng, words = random.Random(seed), list(words)
    for i in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 2)] = [f"edit{seed}x{i}"]
    return words


def find_cluster_ids(spark, texts):
    return [
        row.class_id
        for row in collect_by_doc_id(find_near_duplicates(documents(spark, texts)))
    ]


@settings(max_examples=400, deadline=None)
@given(*[st.lists(st.integers(0, 2), min_size=1, max_size=14)] * 2, st.integers(0, 15))
def test_banded_edit_distance_matches_full_matrix(a, b, max_edits):
    assert is_within_edit_distance(np.array(a), np.array(b), max_edits) == (
        edit_distance(a, b) <= max_edits
    )


def test_sketches_depend_on_order_and_repetition_but_not_on_batch():
    def compute_band_keys(*word_lists):
        return OrderMinHash(bands=200).band_keys(
            *shingles.hash_shingles(pa.array(map(" ".join, word_lists)))
        )

    words = generate_random_words(1000, 1)
    original, edited, swapped, doubled = compute_band_keys(
        words, apply_random_edits(words, 3, 1), words[500:] + words[:500], words * 2
    )
    assert (original == edited).mean() > 0.8
    assert (original == swapped).mean() < 0.4 and (original == doubled).mean() < 0.3
    assert (compute_band_keys(words * 2)[0] == doubled).all()


def test_clusters_match_brute_force(spark):
    base = generate_random_words(150, 2)
    chain = [base]
    for step in range(6):
        chain.append(apply_random_edits(chain[-1], 4, step))
    near_threshold = [
        apply_random_edits(generate_random_words(120, 3), num_edits, 10 + num_edits)
        for num_edits in range(12)
    ]
    passages = [
        generate_random_words(70, 4) + generate_random_words(30, 100 + i)
        for i in range(30)
    ]
    generated = [
        " ".join(words)
        for words in [
            *chain,
            *near_threshold,
            *passages,
            apply_random_edits(passages[-1], 1, 5),
        ]
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *generated,
        generated[0].upper(),
        "A",
        *(text for text in sample_texts() if len(text) < 4000),
    ]
    assert find_cluster_ids(spark, texts) == brute_force_clusters(texts)


def test_finds_duplicates_that_do_not_match_first_bucket_member(spark):
    minhash = OrderMinHash(bands=1, samples=1)
    prefix = generate_random_words(300, 5)
    candidates = [prefix + generate_random_words(200, seed) for seed in range(10, 40)]
    keys = minhash.band_keys(
        *shingles.hash_shingles(pa.array(map(" ".join, [prefix, *candidates])))
    )[:, 0]
    first, second, third = [
        words for words, key in zip(candidates, keys[1:]) if key == keys[0]
    ][:3]
    docs = documents(
        spark, map(" ".join, [first, second, third, second[:-3], second[:-6]])
    )
    assert [
        row.class_id for row in collect_by_doc_id(find_near_duplicates(docs, minhash))
    ] == [0, 1, 2, 1, 1]


def test_skewed_buckets_need_few_alignments_and_no_broadcast(spark, monkeypatch):
    original_aligned = near_duplicates._aligned
    pair_counts = []
    monkeypatch.setattr(spreading, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(
        near_duplicates,
        "_aligned",
        lambda *args: pair_counts.append(args[0].count()) or original_aligned(*args),
    )
    base = generate_random_words(200, 6)
    passage = generate_random_words(70, 7)
    long_doc = generate_random_words(60_000, 8)
    variants = [apply_random_edits(base, 1, seed) for seed in range(500)]
    groups = [
        variants,
        [generate_random_words(50, 9)] * 500,
        [long_doc, apply_random_edits(long_doc, 300, 1)],
    ]
    unrelated = [
        passage + generate_random_words(40, 1000 + seed) for seed in range(500)
    ]
    cluster_ids = find_cluster_ids(
        spark, [" ".join(words) for group in [*groups, unrelated] for words in group]
    )
    assert cluster_ids == [0] * 500 + [500] * 500 + [1000] * 2 + list(range(1002, 1502))
    assert sum(pair_counts) < 5 * len(cluster_ids)


def test_partial_matches_are_not_aligned_with_every_member_of_large_cluster(
    spark, monkeypatch
):
    original_aligned = near_duplicates._aligned
    pair_counts = []
    monkeypatch.setattr(
        near_duplicates,
        "_aligned",
        lambda *args: pair_counts.append(args[0].count()) or original_aligned(*args),
    )
    base = generate_random_words(200, 6)
    partial_matches = [
        [f"own{n}" if pos % 20 == n % 20 else word for pos, word in enumerate(base)]
        for n in range(200)
    ]
    cluster_ids = find_cluster_ids(
        spark,
        map(
            " ".join,
            [
                *(apply_random_edits(base, 1, seed) for seed in range(400)),
                *partial_matches,
            ],
        ),
    )
    assert cluster_ids == [0] * 400 + list(range(400, 600)) and sum(
        pair_counts
    ) < 10 * len(cluster_ids)


def test_clustering_avoids_all_pairs_when_first_bucket_member_is_not_a_duplicate(
    spark, monkeypatch
):
    original_aligned = near_duplicates._aligned
    pair_counts = []
    monkeypatch.setattr(
        near_duplicates,
        "_aligned",
        lambda *args: pair_counts.append(args[0].count()) or original_aligned(*args),
    )
    minhash = OrderMinHash(bands=1, samples=1)
    prefix = generate_random_words(300, 5)
    candidates = [prefix + generate_random_words(200, seed) for seed in range(10, 40)]
    keys = minhash.band_keys(
        *shingles.hash_shingles(pa.array(map(" ".join, [prefix, *candidates])))
    )[:, 0]
    non_duplicate, base = [
        words for words, key in zip(candidates, keys[1:]) if key == keys[0]
    ][:2]
    variants = [[*base, f"own{i}"] for i in range(150)]
    variant_keys = minhash.band_keys(
        *shingles.hash_shingles(pa.array(map(" ".join, variants)))
    )[:, 0]
    variants = [words for words, key in zip(variants, variant_keys) if key == keys[0]]
    rows = collect_by_doc_id(
        find_near_duplicates(
            documents(spark, map(" ".join, [non_duplicate, *variants])), minhash
        )
    )
    assert [row.class_id for row in rows] == [0] + [1] * len(variants) and sum(
        pair_counts
    ) < 5 * len(rows)


def test_deduplication_keeps_one_row_per_cluster(spark):
    a, b = (" ".join(generate_random_words(60, seed)) for seed in (1, 2))
    docs = documents(
        spark, [a, a, a + " more", b, b, None, "", a], [5, 5, 7, -3, 2**62, 8, 9, None]
    )
    deduplicated = drop_near_duplicates(
        docs.selectExpr("*", "1 AS class_id", "2 AS row", "3 AS n_rows")
    ).collect()
    assert Counter(deduplicated) == {
        (*document, 1, 2, 3): 1 for document in [(5, a), (-3, b), (8, None), (None, a)]
    }


@pytest.mark.parametrize("links_per_task", [10**6, 70])
def test_connected_components_do_not_depend_on_edge_partitioning(
    spark, monkeypatch, links_per_task
):
    monkeypatch.setattr(classes, "LINKS_PER_TASK", links_per_task)
    edges = [(node + 1, node) for node in range(100)] + [
        (node, 500) for node in range(400, 500)
    ]
    components = classes.find_connected_components(
        spark.createDataFrame(edges, "doc_id long, other long")
    )
    assert sorted(components.collect()) == [(node, 0) for node in range(101)] + [
        (node, 400) for node in range(400, 501)
    ]


def test_small_graph_components_are_computed_per_partition_then_merged(
    spark, monkeypatch
):
    original_components = classes.connected_components
    captured_edges = []
    monkeypatch.setattr(
        classes,
        "connected_components",
        lambda edges: captured_edges.append(edges) or original_components(edges),
    )
    chain = spark.range(0, 40, numPartitions=4).selectExpr(
        "id + 1 AS doc_id", "id AS other"
    )
    assert sorted(classes.find_connected_components(chain).collect()) == [
        (node, 0) for node in range(41)
    ]
    assert [edges.filter("a != b").count() for edges in captured_edges] == [3]
