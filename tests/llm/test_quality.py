import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.comparing import get_data_dir
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    collect_by_doc_id,
    generate_random_words,
    sample_texts,
)
from thermogrid.llm import queries
from thermogrid.llm.languages import LANGUAGE_PROFILES
from thermogrid.llm.quality import WORD_PATTERN, assess_quality, keep_good

# Synthetic test text.
PROSE = (
    "The river rose in the night, and by morning the lower fields were under water. It was not the first time that "
    "the village had seen a flood, but this one came with no warning at all. Farmers drove their cattle to the ridge "
    "as fast as they could, while children watched from the windows of the school. For three days nobody was able to "
    "cross the bridge, and bread had to be brought in by boat."
)
RANDOM_WORD_TEXT = " ".join(
    " ".join(generate_random_words(8, seed)).capitalize() + "." for seed in range(50)
)


def brute_force_counts(text):
    words = re.findall(WORD_PATTERN, text)
    ngrams = [tuple(words[pos : pos + 5]) for pos in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        pos + offset
        for pos, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    symbol_count = sum(character in "#*$%&|<>" for character in text)
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def distance(counts, reference_probs):
    pairs = [
        (count / sum(counts), prob)
        for count, prob in zip(counts, reference_probs, strict=True)
    ]
    return math.sqrt(
        sum(x * math.log2(2 * x / (p + q)) for p, q in pairs for x in (p, q) if x) / 2
    )


def test_counts_match_brute_force(spark):
    words = generate_random_words(50_000, 1)
    text_at_threshold = " ".join(words[:45] + words[:5])
    texts = [
        *EDGE_CASE_TEXTS,
        *sample_texts(),
        "a " * 6,
        "x\n \n \nx\nx\r\n",
        text_at_threshold,
        " ".join(words + words[:9000]),
    ]
    for text, row in zip(
        texts, collect_by_doc_id(assess_quality(documents(spark, texts))), strict=True
    ):
        assert row[1:7] == brute_force_counts(text or "")
        assert not (row.base_failed and row.kept)


def test_distances_match_jensen_shannon_formula(spark):
    [row] = assess_quality(documents(spark, [PROSE + " 12 #"])).collect()
    class_counts = [
        len(re.findall(pattern, PROSE + " 12 #"))
        for pattern in ("[a-z]", "[A-Z]", "[0-9]", " ", "[.,]", "#")
    ]
    assert row.character_distance == pytest.approx(
        min(
            distance(class_counts, profile.characters)
            for profile in LANGUAGE_PROFILES.values()
        )
    )
    word_counts, english_probs = (
        Counter(re.findall(r"[\w#]+", PROSE.lower() + " 12 #")),
        LANGUAGE_PROFILES["en"].words,
    )
    counts = [word_counts[word] for word in english_probs]
    expected = distance(
        [*counts, word_counts.total() - sum(counts)],
        [*english_probs.values(), 1 - sum(english_probs.values())],
    )
    assert (row.nearest_language, row.word_distance) == ("en", pytest.approx(expected))


def test_each_rule_reports_its_rejection_reason(spark):
    reasons = {
        PROSE: None,
        "Too few words here.": "too_short",
        PROSE + " " + PROSE: "repetitive",
        PROSE.upper(): "characters",
        PROSE.replace(" ", "### "): "characters",
        RANDOM_WORD_TEXT: "common_words",
        RANDOM_WORD_TEXT[:200]: None,
    }
    rows = collect_by_doc_id(assess_quality(documents(spark, reasons)))
    assert [(row.reason, row.kept) for row in rows] == [
        (reason, reason is None) for reason in reasons.values()
    ]


def test_skips_common_word_check_for_language_without_profile(spark):
    docs = documents(spark, [RANDOM_WORD_TEXT])
    assert [
        keep_good(docs.withColumn("lang", F.lit(lang))).count()
        for lang in ("fi", "en", None)
    ] == [1, 0, 0]


def test_character_check_applies_to_every_language_label(spark):
    # Synthetic low-quality text.
    texts = [
        PROSE.upper(),
        PROSE.replace(" ", "### "),
        " ".join(map(str, range(1000, 1080))),
        PROSE,
        RANDOM_WORD_TEXT,
    ]
    word_reason_by_lang = {
        "it": None,
        "zh": None,
        **dict.fromkeys(["und", "", " ", "en-US", "DE", "fr_CA"], "common_words"),
    }
    rows = [(text, lang) for lang in word_reason_by_lang for text in texts]
    docs = spark.createDataFrame(
        [(doc_id, *row) for doc_id, row in enumerate(rows)],
        "doc_id long, text string, lang string",
    )
    expected = [
        reason
        for word_reason in word_reason_by_lang.values()
        for reason in [*["characters"] * 3, None, word_reason]
    ]
    assert [row.reason for row in collect_by_doc_id(assess_quality(docs))] == expected


def test_prose_without_capitals_or_spaces_is_kept(spark):
    # Synthetic prose and a low-quality variant of it.
    prose = "\n".join(
        f"第{day}天夜里河水涨了起来，到了早上低处的田地都已经被水淹没了。"
        for day in "一二三四五六七八九十"
    )
    docs = documents(spark, [prose, prose.replace("，", "#" * 12)]).withColumn(
        "lang", F.lit("zh")
    )
    assert [row.reason for row in collect_by_doc_id(assess_quality(docs))] == [
        None,
        "characters",
    ]


def test_quality_filter_matches_labels(spark):
    data_dir = get_data_dir("sf0.01")
    labeled_df = queries.document_quality(spark, data_dir).join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    pass_rates = dict(
        labeled_df.filter("NOT base_failed")
        .groupBy("quality")
        .agg(F.avg(F.col("kept").cast("int")))
        .collect()
    )
    assert pass_rates[1] >= 0.99 and pass_rates[0] <= 0.05
