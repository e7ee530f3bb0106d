"""Detect license statements with ordered signature rules, using only built-in Spark functions."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermogrid.llm.corpus import select_texts
from thermogrid.llm.expressions import (
    constant,
    with_columns_evaluated_once,
    let,
    find_indices,
    record,
)
from thermogrid.llm.license_rules import RULES, Rule

# A word is a run of ASCII letters, digits and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_RULE_SCHEMA = "rule int, label string, kind string, priority int, confidence double, keywords array<string>, pattern string"
_MATCH_SCHEMA = "first_word int, last_word int, rule int, label string, kind string, priority int, confidence double"


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return each row's `doc_id`, `n_words`, raw `matches`, resolved `detections`, their `labels` and a `score`.

    A rule is evaluated only on texts that contain one of its keywords. A match is suppressed if a
    longer one contains it, e.g. "general public license" in "lesser general public license".
    Remaining overlaps are resolved by highest priority, with ties going to the earlier rule. The
    score is the highest confidence among the detections.

    Null and empty texts have no words and score 0. Texts are not truncated, and runtime is linear
    in text length and match count. Duplicate rows and null ids are scanned normally, and empty
    input returns no rows. No shuffle is required.
    """
    keywords = constant(
        sorted({word for rule in rules for word in rule.keywords.split()}),
        "array<string>",
    )
    # Unicode lowercasing is much faster than translating only A-Z, keeps the same word boundaries and misses no keywords.
    df = with_columns_evaluated_once(
        select_texts(docs),
        seen=let(
            F.regexp_extract_all(F.lower("text"), F.lit(WORD_PATTERN), 0),
            lambda words: record(
                n_words=F.size(words), keywords=F.array_intersect(words, keywords)
            ),
        ),
    )
    word_summary = F.col("seen")
    empty_matches = F.array().cast(f"array<struct<{_MATCH_SCHEMA}>>")
    matches = F.when(
        F.size(word_summary.keywords) > 0,
        _find_matches(F.col("text"), word_summary.keywords, rules),
    ).otherwise(empty_matches)
    df = with_columns_evaluated_once(df, matches=matches)
    df = with_columns_evaluated_once(
        df,
        detections=_resolve_overlaps(
            _resolve_overlaps(F.col("matches"), _contains), _outranks
        ),
    )
    return df.select(
        "doc_id",
        word_summary.n_words.cast("long").alias("n_words"),
        "matches",
        "detections",
        F.array_sort(F.array_distinct("detections.label")).alias("labels"),
        F.coalesce(F.array_max("detections.confidence"), F.lit(0.0)).alias("score"),
    )


def _find_matches(text: Column, keywords: Column, rules: Sequence[Rule]) -> Column:
    """Return all matches of the rules that pass the keyword prefilter, sorted by position in the text."""
    rule_records = [
        {
            "rule": rule_index,
            "label": rule.label,
            "keywords": rule.keywords.split(),
            "pattern": rule.pattern,
        }
        | {
            "kind": rule.kind.name,
            "priority": rule.kind.priority,
            "confidence": rule.kind.confidence,
        }
        for rule_index, rule in enumerate(rules)
    ]
    candidate_rules = F.filter(
        constant(rule_records, f"array<struct<{_RULE_SCHEMA}>>"),
        lambda rule: F.arrays_overlap(rule.keywords, keywords),
    )
    words = F.regexp_extract_all(
        F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()),
        F.lit(WORD_PATTERN),
        0,
    )

    def match_rules(normalized_text: Column) -> Column:
        matching_rules = F.filter(
            candidate_rules, lambda rule: F.regexp_like(normalized_text, rule.pattern)
        )
        return F.sort_array(
            F.flatten(
                F.transform(
                    matching_rules, lambda rule: _located(normalized_text, rule)
                )
            )
        )

    return let(F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" ")), match_rules)


def _located(normalized_text: Column, rule: Column) -> Column:
    """Locate a rule's matches by word index, marking each with brackets, which never occur in a word."""

    def build_match(open_index: Column, close_index: Column) -> Column:
        rule_fields = {
            name: rule[name]
            for name in ("rule", "label", "kind", "priority", "confidence")
        }
        # The text starts with a space, so word n is token n + 1. An opening bracket ends up on the preceding token.
        return record(first_word=open_index, last_word=close_index - 1, **rule_fields)

    def extract_spans(tokens: Column) -> Column:
        open_indices = find_indices(tokens, lambda token: token.endswith("["))
        return F.zip_with(
            open_indices,
            find_indices(tokens, lambda token: token.contains("]")),
            build_match,
        )

    return let(
        F.split(F.regexp_replace(normalized_text, rule.pattern, F.lit("[$0]")), " "),
        extract_spans,
    )


def _contains(other: Column, match: Column) -> Column:
    is_longer = other.last_word - other.first_word > match.last_word - match.first_word
    return (
        (other.first_word <= match.first_word)
        & (other.last_word >= match.last_word)
        & is_longer
    )


def _outranks(other: Column, match: Column) -> Column:
    has_precedence = (other.priority > match.priority) | (
        (other.priority == match.priority) & (other.rule < match.rule)
    )
    return (
        (other.first_word <= match.last_word)
        & (other.last_word >= match.first_word)
        & has_precedence
    )


def _resolve_overlaps(
    sorted_matches: Column, suppresses: Callable[[Column, Column], Column]
) -> Column:
    """Drop every match that an overlapping match `suppresses`. The input must be sorted by position.

    Matches are bucketed by first word index, with buckets as wide as the longest match, so each
    match only needs to be compared with its own bucket and the two adjacent ones.
    """

    def resolve(matches: Column) -> Column:
        max_width = F.array_max(
            F.transform(matches, lambda match: match.last_word - match.first_word + 1)
        )
        bucket_ids = let(
            max_width,
            lambda width: F.transform(
                matches, lambda match: F.floor(match.first_word / width)
            ),
        )
        bucket_offsets = let(bucket_ids, _find_run_starts)
        return let(
            bucket_offsets,
            lambda offsets: F.flatten(
                F.transform(offsets, lambda _, i: filter_bucket(matches, offsets, i))
            ),
        )

    def filter_bucket(matches: Column, offsets: Column, bucket: Column) -> Column:
        def slice_buckets(start_bucket: Column, end_bucket: Column) -> Column:
            end = F.coalesce(F.get(offsets, end_bucket), F.size(matches))
            return F.transform(
                F.sequence(offsets[start_bucket], end - 1), lambda i: matches[i]
            )

        return let(
            slice_buckets(F.greatest(bucket - 1, F.lit(0)), bucket + 2),
            lambda neighbors: F.filter(
                slice_buckets(bucket, bucket + 1),
                lambda match: ~F.exists(
                    neighbors, lambda other: suppresses(other, match)
                ),
            ),
        )

    return let(sorted_matches, resolve)


def _find_run_starts(values: Column) -> Column:
    """Return the start index of each run of equal values."""
    is_run_start = F.transform(
        values, lambda value, i: ~value.eqNullSafe(F.get(values, i - 1))
    )
    return find_indices(is_run_start, lambda flag: flag)
