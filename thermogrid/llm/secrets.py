"""Detect and redact credentials with pattern matching and randomness tests, using only built-in Spark functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermogrid.llm import randomness
from thermogrid.llm.corpus import select_texts, text_or_empty
from thermogrid.llm.expressions import (
    with_columns_evaluated_once,
    let,
    record,
    prefix_sums,
)

PLACEHOLDER = "[REDACTED]"
RANDOM_KIND = "random"
# Spans with the same start offset are sorted in this order.
SECRET_KINDS = ("assign", "access", "hex", RANDOM_KIND)

_ASSIGNMENT_PREFIX_PATTERN = (
    r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
)
ASSIGNMENT_PATTERN = _ASSIGNMENT_PREFIX_PATTERN + "[A-Za-z0-9+/_.=-]+"
MIN_ASSIGNED_LENGTH = 6
ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
HEX_PATTERN = "[0-9a-f]{24,}"
TOKEN_PATTERN = "[A-Za-z0-9+/_-]{20,}={0,2}"
# A separator may also belong to the adjacent key's alphabet, so split tokens three ways: on `+/`, on `_-` and on both.
_TOKEN_PART_PATTERNS = tuple(
    f"[A-Za-z0-9{extra_chars}]{{20,}}={{0,2}}" for extra_chars in ("_-", "+/", "")
)
# Many services put a prefix such as `sk_live_` before the random part of a key.
_RANDOM_PART_PATTERN = "^(?:[a-z]{2,10}[_-]){0,2}([^=]{20,})"
_SPANS_TYPE = (
    "array<struct<start int, rank int, end int, kind string, value_start int>>"
)


def scan_secrets(docs: DataFrame, false_discovery_rate: float = 0.1) -> DataFrame:
    """Return `doc_id` and the secret `spans` for each row, sorted by start offset and then by `SECRET_KINDS` order.

    Three kinds are detected by regex: values assigned to a name such as `password`, access keys, and
    long hex strings. Any other token of at least 20 characters is classified as `random` if it passes
    the tests in `randomness`, with the FDR of each text controlled at `false_discovery_rate`. If a
    token matches no encoding or fails as a whole, it is split on separators and its parts of at least
    20 characters are tested. Offsets are zero-based, end-exclusive and measured in code points; the
    secret value begins at `value_start`.

    Null or empty texts have no spans. Texts are scanned in full, in O(k log k) for k spans. Duplicate
    rows and null ids are scanned normally, and empty input returns no rows. Requires no shuffle.
    """
    return _with_spans(select_texts(docs), false_discovery_rate).select(
        "doc_id", "spans"
    )


def redact_secrets(docs: DataFrame, false_discovery_rate: float = 0.1) -> DataFrame:
    """Replace every secret in `text` with `PLACEHOLDER`, preserving all rows and columns.

    Overlapping secrets share one placeholder, and assignments keep their variable name. If there is
    an `n_chars` column, it is updated for redacted texts. Null texts stay null.
    """
    df = _with_spans(
        docs.select(F.struct("*").alias("row"), text_or_empty()), false_discovery_rate
    )
    df = with_columns_evaluated_once(
        df,
        redacted=F.when(
            F.size("spans") > 0, _redact_spans(F.col("text"), F.col("spans"))
        ),
    )
    row = F.col("row")
    updates = {"text": F.col("redacted"), "n_chars": F.length("redacted")}
    columns = {
        name: F.coalesce(updates[name], row[name]) if name in updates else row[name]
        for name in docs.columns
    }
    return df.select(*(value.alias(name) for name, value in columns.items()))


def _with_spans(df: DataFrame, false_discovery_rate: float) -> DataFrame:
    text = F.col("text")
    tokens = F.col("tokens")
    pattern_spans = F.col("known")
    df = with_columns_evaluated_once(
        df,
        tokens=_find_matches(text, TOKEN_PATTERN),
        assignments=_find_matches(text, ASSIGNMENT_PATTERN),
    )

    def build_assignment_span(match: Column) -> Column:
        return _build_span(
            "assign",
            match,
            skip=F.length(F.regexp_extract(match.value, _ASSIGNMENT_PREFIX_PATTERN, 0)),
        )

    assignment_spans = F.filter(
        F.transform("assignments", build_assignment_span),
        lambda span: span.end - span.value_start >= MIN_ASSIGNED_LENGTH,
    )
    # Access keys and hex strings only occur inside tokens, so texts without tokens can skip this search.
    access_and_hex_spans = F.concat(
        F.transform(
            _find_matches(text, ACCESS_KEY_PATTERN),
            lambda match: _build_span("access", match),
        ),
        F.transform(
            _find_matches(text, HEX_PATTERN), lambda match: _build_span("hex", match)
        ),
    )
    empty_spans = F.array().cast(_SPANS_TYPE)
    df = with_columns_evaluated_once(
        df,
        known=F.concat(
            assignment_spans,
            F.when(F.size(tokens) > 0, access_and_hex_spans).otherwise(empty_spans),
        ),
    )

    candidates = F.col("candidates")
    df = with_columns_evaluated_once(
        df, candidates=F.filter(tokens, _lacks_known_pattern)
    )
    scored_candidates = F.transform(
        candidates,
        lambda token, i: record(doubt=_non_random_probability(token.value), at=i),
    )
    df = with_columns_evaluated_once(
        df,
        passed=randomness.select_within_fdr(scored_candidates, false_discovery_rate).at,
    )
    failed_indices = F.array_except(F.transform(candidates, lambda _, i: i), "passed")
    df = with_columns_evaluated_once(
        df,
        parts=F.flatten(
            F.transform(failed_indices, lambda i: _extract_token_parts(candidates[i]))
        ),
    )
    # Parts overlap, so their local FDRs cannot be pooled: each must meet the threshold, capped at 0.5, on its own.
    df = with_columns_evaluated_once(
        df,
        keys=F.filter(
            "parts",
            lambda part: _non_random_probability(part.value)
            <= min(false_discovery_rate, 0.5),
        ),
    )
    token_spans = F.transform(
        "passed", lambda i: _build_span(RANDOM_KIND, candidates[i])
    )
    return with_columns_evaluated_once(
        df,
        spans=F.sort_array(
            F.concat(
                pattern_spans, token_spans, _merge_overlapping_matches(F.col("keys"))
            )
        ),
    )


def _lacks_known_pattern(token: Column) -> Column:
    return ~token.value.rlike(f"^(?:{ACCESS_KEY_PATTERN}|{HEX_PATTERN})$")


def _non_random_probability(token: Column) -> Column:
    return let(
        F.regexp_extract(token, _RANDOM_PART_PATTERN, 1),
        lambda part: randomness.local_false_discovery_rate(
            randomness.run_randomness_tests(part).score, F.length(part)
        ),
    )


def _extract_token_parts(token: Column) -> Column:
    """Split a token on separators and return each long part's `value` and `end` offset in the text, excluding known patterns."""
    parts = F.concat(
        *(_find_matches(token.value, pattern) for pattern in _TOKEN_PART_PATTERNS)
    )
    untested_parts = F.filter(
        parts, lambda part: (part.value != token.value) & _lacks_known_pattern(part)
    )

    def shift_offsets(token_start: Column) -> Column:
        return F.transform(
            untested_parts,
            lambda part: record(value=part.value, end=token_start + part.end),
        )

    return let(token.end - F.length(token.value), shift_offsets)


def _merge_overlapping_matches(matches: Column) -> Column:
    """Merge each group of overlapping matches into one span of kind `random`."""

    def build_random_span(start: Column, end: Column) -> Column:
        return record(
            start=start,
            rank=F.lit(SECRET_KINDS.index(RANDOM_KIND)),
            end=end,
            kind=F.lit(RANDOM_KIND),
            value_start=start,
        )

    def merge_intervals(offsets: Column) -> Column:
        merged_starts = F.filter(
            offsets.starts,
            lambda start, i: F.coalesce(
                start >= F.get(offsets.ends, i - 1), F.lit(True)
            ),
        )
        merged_ends = F.filter(
            offsets.ends,
            lambda end, i: F.coalesce(end <= F.get(offsets.starts, i + 1), F.lit(True)),
        )
        return F.zip_with(merged_starts, merged_ends, build_random_span)

    starts = F.transform(matches, lambda match: match.end - F.length(match.value))
    return let(
        record(starts=F.sort_array(starts), ends=F.sort_array(matches.end)),
        merge_intervals,
    )


def _find_matches(text: Column, pattern: str) -> Column:
    """Return each leftmost non-overlapping match's `value` and `end` offset, computed from match and gap lengths."""

    def add_end_offsets(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        ends = prefix_sums(
            F.zip_with(gaps, values, lambda gap, value: F.length(gap) + F.length(value))
        )
        matches = F.zip_with(
            values, ends, lambda value, end: record(value=value, end=end)
        )
        return F.when(F.size(values) > 0, matches).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), add_end_offsets)


def _build_span(kind: str, match: Column, skip: Column | int = 0) -> Column:
    start = match.end - F.length(match.value)
    return record(
        start=start,
        rank=F.lit(SECRET_KINDS.index(kind)),
        end=match.end,
        kind=F.lit(kind),
        value_start=start + skip,
    )


def _redact_spans(text: Column, spans: Column) -> Column:
    """Join the text segments outside all spans with `PLACEHOLDER`.

    With starts and ends sorted separately, a segment runs from the n-th end to the (n + 1)-th start,
    unless the spans overlap. Segments are sliced from UTF-32, whose fixed width avoids scanning for offsets.
    """
    segment_starts = F.array_prepend(F.sort_array(spans.end), 0)
    segment_ends = F.array_append(F.sort_array(spans.value_start), F.length(text))
    segments = F.filter(
        F.zip_with(
            segment_starts,
            segment_ends,
            lambda start, end: record(start=start, size=end - start),
        ),
        lambda segment: segment.size >= 0,
    )

    def extract_segment(utf32_bytes: Column, segment: Column) -> Column:
        # The decoder strips a leading byte-order mark, so prepend one to preserve any BOM in the text itself.
        with_bom = F.concat(
            F.lit("\ufeff".encode("utf-32-be")),
            utf32_bytes.substr(4 * segment.start + 1, 4 * segment.size),
        )
        return F.decode(with_bom, "UTF-32")

    parts = let(
        F.encode(text, "UTF-32"),
        lambda utf32_bytes: F.transform(
            segments, lambda segment: extract_segment(utf32_bytes, segment)
        ),
    )
    return F.array_join(parts, PLACEHOLDER)
