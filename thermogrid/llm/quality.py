"""Score document quality by histogram distance from reference prose, using only built-in Spark functions."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermogrid.llm.corpus import text_or_empty
from thermogrid.llm.expressions import (
    constant,
    count_characters,
    with_columns_evaluated_once,
    let,
    record,
    total,
)
from thermogrid.llm.languages import LANGUAGE_PROFILES, LanguageProfile

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
PUNCTUATION_PATTERN = r"""[.,;:?'"()\-\p{Pi}\p{Pf}\p{Pd}¿¡…。、，]"""
NGRAM_SIZE = 5
# Codes that do not identify a language.
UNDETERMINED_LANGUAGE_CODES = ("", "und", "unk", "unknown", "zxx")


@dataclass(frozen=True)
class DistanceThreshold:
    """Maximum Jensen-Shannon distance for a histogram of n items: sqrt(`distance`² + `noise` / n).

    The noise term allows for sampling error: even a sample drawn from the reference has a squared
    distance proportional to 1 / n. Histograms with fewer than `min_items` items are not checked.
    """

    distance: float
    noise: float
    min_items: int

    def exceeded(self, distance: Column, n_items: Column) -> Column:
        threshold = F.sqrt(
            self.distance**2 + self.noise / F.greatest(n_items, F.lit(1))
        )
        return F.coalesce(
            (n_items >= self.min_items) & (distance > threshold), F.lit(False)
        )


@dataclass(frozen=True)
class QualityRules:
    min_words: int = 10
    max_repeat_percent: int = 20
    characters: DistanceThreshold = DistanceThreshold(
        distance=0.18, noise=4.0, min_items=50
    )
    common_words: DistanceThreshold = DistanceThreshold(
        distance=0.2, noise=6.0, min_items=50
    )


def assess_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    references: Mapping[str, LanguageProfile] = LANGUAGE_PROFILES,
) -> DataFrame:
    """Return `doc_id`, word, symbol and repetition counts, two distances and a `kept` flag for each row.

    `base_failed` flags texts with too few words, or too many words in repeated 5-grams. Other texts
    are `kept` unless their character class or common word distribution is too far from even the
    `nearest_language`; `reason` names the first failed rule. Ties between languages are broken by
    name. If `lang` has no reference profile, the common word check is skipped but the character check
    still applies; for caseless scripts, it treats letters and whitespace as one class.

    Null or empty text has zero counts and null distances, and fails. A `lang` that is null, missing or
    in `UNDETERMINED_LANGUAGE_CODES` is checked against all references, and `en-US` or `EN` counts as
    `en`. Texts are processed in full, in O(n log n). Duplicate rows and null-ID rows are evaluated as
    usual, and empty input returns no rows. No shuffle is required.
    """
    return _evaluate_quality_rules(docs, F.struct("doc_id"), rules, references).select(
        "row.*", "verdict.*"
    )


def keep_good(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    references: Mapping[str, LanguageProfile] = LANGUAGE_PROFILES,
) -> DataFrame:
    """Return the rows that pass `assess_quality`, preserving all columns."""
    return (
        _evaluate_quality_rules(docs, F.struct("*"), rules, references)
        .filter("verdict.kept")
        .select("row.*")
    )


def jensen_shannon_distance(
    counts: Column, expected_probs: Column, n_items: Column
) -> Column:
    """Return the Jensen-Shannon distance (0 to 1) between a histogram and a distribution, or null if `n_items` is 0."""

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    observed_probs = F.transform(counts, lambda count: count / n_items)
    divergence = (
        total(
            F.zip_with(
                observed_probs,
                expected_probs,
                lambda p, q: kl_term(p, q) + kl_term(q, p),
            )
        )
        / 2
    )
    return F.when(n_items > 0, F.sqrt(F.greatest(divergence, F.lit(0.0))))


def _evaluate_quality_rules(
    docs: DataFrame,
    passthrough: Column,
    rules: QualityRules,
    references: Mapping[str, LanguageProfile],
) -> DataFrame:
    """Return the results as `verdict`, with passthrough columns nested in `row` to avoid name collisions."""
    text = F.col("text")
    word_stats = F.col("words")
    char_stats = F.col("characters")
    language = F.col("lang") if "lang" in docs.columns else F.lit(None)
    df = docs.select(
        passthrough.alias("row"), text_or_empty(), language.cast("string").alias("lang")
    )
    word_stats_expr = let(
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0),
        lambda words: _word_counts(words, references),
    )
    df = with_columns_evaluated_once(
        df,
        words=word_stats_expr,
        n_chars=F.length(text),
        foreign=_is_unsupported_language(F.col("lang"), references),
    )
    df = with_columns_evaluated_once(
        df, characters=_character_counts(text, F.col("n_chars"), word_stats.word_chars)
    )
    is_caseless = F.col("foreign") & (
        2 * count_characters(text, r"[\p{Lo}\p{M}]") > word_stats.word_chars
    )
    df = with_columns_evaluated_once(
        df,
        character_distance=_character_distance(
            char_stats.classes, F.col("n_chars"), is_caseless, references
        ),
        nearest=_nearest_language_by_words(
            word_stats.common, word_stats.n_words, references
        ),
    )
    is_too_short = word_stats.n_words < rules.min_words
    is_repetitive = (
        100 * word_stats.n_repeat_words > rules.max_repeat_percent * word_stats.n_words
    )
    reason = (
        F.when(is_too_short, "too_short")
        .when(is_repetitive, "repetitive")
        .when(
            rules.characters.exceeded(F.col("character_distance"), F.col("n_chars")),
            "characters",
        )
        .when(F.col("foreign"), None)
        .when(
            rules.common_words.exceeded(F.col("nearest.distance"), word_stats.n_words),
            "common_words",
        )
    )
    result = record(
        n_words=word_stats.n_words,
        word_chars=word_stats.word_chars,
        n_symbols=char_stats.n_symbols,
        n_dup_lines=_count_duplicate_lines(text),
        n_repeat_words=word_stats.n_repeat_words,
        base_failed=is_too_short | is_repetitive,
        kept=reason.isNull(),
        reason=reason,
        character_distance=F.col("character_distance"),
        word_distance=F.col("nearest.distance"),
        nearest_language=F.col("nearest.language"),
    )
    return df.select("row", result.alias("verdict"))


def _is_unsupported_language(
    language_code: Column, references: Mapping[str, LanguageProfile]
) -> Column:
    """Check whether the code identifies a language with no reference profile for its full tag or primary subtag."""
    accepted_codes = [
        *UNDETERMINED_LANGUAGE_CODES,
        *(language.lower() for language in references),
    ]
    tag = F.lower(F.trim(F.coalesce(language_code, F.lit(""))))
    return ~(
        tag.isin(accepted_codes)
        | F.regexp_extract(tag, "^[a-z]*", 0).isin(accepted_codes)
    )


def _build_vocabulary(references: Mapping[str, LanguageProfile]) -> list[str]:
    return sorted(
        {word for reference in references.values() for word in reference.words}
    )


def _word_counts(words: Column, references: Mapping[str, LanguageProfile]) -> Column:
    """Return word statistics and `common`, the words found in any reference profile, each in angle brackets."""
    vocabulary = _build_vocabulary(references)
    max_bytes = max(len(word.encode()) for word in vocabulary)

    def normalize(word: Column) -> Column:
        return F.lower(F.rtrim(word, F.lit(".,;:")))

    common_words = F.filter(
        words,
        lambda word: (F.octet_length(word) <= max_bytes + 1)
        & normalize(word).isin(vocabulary),
    )
    # Each match advances one word and captures the n-gram in a lookahead, so n-grams can overlap.
    ngram_pattern = f" (?=([^ ]++(?: [^ ]++){{{NGRAM_SIZE - 1}}}))"

    def build_stats(joined_words: Column) -> Column:
        return record(
            n_words=F.size(words).cast("long"),
            word_chars=(F.length(joined_words) - F.size(words)).cast("long"),
            n_repeat_words=let(
                F.regexp_extract_all(joined_words, F.lit(ngram_pattern), 1),
                _count_words_in_repeated_ngrams,
            ).cast("long"),
            common=F.concat(
                F.lit("<"),
                F.array_join(F.transform(common_words, normalize), "><"),
                F.lit(">"),
            ),
        )

    return let(F.concat_ws(" ", F.lit(""), words), build_stats)


def _count_words_in_repeated_ngrams(windows: Column) -> Column:
    """Count the words covered by n-grams that occur more than once. Sorting makes duplicate n-grams adjacent."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return (entry.window == F.get(sorted_ngrams, i - 1).window) | (
                entry.window == F.get(sorted_ngrams, i + 1).window
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        return total(
            F.transform(
                starts,
                lambda start, i: F.least(
                    start - F.get(starts, i - 1), F.lit(NGRAM_SIZE)
                ),
            )
        )

    indexed = F.transform(
        windows, lambda ngram, start: record(window=ngram, start=start)
    )
    has_duplicates = F.size(F.array_distinct(windows)) < F.size(windows)
    return F.when(
        has_duplicates,
        let(let(F.sort_array(indexed), find_duplicate_starts), count_covered_words),
    ).otherwise(0)


def _count_duplicate_lines(text: Column) -> Column:
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        non_blank_lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    ).cast("long")


def _character_counts(text: Column, n_chars: Column, word_chars: Column) -> Column:
    """Count characters by class, stripping lowercase letters and whitespace first so later passes scan less text."""

    def build_stats(remainder: Column) -> Column:
        class_counts = F.array(
            *(
                count_characters(remainder, pattern)
                for pattern in (r"\p{L}", r"\p{N}", PUNCTUATION_PATTERN)
            )
        )
        n_lower = word_chars - F.length(remainder)
        n_spaces = n_chars - word_chars
        return record(
            n_symbols=count_characters(remainder, SYMBOL_PATTERN).cast("long"),
            classes=let(
                class_counts,
                lambda n: F.array(
                    n_lower, n[0], n[1], n_spaces, n[2], F.length(remainder) - total(n)
                ),
            ),
        )

    return let(
        F.regexp_replace(text, r"[a-z \x09-\x0D\p{Ll}\p{Lo}\p{Lm}\p{M}]+", ""),
        build_stats,
    )


def _character_distance(
    class_counts: Column,
    n_chars: Column,
    is_caseless: Column,
    references: Mapping[str, LanguageProfile],
) -> Column:
    """Return the character class distance to the nearest reference profile.

    Caseless scripts lack capitals and often spaces, so their letter and whitespace bins are merged to avoid a penalty.
    """

    def min_distance(counts: Column, distributions: list[tuple[float, ...]]) -> Column:
        expected = constant(distributions, "array<array<double>>")
        return F.array_min(
            F.transform(
                expected, lambda probs: jensen_shannon_distance(counts, probs, n_chars)
            )
        )

    def merge_bins(bins: Column | tuple[float, ...]) -> tuple:
        return bins[0] + bins[1] + bins[3], bins[2], bins[4], bins[5]

    reference_probs = [reference.characters for reference in references.values()]
    caseless_distance = min_distance(
        F.array(*merge_bins(class_counts)),
        [merge_bins(probs) for probs in reference_probs],
    )
    return F.when(is_caseless, caseless_distance).otherwise(
        min_distance(class_counts, reference_probs)
    )


def _nearest_language_by_words(
    common_words: Column, n_words: Column, references: Mapping[str, LanguageProfile]
) -> Column:
    """Return the `distance` and `language` of the nearest common word histogram, whose last bin holds all other words."""
    vocabulary = _build_vocabulary(references)
    profiles = constant(
        [
            {
                "language": language,
                "places": [vocabulary.index(word) for word in reference.words],
                "shares": [
                    *reference.words.values(),
                    1 - sum(reference.words.values()),
                ],
            }
            for language, reference in references.items()
        ],
        "array<struct<language string, places array<int>, shares array<double>>>",
    )

    def count_words(text: Column) -> Column:
        def count_occurrences(token: Column) -> Column:
            return (
                F.octet_length(text) - F.octet_length(F.replace(text, token))
            ) / F.octet_length(token)

        return F.transform(
            constant([f"<{word}>" for word in vocabulary], "array<string>"),
            count_occurrences,
        )

    def compute_distance(counts: Column, profile: Column) -> Column:
        observed_counts = F.transform(profile.places, lambda index: counts[index])
        histogram = let(
            observed_counts, lambda bins: F.array_append(bins, n_words - total(bins))
        )
        distance = jensen_shannon_distance(histogram, profile.shares, n_words)
        return record(distance=distance, language=profile.language)

    nearest = let(
        let(common_words, count_words),
        lambda counts: F.array_min(
            F.transform(profiles, lambda profile: compute_distance(counts, profile))
        ),
    )
    return F.when(n_words > 0, nearest)
