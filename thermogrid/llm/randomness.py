"""Statistical tests, as column expressions, for whether a token was sampled at random from its alphabet."""

import string
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from thermogrid.llm.expressions import constant, let, record, prefix_sums, total


class TokenEncoding(NamedTuple):
    """An alphabet split into two character classes. Human-written tokens have longer same-class runs than random ones."""

    name: str
    first_class: str
    second_class: str


# Ordered by alphabet size. A token is tested against the first encoding that contains all its characters.
ENCODINGS = (
    TokenEncoding("hex", "abcdef", string.digits),
    TokenEncoding("hex", "ABCDEF", string.digits),
    TokenEncoding("base32", string.ascii_uppercase, "234567"),
    TokenEncoding("base36", string.ascii_lowercase, string.digits),
    TokenEncoding("base36", string.ascii_uppercase, string.digits),
    TokenEncoding(
        "base62", string.ascii_lowercase, string.ascii_uppercase + string.digits
    ),
    TokenEncoding(
        "base64", string.ascii_lowercase, string.ascii_uppercase + string.digits + "+/"
    ),
    TokenEncoding(
        "base64url",
        string.ascii_lowercase,
        string.ascii_uppercase + string.digits + "-_",
    ),
)

# Names, paths and counters of length n score about SEPARATION * sqrt(n) standard deviations above random tokens.
SEPARATION = 0.8


def run_randomness_tests(token: Column) -> Column:
    """Return a struct with the token's `encoding`, each test's z-score, and the combined `score`.

    Returns null if no encoding matches or the token uses only one character class, as words and numbers do.
    """
    encodings = constant(
        [
            {"name": name, "alphabet": first + second, "first_class": len(first)}
            for name, first, second in ENCODINGS
        ],
        "array<struct<name string, alphabet string, first_class int>>",
    )
    inferred_encoding = F.get(
        F.filter(encodings, lambda encoding: F.btrim(token, encoding.alphabet) == ""), 0
    )

    def score_token(encoding: Column) -> Column:
        values = F.transform(
            F.split(token, ""),
            lambda character: F.instr(encoding.alphabet, character) - 1,
        )
        return F.when(
            encoding.isNotNull(),
            let(values, lambda digits: _compute_z_scores(digits, encoding)),
        )

    return let(inferred_encoding, score_token)


def local_false_discovery_rate(score: Column, length: Column) -> Column:
    """Return the local false discovery rate: the probability that a token with this score is not random.

    Random tokens have standard normal scores. Non-random scores are shifted by
    `SEPARATION * sqrt(length)`. The tests have little power on short tokens, so these need a much
    lower score than long ones to pass. Assumes equal priors for random and non-random tokens.
    """
    shift = SEPARATION * F.sqrt(length)
    return 1 / (1 + F.exp(shift * (shift / 2 - score)))


def select_within_fdr(candidates: Column, false_discovery_rate: float) -> Column:
    """Select the largest set of top-ranked candidates whose mean local FDR is at most `false_discovery_rate`.

    Uses the step-up procedure of Sun and Cai (2007). The local FDR, `doubt`, must be the first struct
    field. Candidates at 0.5 or above are dropped first, so that averaging with many high-confidence
    candidates cannot get them selected.
    """

    def apply_step_up(ranked: Column) -> Column:
        within_fdr = F.filter(
            prefix_sums(ranked.doubt),
            lambda fdr_sum, i: fdr_sum <= false_discovery_rate * (i + 1),
        )
        return F.slice(ranked, 1, F.size(within_fdr))

    return let(
        F.sort_array(F.filter(candidates, lambda candidate: candidate.doubt < 0.5)),
        apply_step_up,
    )


def _compute_z_scores(values: Column, encoding: Column) -> Column:
    n = F.size(values).cast("double")
    alphabet_size = F.length(encoding.alphabet)

    def build_z_scores(is_first: Column, n_first: Column) -> Column:
        p_first = encoding.first_class / alphabet_size
        return record(
            uniformity=_uniformity_z_score(values, n, alphabet_size),
            class_balance=(n_first - n * p_first) / F.sqrt(n * p_first * (1 - p_first)),
            runs=_runs_z_score(is_first, n_first, n),
            serial=_serial_correlation_z_score(values, n),
        )

    def combine_z_scores(z_scores: Column) -> Column:
        names = ("uniformity", "class_balance", "runs", "serial")
        # The sum of squared z-scores is chi-squared; Fisher's square-root transform makes it approximately normal.
        chi_squared = sum(z_scores[name] ** 2 for name in names)
        score = F.sqrt(2 * chi_squared) - (2 * len(names) - 1) ** 0.5
        return record(
            encoding=encoding["name"],
            **{name: z_scores[name] for name in names},
            score=score
        )

    def score_if_mixed_classes(is_first: Column) -> Column:
        return let(
            F.size(F.filter(is_first, lambda flag: flag)).cast("double"),
            lambda n_first: F.when(
                (n_first > 0) & (n_first < n),
                let(build_z_scores(is_first, n_first), combine_z_scores),
            ),
        )

    return let(
        F.transform(values, lambda value: value < encoding.first_class),
        score_if_mixed_classes,
    )


def _uniformity_z_score(values: Column, n: Column, alphabet_size: Column) -> Column:
    """Return Pearson's chi-squared statistic over the alphabet as a z-score, using the Wilson-Hilferty transform."""

    def sum_squared_counts(sorted_values: Column) -> Column:
        run_ends = F.transform(
            sorted_values,
            lambda value, i: F.when(
                ~value.eqNullSafe(F.get(sorted_values, i + 1)), i + 1
            ),
        )
        return let(
            F.array_compact(run_ends),
            lambda ends: total(
                F.transform(
                    ends,
                    lambda end, i: (end - F.nvl(F.get(ends, i - 1), F.lit(0))) ** 2,
                )
            ),
        )

    chi_squared = let(F.sort_array(values), sum_squared_counts) * alphabet_size / n - n
    dof = alphabet_size - 1
    return (F.cbrt(chi_squared / dof) - 1 + 2 / (9 * dof)) / F.sqrt(2 / (9 * dof))


def _runs_z_score(is_first: Column, n_first: Column, n: Column) -> Column:
    """Return the z-score of the Wald-Wolfowitz runs test on character classes."""
    transitions = F.size(
        F.filter(is_first, lambda flag, i: flag != F.get(is_first, i - 1))
    )
    expected = 2 * n_first * (n - n_first) / n
    return F.try_divide(
        transitions - expected, F.sqrt(expected * (expected - 1) / (n - 1))
    )


def _serial_correlation_z_score(values: Column, n: Column) -> Column:
    """Return the circular lag-1 autocorrelation as a z-score."""

    def compute_autocorrelation(centred: Column) -> Column:
        products = F.transform(
            centred, lambda value, i: value * centred[(i + 1) % F.size(centred)]
        )
        return total(products) / total(
            F.transform(centred, lambda value: value * value)
        )

    centred = let(
        total(values) / n, lambda mean: F.transform(values, lambda value: value - mean)
    )
    return (let(centred, compute_autocorrelation) + 1 / (n - 1)) * F.sqrt(n)
