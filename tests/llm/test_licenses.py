import random
import re
from re import _parser

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    collect_by_doc_id,
    lower_ascii,
    sample_texts,
    write_documents,
)
from thermogrid.llm import queries
from thermogrid.llm.license_rules import HINT, NAME, NOTICE, RULES, Rule
from thermogrid.llm.licenses import WORD_PATTERN, scan_licenses

LICENSE_STATEMENTS = {
    "Released under the MIT License.": ["mit"],
    "Licensed under the Apache License, Version 2.0 (the 'License')": ["apache-2.0"],
    "see the GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
    "GNU Affero General Public License as published by\n * the Free Software Foundation, either version 3": [
        "agpl-3.0"
    ],
    "GNU General Public License": ["gpl"],
    "GPLv2 or, at your choice, MPL 2.0": ["gpl-2.0", "mpl-2.0"],
    "// SPDX-License-Identifier: BSD-3-Clause": ["bsd-3-clause"],
    "https://creativecommons.org/licenses/by-nc-sa/4.0/": ["cc-by-nc-sa"],
    "Creative Commons Attribution-ShareAlike 4.0": ["cc-by-sa"],
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
    "This is free and unencumbered software released into the public domain.": [
        "unlicense"
    ],
    "No part of this little book may be reproduced. Tous droits réservés.": [
        "proprietary"
    ],
    "She drove to MIT without a license, in public.": [],
}


def extract_words(text):
    return re.findall(WORD_PATTERN, lower_ascii(text))


def brute_force_detections(text):
    """Apply every rule without keyword prefiltering and resolve overlaps by comparing all pairs of matches."""
    normalized = " " + " ".join(extract_words(text)) + " "
    matches = [
        (
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()) - 1,
            rule_index,
        )
        for rule_index, rule in enumerate(RULES)
        for match in re.finditer(rule.pattern, normalized)
    ]
    maximal_matches = [
        (a, b, n)
        for a, b, n in matches
        if not any(c <= a and d >= b and d - c > b - a for c, d, _ in matches)
    ]
    priorities = [
        (rule.kind.priority, -rule_index) for rule_index, rule in enumerate(RULES)
    ]
    return sorted(
        (a, b, n)
        for a, b, n in maximal_matches
        if not any(
            c <= b and d >= a and priorities[m] > priorities[n]
            for c, d, m in maximal_matches
        )
    )


def generate_matching_string(parsed_pattern, rng):
    """Generate a random string that matches a parsed regular expression, ignoring lookaheads."""

    def expand_node(opcode, argument):
        match str(opcode):
            case "LITERAL":
                return chr(argument)
            case "NOT_LITERAL":
                return "x"
            case "IN":
                return expand_node(*rng.choice(argument))
            case "BRANCH":
                return generate_matching_string(rng.choice(argument[1]), rng)
            case "MAX_REPEAT" | "MIN_REPEAT":
                return generate_matching_string(argument[2], rng) * rng.randint(
                    argument[0], min(argument[1], 2)
                )
        return ""

    return "".join(expand_node(*node) for node in parsed_pattern)


def test_every_pattern_match_contains_a_rule_keyword():
    rng = random.Random(0)
    samples = {
        (rule, generate_matching_string(_parser.parse(rule.pattern), rng))
        for rule in RULES
        for _ in range(40)
    }
    assert [
        text for rule, text in samples if not re.match(rule.pattern, text + " ")
    ] == []
    assert [
        text
        for rule, text in samples
        if not set(rule.keywords.split()) & set(text.split())
    ] == []


def test_assigns_most_specific_license_label(spark):
    rows = collect_by_doc_id(scan_licenses(documents(spark, LICENSE_STATEMENTS)))
    assert (
        dict(zip(LICENSE_STATEMENTS, (row.labels for row in rows)))
        == LICENSE_STATEMENTS
    )
    assert [row.score for row in rows if row.labels == ["bsd-3-clause"]] == [1.0]
    assert rows[-1].score == 0


def test_keyword_prefilter_and_block_processing_preserve_all_detections(spark):
    texts = [
        " ".join(LICENSE_STATEMENTS),
        " ".join(reversed(LICENSE_STATEMENTS)) * 3,
        *EDGE_CASE_TEXTS,
        *sample_texts()[:60],
    ]
    for text, row in zip(
        texts, collect_by_doc_id(scan_licenses(documents(spark, texts))), strict=True
    ):
        assert [
            (detection.first_word, detection.last_word, detection.rule)
            for detection in row.detections
        ] == brute_force_detections(text)


def test_resolves_overlaps_by_length_then_priority_then_rule_order(spark):
    rules = [
        Rule("weak", HINT, "a", "a b"),
        Rule("strong", NOTICE, "c", "b c"),
        Rule("early", NAME, "x", "x y"),
        Rule("late", NAME, "x", "x y"),
        Rule("long", HINT, "z", "x y z"),
        Rule("gated", NOTICE, "absent", "a b c"),
    ]
    rows = collect_by_doc_id(
        scan_licenses(documents(spark, ["a b c", "x y", "x y z", "a b a b"]), rules)
    )
    assert [[detection.label for detection in row.detections] for row in rows] == [
        ["strong"],
        ["early"],
        ["long"],
        ["weak"] * 2,
    ]


def test_report_counts_all_occurrences_of_common_license_names(spark, tmp_path):
    phrases = {
        "mit": ["mit", "license"],
        "apache": ["apache", "license"],
        "gpl": ["general", "public", "license"],
    }
    near_misses = "submit license émit license MİT license"
    texts = [
        *LICENSE_STATEMENTS,
        *EDGE_CASE_TEXTS,
        *sample_texts(),
        "MIT_LICENSE, " * 20_000,
        near_misses,
    ]
    rows = collect_by_doc_id(
        queries.document_licenses(spark, write_documents(tmp_path, texts))
    )
    for text, row in zip(texts, rows, strict=True):
        words = extract_words(text)
        candidates = [
            (start, label) for start in range(len(words)) for label in phrases
        ]
        matches = [
            (start, label)
            for start, label in candidates
            if words[start : start + len(phrases[label])] == phrases[label]
        ]
        starts = [start for start, _ in matches]
        labels = sorted({label for _, label in matches})
        expected = (
            len(words),
            len(matches),
            min(starts, default=None),
            max(starts, default=None),
            ",".join(labels),
        )
        assert (
            row.n_words,
            row.n_base,
            row.first_word,
            row.last_word,
            row.base_labels,
        ) == expected
        assert set(labels) <= set(row.labels.split(",")) and 0 <= row.score <= 1
