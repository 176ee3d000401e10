"""Tests for license detection. The notices are synthetic, based on standard license texts, and some are deliberately altered."""

import random
import re
from itertools import combinations, pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketlake.llm import jobs, license_texts, licenses
from marketlake.llm.license_texts import TEMPLATES
from marketlake.llm.licenses import LicenseScanner, with_licenses
from marketlake.llm.patience import align, longest_increasing_subsequence
from marketlake.llm.tables import read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_conflicting_columns,
)
from tests.support import select_values_by_key, select_values, to_records

deterministic_settings = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)
FILLER = " the of and ".join(generate_words(0, 300))
SCANNER = LicenseScanner(TEMPLATES, 0.8)


def scan(text):
    return SCANNER.scan(pa.array([text]))[0].as_py()


@given(st.lists(st.integers(0, 20), max_size=9, unique=True))
@deterministic_settings
def test_longest_increasing_subsequence_matches_brute_force(values):
    subsequence = longest_increasing_subsequence(list(enumerate(values)))
    lengths = (
        n
        for n in range(len(values) + 1)
        for candidate in combinations(values, n)
        if list(candidate) == sorted(candidate)
    )
    assert len(subsequence) == max(lengths) and all(
        a < c and b < d for (a, b), (c, d) in pairwise(subsequence)
    )


@given(st.text("abcde", max_size=14), st.text("abcde", max_size=14))
@deterministic_settings
def test_alignment_is_ordered_and_maximal(text, template):
    pairs = align(text, template)
    assert all(
        text[text_pos] == template[template_pos] for text_pos, template_pos in pairs
    )
    for (text_start, template_start), (text_end, template_end) in pairwise(
        [(-1, -1), *pairs, (len(text), len(template))]
    ):
        assert (
            text_start < text_end
            and template_start < template_end
            and set(text[text_start + 1 : text_end]).isdisjoint(
                template[template_start + 1 : template_end]
            )
        )
    assert align(text, text) == [(n, n) for n in range(len(text))]


def test_alignment_anchors_on_unique_words_first():
    assert align("aaaXb", "Xaaab") == [(3, 0), (4, 4)]


@pytest.mark.parametrize("name", TEMPLATES)
def test_each_template_is_distinguished_from_similar_licenses_even_when_repeated(name):
    for template in TEMPLATES[name]:
        matches = scan(f"{FILLER}\n{template}\n{FILLER}\n{template.upper()}")
        assert select_values(matches, "license", "coverage") == [(name, 1.0)] * 2
        assert matches[0]["first_word"] == len(FILLER.split())


@pytest.mark.parametrize(
    ("text", "name"),
    [
        ("Licensed CC BY-NC 3.0", "CC-BY-NC-3.0"),
        ("Licensed CC BY-NC 1.0", None),
        ("Released under the Apache License, Version 1.0", "Apache-1.0"),
        ("Released under the Other License, Version 2.0", None),
        ("Released under the GNU Weaker General Public License, version 3", None),
        (
            f"{license_texts.MPL_2_NOTICE} Parts are under the GNU Lesser General Public License, Version 2.1",
            "MPL-2.0",
        ),
    ],
)
def test_name_and_version_require_exact_match_and_notice_outranks_mention(text, name):
    assert select_values(scan(text), "license")[:1] == ([name] if name else [])


@pytest.mark.parametrize("seed", range(8))
def test_scanner_matches_brute_force_window_alignment(seed):
    def tokenize(text):
        return re.findall("[a-z0-9]+", text.lower())

    rng = random.Random(seed)
    named_templates = [
        (name, template)
        for name, templates in TEMPLATES.items()
        for template in templates
    ]
    original_words = [
        word
        for _, template in rng.sample(named_templates, 6)
        for word in tokenize(template) + generate_words(template, 9)
    ]
    words = ["changed" if rng.random() < 0.08 else word for word in original_words]
    candidates = set()
    for name, template in named_templates:
        template_words = tokenize(template)
        for start in range(0, len(words), len(template_words)):
            positions = [
                start + offset
                for offset, _ in align(
                    words[start : start + 3 * len(template_words)], template_words
                )
            ]
            span = (
                words[positions[0] : positions[-1] + 1]
                if 5 * len(positions) >= 4 * len(template_words)
                else []
            )
            required_phrases = (
                " ".join(tokenize(phrase))
                for phrase in re.findall(r"\[(.*?)]", template)
            )
            if span and all(
                f" {phrase} " in f" {' '.join(span)} " for phrase in required_phrases
            ):
                score = 3 * len(positions) - len(template_words) - len(span)
                candidates.add(
                    licenses.Match(
                        name,
                        len(positions) / len(template_words),
                        positions[0],
                        positions[-1],
                        score,
                    )
                )
    assert candidates and scan(" ".join(words)) == [
        match._asdict() for match in licenses._select_best_non_overlapping(candidates)
    ]


def test_coverage_is_fraction_of_template_words_matched():
    words = license_texts.MIT.replace("/", " ").split()
    edited = [
        f"{word} inserted" if n % 10 == 5 else word
        for n, word in enumerate(words)
        if n % 10
    ]
    [match] = scan("\n * ".join([FILLER, *edited, FILLER]))
    assert (match["license"], match["coverage"]) == (
        "MIT",
        pytest.approx(len(edited) / len(words)),
    )
    assert (
        scan(" ".join(words[: len(words) // 2])) == scan(" ".join(sorted(words))) == []
    )


def test_detects_sample_corpus_licenses_without_false_positives(spark, data_dir):
    license_by_phrase = {
        "GNU General Public License, version 3": "GPL-3.0",
        "All rights reserved": "LicenseRef-All-Rights-Reserved",
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "the MIT License": "MIT",
        "Apache License, Version 2.0": "Apache-2.0",
    }
    texts = select_values_by_key(
        to_records(read_table(spark, data_dir, "documents")), "doc_id", "text"
    )
    expected = {
        doc_id: next(
            (name for phrase, name in license_by_phrase.items() if phrase in text), None
        )
        for doc_id, text in texts.items()
    }
    assert (
        select_values_by_key(
            to_records(jobs.license_scan(spark, data_dir)), "doc_id", "license"
        )
        == expected
    )
    assert set(expected.values()) == {None, *license_by_phrase.values()}


def test_handles_edge_case_rows_and_ties(spark):
    texts = [*EDGE_CASE_TEXTS, *[FILLER * 100 + " free for all"] * 2]
    edge_case_df = with_conflicting_columns(
        documents(spark, texts, doc_id=[None] * len(texts)),
        "license",
        "coverage",
        "license_matches",
    )
    result_df = with_licenses(
        edge_case_df, {"B": ["Free for all!"], "A": ["free, for all"]}
    ).select("license", "coverage")
    assert select_values(to_records(result_df), "license", "coverage") == [
        ("A", 1.0)
    ] * 2 + [(None, 0.0)] * len(EDGE_CASE_TEXTS)
    assert to_records(with_licenses(documents(spark, []))) == []
    with pytest.raises(ValueError, match="must have words"):
        with_licenses(edge_case_df, {"blank": ["..."]})
