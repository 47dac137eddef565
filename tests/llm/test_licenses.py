"""Tests for license detection. All documents and edits to license texts are synthetic."""

import random

import pytest

from cohortwatch.llm import licenses, queries
from cohortwatch.llm.license_templates import LicenseTemplate, standard_templates
from cohortwatch.llm.licenses import TemplateIndex, align, scan_licenses, winnow
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import load

TEMPLATES = standard_templates()
MIT = TEMPLATES[0].text
FILLER = (
    "Ünrelated words, 中文 and 😀 fill this page; none of them grants a thing. " * 20
)


@pytest.fixture(scope="module")
def scan():
    index = TemplateIndex(TEMPLATES, licenses.MIN_COVERAGE, licenses.BAND_WORDS)
    return lambda text: index.scan([text.encode()])[0]


def full_alignment_score(template, words):
    best_score, prev_row = 0, [0] * (len(words) + 1)
    for template_word in template:
        row = [0]
        for column, word in enumerate(words):
            diagonal_score = prev_row[column] + (2 if word == template_word else -1)
            row.append(max(0, diagonal_score, prev_row[column + 1] - 1, row[-1] - 1))
        best_score, prev_row = max(best_score, *row), row
    return best_score


def test_substring_of_guaranteed_length_shares_a_fingerprint(monkeypatch):
    text = random.Random(1).randbytes(400)
    fingerprints = set(winnow(text))
    assert len(fingerprints) < len(text) / 2
    for start in range(len(text) - licenses.GUARANTEED_MATCH_BYTES + 1):
        ((offset, hash_value),) = winnow(
            text[start : start + licenses.GUARANTEED_MATCH_BYTES]
        )
        assert (start + offset, hash_value) in fingerprints
    monkeypatch.setattr(licenses, "_BYTES_AT_ONCE", 23)
    assert set(winnow(text)) == fingerprints


def test_wide_band_matches_full_alignment_score():
    rng = random.Random(2)
    for _ in range(300):
        template, words = (
            rng.choices("abcd", k=rng.randrange(1, 25)) for _ in range(2)
        )
        assert align(template, words, -25, 25).score == full_alignment_score(
            template, words
        )


def test_exact_match_is_found_only_within_band():
    template, words = list("abc"), list("xxabcxxabc")
    assert align(template, words, -3, 9) == (6, 3, 2, 5)
    assert align(template, words, 3, 9) == (6, 3, 7, 10)
    assert align(template, words, 3, 6).score == 0


def test_each_template_yields_one_match_with_full_coverage(scan):
    for template in TEMPLATES:
        text = f"{FILLER}\n{template.text}\n{FILLER}"
        (match,) = scan(text)
        assert (match.license_id, match.coverage) == (template.license_id, 1)
        assert text[match.start : match.end] == template.text.strip("\n./")


def test_formatting_is_ignored_and_edits_only_reduce_coverage(scan):
    commented_text = MIT.upper().replace("\n", "\n * ").replace('"AS IS"', "“AS IS”")
    assert [(match.license_id, match.coverage) for match in scan(commented_text)] == [
        ("MIT", 1)
    ]
    words = MIT.split()
    edited_words = [
        *words[:30],
        *["inserted"] * 12,
        *words[30:70],
        *words[80:120],
        "x",
        *words[121:],
    ]
    (match,) = scan(FILLER + " ".join(edited_words))
    assert (
        match.license_id == "MIT"
        and 0.9 < match.coverage < 0.95
        and match.start == len(FILLER)
    )


def test_adjacent_notices_are_all_reported(scan):
    notices = [
        "Released under the MIT License.",
        "All rights reserved.",
        "All rights reserved.",
    ]
    text = " ".join(notices * 2)
    assert [text[match.start : match.end + 1] for match in scan(text)] == notices * 2


@pytest.mark.parametrize(
    "text",
    [
        "Released under the Acme License.",
        "Licensed under the Apache License, Version 9.0.",
        "The pilot was licensed under the rules of the MIT flying club.",
        MIT[:400],
    ],
)
def test_near_misses_and_fragments_do_not_match(scan, text):
    assert scan(text) == []


def test_scan_licenses_handles_edge_cases(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "All rights",
        "reserved",
        EDGE_CASE_TEXTS[-1] + " All rights reserved",
    ]
    df = with_conflicting_columns(create_documents_df(spark, texts))
    matches_per_row = [
        row.license_matches for row in scan_licenses(df.union(df).coalesce(1)).collect()
    ]
    assert [len(matches) for matches in matches_per_row] == (
        [0] * (len(texts) - 1) + [1]
    ) * 2
    assert matches_per_row[-1][0].end == len(texts[-1])
    assert scan_licenses(df.limit(0)).isEmpty()
    assert scan_licenses(df, templates=[]).filter("size(license_matches) > 0").isEmpty()
    with pytest.raises(ValueError, match="too short"):
        scan_licenses(df, [LicenseTemplate("X", "notice", "free to use")])


def test_query_matches_substring_search(spark, larger_dir):
    def find_licenses_by_substring(text):
        return sorted(
            {template.license_id for template in TEMPLATES if template.text in text}
        )

    expected = (
        load(larger_dir, "documents")
        .set_index("doc_id")
        .text.map(find_licenses_by_substring)
        .to_dict()
    )
    actual = dict(
        queries.document_licenses(spark, larger_dir)["doc_id", "licenses"].collect()
    )
    assert actual == expected and any(expected.values())
