"""Test patience alignment and license notice detection on synthetic texts."""

from itertools import combinations, pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st

from rowtide.llm.license_scan import find_licenses
from rowtide.llm.license_templates import LICENSE_TEMPLATES, LicenseTemplate
from rowtide.llm.patience import align, longest_increasing_subsequence
from rowtide.llm.queries import license_report
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    tokenize_for_benchmark,
    get_executed_plan,
    generate_text,
)
from tests.support.compare import assert_same_rows

MIT = LICENSE_TEMPLATES[0].text.strip()
WORD_LIST_STRATEGY = st.lists(st.sampled_from("abcdef"), max_size=30)


def rises(pairs):
    return all(a < c and b < d for (a, b), (c, d) in pairwise(pairs))


@pytest.fixture
def scan(docs):
    """Return a function that lists each text's notices as ``(license, matched_text, coverage)``."""

    def find_notices(*texts, **kwargs):
        rows = sorted(find_licenses(docs(enumerate(texts)), **kwargs).collect())
        return [
            [(n.license, texts[i][n.start : n.end], n.coverage) for n in notices]
            for i, notices in rows
        ]

    return find_notices


@given(st.permutations(range(8)))
def test_finds_longest_increasing_subsequence(values):
    pairs = list(enumerate(values))
    subsequence = longest_increasing_subsequence(pairs)
    assert rises(subsequence) and set(subsequence) <= set(pairs)
    assert not any(map(rises, combinations(pairs, len(subsequence) + 1)))


@given(WORD_LIST_STRATEGY, WORD_LIST_STRATEGY)
def test_alignment_is_valid_and_leaves_no_matches_in_gaps(text, template):
    pairs = align(text, template)
    assert rises(pairs) and all(text[i] == template[j] for i, j in pairs)
    for (i, j), (m, n) in pairwise([(-1, -1), *pairs, (len(text), len(template))]):
        assert set(text[i + 1 : m]).isdisjoint(template[j + 1 : n])
    assert align(text, text) == [(i, i) for i in range(len(text))]


def test_alignment_anchors_on_unique_words():
    assert align("the x the cat sat the".split(), "the cat the".split()) == [
        (2, 0),
        (3, 1),
        (5, 2),
    ]


def test_detects_every_template_embedded_in_text(scan):
    results = scan(
        *(
            f"{generate_text(1)} the {template.text} {generate_text(2)}"
            for template in LICENSE_TEMPLATES
        )
    )
    assert [
        [(name, coverage) for name, _, coverage in notices] for notices in results
    ] == [[(template.license, 1.0)] for template in LICENSE_TEMPLATES]


def test_edits_reduce_coverage_but_comment_markers_do_not(scan):
    edited = MIT.replace("free of charge", "at no cost").replace(
        "merge,", "merge, tweak,"
    )
    commented = "\U0001f600 " + MIT.upper().replace("\n", "\n# ")
    reversed_text = " ".join(reversed(MIT.split()))
    [edited_notice], [commented_notice], truncated_notices, reversed_notices = scan(
        edited, commented, MIT[:330], reversed_text
    )
    assert edited_notice[:2] == ("MIT", edited[:-1]) and 0.9 < edited_notice[2] < 1
    assert commented_notice == ("MIT", commented[2:-1], 1.0)
    assert truncated_notices == reversed_notices == []


def test_detects_repeated_and_adjacent_notices(scan):
    repeated, mixed, unknown = scan(
        "Licensed under the MIT License. " * 500,
        "All rights reserved. Licensed under CC BY-NC 4.0. Released under the MIT License.",
        "Licensed under the GNU General Public License, version 9. All the "
        + generate_text(1)
        + " rights",
    )
    assert repeated == [("MIT", "Licensed under the MIT License", 1.0)] * 500
    assert [n[0] for n in mixed] == [
        "LicenseRef-All-Rights-Reserved",
        "CC-BY-NC-4.0",
        "MIT",
    ]
    assert unknown == []


def test_breaks_ties_by_template_order(scan):
    duplicate_templates = [
        LicenseTemplate(name, "Do as you like") for name in ("first", "second")
    ]
    assert scan("do as you like", templates=duplicate_templates) == [
        [("first", "do as you like", 1.0)]
    ]


def test_handles_edge_case_documents(docs):
    rows = find_licenses(
        docs([*EDGE_CASE_DOCUMENTS, (9, f"{LONG_TEXT} {MIT}")])
    ).collect()
    counts = [(doc_id, len(notices)) for doc_id, notices in rows]
    assert_same_rows(
        counts, [*[(doc_id, 0) for doc_id, _ in EDGE_CASE_DOCUMENTS], (9, 1)]
    )
    assert find_licenses(docs([])).collect() == []


def test_report_matches_license_name_search(spark, sample_dir, sample):
    license_phrases = {
        "Apache-2.0": "apache license version 2 0",
        "CC-BY-NC-4.0": "cc by nc 4 0",
        "GPL-3.0": "gnu general public license version 3",
        "LicenseRef-All-Rights-Reserved": "all rights reserved",
        "MIT": "the mit license",
    }
    expected = [
        (
            doc_id,
            ",".join(
                license_id
                for license_id, phrase in license_phrases.items()
                if phrase in normalized_text
            ),
        )
        for doc_id, text in sample("documents", "doc_id", "text")
        for normalized_text in [" ".join(tokenize_for_benchmark(text))]
    ]
    assert any(licenses for _, licenses in expected)
    report_df = license_report(spark, sample_dir)
    assert_same_rows(report_df.select("doc_id", "licenses"), expected)
    assert (
        "Exchange" not in get_executed_plan(report_df)
        and get_executed_plan(report_df).count("per_text(") == 1
    )
