"""Test exact deduplication against a pure-Python group-by on the text."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from rowtide.llm import exact_dedup
from rowtide.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from rowtide.llm.expected import EXACT_DUPLICATES_SQL
from rowtide.llm.queries import exact_duplicate_report
from rowtide.llm.texts import hash128
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    collect_ids_and_texts,
    get_executed_plan,
    run_sql,
    sha256,
)
from tests.support.compare import assert_same_rows

ROWS = [
    *EDGE_CASE_DOCUMENTS,
    *[(100 + i, "a hot group") for i in range(200)],
    (20, "A hot group"),
    (21, "a hot group "),
    (22, LONG_TEXT),
    (23, LONG_TEXT[:-1] + "!"),
    (24, "\u00e9"),
    (25, "e\u0301"),
]


def colliding(text):
    return F.length(text) % 2


def expected(keep):
    ids_by_text = defaultdict(list)
    for doc_id, text in ROWS:
        ids_by_text[text or ""].append(doc_id)
    select_id = {"smallest": min, "largest": max}[keep]
    return {
        text: (select_id(set(ids) - {None}, default=None), ids)
        for text, ids in ids_by_text.items()
    }


@pytest.mark.parametrize(
    "keep, content_hash", [("smallest", hash128), ("largest", colliding)]
)
def test_reports_duplicate_group_for_each_row(docs, keep, content_hash, as_if_large):
    expected_rows = [
        (doc_id, keep_id, len(ids), doc_id == keep_id, sha256(text))
        for text, (keep_id, ids) in expected(keep).items()
        for doc_id in ids
    ]
    assert_same_rows(
        find_exact_duplicates(docs(ROWS), keep, content_hash), expected_rows
    )


@pytest.mark.parametrize(
    "keep, content_hash", [("largest", hash128), ("smallest", colliding)]
)
def test_keeps_one_full_row_per_distinct_text(docs, keep, content_hash):
    deduped_rows = collect_ids_and_texts(
        drop_exact_duplicates(docs(ROWS), keep, content_hash), docs(ROWS)
    )
    expected_rows = [(keep_id, text) for text, (keep_id, _) in expected(keep).items()]
    assert_same_rows(
        [(doc_id, text or "") for doc_id, text in deduped_rows], expected_rows
    )


@pytest.mark.parametrize(
    "keep, survivor", [("smallest", (1, None)), ("largest", (2, ""))]
)
def test_preserves_null_or_empty_text_of_retained_row(docs, keep, survivor):
    input_df = docs([(1, None), (2, "")])
    assert collect_ids_and_texts(drop_exact_duplicates(input_df, keep), input_df) == [
        survivor
    ]


def test_raises_on_unresolvable_hash_collision(docs, monkeypatch):
    monkeypatch.setattr(exact_dedup, "sha256", colliding)
    with pytest.raises(RuntimeError, match="different texts"):
        find_exact_duplicates(docs([(1, "ab"), (2, "cd")]), content_hash=colliding)


def test_empty_input_returns_no_rows(docs):
    assert (
        find_exact_duplicates(docs([])).collect()
        == drop_exact_duplicates(docs([])).collect()
        == []
    )


def test_report_matches_sql_and_uses_no_python_udfs(spark, sample_dir):
    report_df = exact_duplicate_report(spark, sample_dir)
    assert_same_rows(report_df, run_sql(EXACT_DUPLICATES_SQL, sample_dir))
    assert "Python" not in get_executed_plan(report_df)
