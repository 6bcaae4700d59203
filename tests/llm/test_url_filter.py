"""Test indexed URL rule matching against brute force. All URLs are synthetic."""

import itertools
import re

import pytest

from rowtide.llm import joins
from rowtide.llm.expected import URL_VERDICTS_SQL
from rowtide.llm.queries import url_verdicts
from rowtide.llm.url_filter import RULE_SCHEMA, apply_url_rules, build_rule_index
from tests.llm.corpus import ascii_lower, get_executed_plan, run_sql
from tests.support.compare import assert_same_rows

RULES = [
    ("org/", "allow", 0),
    ("Example.org/es/", "block", 0),
    ("example.org/en/1", "block", None),
    ("example.org/en/1", "allow", 0),
    ("shop.test", "block", 0),
    ("shop.test", "block", 0),
    ("test/Open", "allow", 5),
    ("*ads*", "block", 0),
    ("cdn-*.test/*/img/*.png", "block", 0),
    ("odd.test/a+b(c)[d]$\\", "block", 0),
    (None, "block", 9),
    ("net/", None, 9),
]
HOSTS = [
    "example.org",
    "WWW.Example.ORG",
    "notexample.org",
    "example.org.test",
    "org",
    "",
    "a.net",
]
HOSTS += [
    "shop.test",
    "shop.testing",
    "roads.test",
    "x.cdn-7.test",
    "odd.test",
    "example.org:80",
]
PATHS = [
    "",
    "/",
    "/es",
    "/es/x?y#z",
    "/ES/",
    "/en/12",
    "?/es/",
    "/Opening",
    "/a/b/img/c.png\n",
]
PATHS += ["/a+b(c)[d]$\\", "/example.org/es/", "/ads"]
URLS = [f"https://{host}{path}" for host, path in itertools.product(HOSTS, PATHS)]
URLS += [
    None,
    "",
    "example.org/es/",
    "x?u=a://É.org/://b",
    "http://cdn-1.test" + "/img" * 50_000,
]


def judged(url):
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host, matching_rules = ascii_lower(host), []
    for pattern, verdict, priority in RULES:
        if pattern is not None and verdict is not None:
            rule_host, slash, rule_path = pattern.partition("/")
            host_regex = ".*".join(map(re.escape, ascii_lower(rule_host).split("*")))
            prefix, *literals = (slash + rule_path).split("*")
            remainder = path[len(prefix) :] if path.startswith(prefix) else None
            for literal in literals:
                remainder = (
                    remainder.partition(literal)[2]
                    if remainder is not None and literal in remainder
                    else None
                )
            if remainder is not None and re.fullmatch(rf"(.*\.)?{host_regex}", host):
                matching_rules.append((priority or 0, len(pattern), verdict, pattern))
    priority, _, verdict, pattern = max(
        matching_rules, default=(None, 0, "unknown", None)
    )
    return host, path, pattern, verdict, priority


@pytest.fixture
def pages(docs):
    return lambda rows: docs(rows).withColumnsRenamed(
        {"doc_id": "page_id", "text": "url"}
    )


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_indexed_lookup_matches_brute_force(pages, frame, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    rows = [*enumerate(URLS), *[(None, None)] * 20, *[(3, URLS[3])] * 20]
    report_df = apply_url_rules(
        pages(rows), frame(RULES, RULE_SCHEMA), default="unknown"
    )
    assert_same_rows(report_df, [(page_id, *judged(url)) for page_id, url in rows])


def test_indexes_rule_by_rarest_complete_token(frame):
    url_tokens = ["org"] * 9 + ["example"] * 5 + ["es"] * 2 + ["en"] * 7
    expected_tokens = {
        "example.org/es/": "es",
        "example.org/en/1": "example",
        "*ads*": "",
        "org": "org",
    }
    rules_df = frame(
        [(pattern, "block", 0) for pattern in expected_tokens], RULE_SCHEMA
    )
    index_df = build_rule_index(
        rules_df, frame([(token,) for token in url_tokens], "token string")
    )
    assert_same_rows(
        index_df.dropna().select("pattern", "token"), expected_tokens.items()
    )


def test_handles_empty_pages_or_rules(pages, frame):
    assert apply_url_rules(pages([]), frame(RULES, RULE_SCHEMA)).collect() == []
    report_df = apply_url_rules(pages([(1, "a://b/c")]), frame([], RULE_SCHEMA))
    assert report_df.collect() == [(1, "b", "/c", None, "allow", None)]


def test_verdicts_match_sql_without_python_udfs(spark, sample_dir):
    report_df = url_verdicts(spark, sample_dir)
    assert_same_rows(report_df, run_sql(URL_VERDICTS_SQL, sample_dir))
    assert not re.search(
        "Python|NestedLoop|Cartesian|html", get_executed_plan(report_df)
    )
