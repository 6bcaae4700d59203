"""Allow or block URLs by pattern rules, without evaluating every rule against every URL.

A pattern is a host and a path, such as ``example.org/en/``. It matches that host and its subdomains
if its path is a prefix of the URL's path; without a path it matches every path. ``*`` matches any
characters, and all other characters are literal. Only hosts are compared case-insensitively.

A *token* is a run of ASCII letters and digits. Each rule is indexed by its whole token that is
least frequent among the URLs. URLs are joined to rules on token, and only the joined rules' regular
expressions are evaluated. A rule without a whole token, such as ``*ads*``, runs on every URL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.llm.joins import broadcast_if_small
from rowtide.llm.texts import ascii_lower, null_to_empty
from rowtide.plans.staging import stored

RULE_SCHEMA = "pattern string, verdict string, priority int"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_TOKEN_PATTERN = "[A-Za-z0-9]+"
# Exclude tokens next to a wildcard or at the end of a path prefix, because they may be partial.
_WHOLE_TOKEN_PATTERN = "(?<![A-Za-z0-9*])[A-Za-z0-9]++(?=[^*])"
# Sentinel token that every URL has exactly once.
_MATCH_ALL_TOKEN = ""


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path`` and the top-ranked matching rule for each row's ``url``.

    ``rules`` and the result both have the ``RULE_SCHEMA`` columns. Rules rank by highest priority,
    then longest pattern, then ``block`` over ``allow``. If no rule matches, ``verdict`` is
    ``default`` and ``pattern`` and ``priority`` are null. Rules with a null pattern or verdict are
    skipped, and a null priority is treated as 0.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, and the path from there to ``?``
    or ``#``. Both are empty for a null URL or one without ``://``. URLs are not truncated, duplicate
    rows are preserved, other columns are ignored, and empty input produces empty output.
    """
    url = null_to_empty("url")
    urls = pages.select(
        "page_id",
        ascii_lower(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
        F.spark_partition_id().alias("task"),
    )
    host_and_path = F.concat("host", "path")
    tokens = F.array_distinct(
        F.regexp_extract_all(host_and_path, F.lit(_TOKEN_PATTERN), 0)
    )
    url_tokens = urls.withColumn(
        "token", F.explode(F.array_append(tokens, _MATCH_ALL_TOKEN))
    )

    precedence = F.struct("priority", F.length("pattern"), "verdict", "pattern")
    return (
        url_tokens.join(build_rule_index(rules, url_tokens), "token", "left")
        .filter((F.col("token") == _MATCH_ALL_TOKEN) | F.col("regex").isNotNull())
        .groupBy(*urls.columns)
        .agg(
            F.max(
                F.when(F.regexp_like(host_and_path, F.col("regex")), precedence)
            ).alias("rule"),
            F.count_if(
                (F.col("token") == _MATCH_ALL_TOKEN) & F.col("pattern").isNull()
            ).alias("copies"),
        )
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
        .select(
            "page_id",
            "host",
            "path",
            "rule.pattern",
            F.coalesce("rule.verdict", F.lit(default)).alias("verdict"),
            "rule.priority",
        )
    )


def build_rule_index(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return each rule with its ``regex`` and the ``token`` that is least frequent in ``url_tokens``.

    An extra sentinel row with no rule joins to every URL and is used to count duplicate rows.
    """
    host = ascii_lower(F.substring_index("pattern", "/", 1))
    path = F.regexp_extract("pattern", "(?s)/.*", 0)
    normalized = F.concat(host, F.when(path == "", "/").otherwise(path))
    rules = rules.dropna(subset=["pattern", "verdict"]).select(
        "pattern",
        "verdict",
        F.zeroifnull("priority").alias("priority"),
        _pattern_to_regex(host, path).alias("regex"),
        F.explode_outer(
            F.regexp_extract_all(normalized, F.lit(_WHOLE_TOKEN_PATTERN), 0)
        ).alias("token"),
    )
    rule_bytes = rules.select(
        F.zeroifnull(F.sum(3 * F.octet_length("regex") + 64))
    ).first()[0]

    rule_tokens = broadcast_if_small(rules.select("token"), rule_bytes)
    frequencies = (
        url_tokens.join(rule_tokens, "token", "left_semi").groupBy("token").count()
    )
    sort_key = F.struct(F.zeroifnull("count"), -F.length("token"), "token")
    index = (
        rules.join(frequencies, "token", "left")
        .groupBy("pattern", "verdict", "priority", "regex")
        .agg(
            F.coalesce(F.min_by("token", sort_key), F.lit(_MATCH_ALL_TOKEN)).alias(
                "token"
            )
        )
    )
    sentinel = rules.sparkSession.range(1).select(
        F.lit(_MATCH_ALL_TOKEN).alias("token")
    )
    index = index.unionByName(sentinel, allowMissingColumns=True)
    return broadcast_if_small(stored(index, "url_rules"), rule_bytes)


def _pattern_to_regex(host: Column, path: Column) -> Column:
    """Convert a pattern to a regular expression over host and path. Path wildcards never backtrack."""

    def glob_to_regex(glob: Column, wildcard_regex: str) -> Column:
        escaped = F.regexp_replace(glob, r"[\\^$.|?+()\[\]{}]", r"\\$0")
        return F.replace(escaped, F.lit("*"), F.lit(wildcard_regex))

    template = r"(?s)\A(?:[^/]*\.)?%s(?=/|\z)(?>%s)"
    return F.format_string(
        template, glob_to_regex(host, "[^/]*"), glob_to_regex(path, ")(?>.*?")
    )
