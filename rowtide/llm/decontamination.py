"""Detect and remove benchmark contamination in training documents.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased. A
*window* is an n-gram of ``window_words`` words from a benchmark item, or the whole item if it is
shorter. Each word is hashed once, and window hashes are computed from the word hashes. The
benchmark's window index is broadcast and probed at every position of every document, and each hit
is verified word by word. Only hits and one row per document are shuffled.

The benchmark must have ``item_id`` and ``text`` columns. Null and empty texts have no words in
either input, and an empty benchmark matches nothing. Items with a null ID still match but are not
listed in ``item_ids``. Texts are never truncated, duplicate documents get the same result, and
empty input produces no rows.
"""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.llm import joins
from rowtide.llm.joins import BitmapFilter
from rowtide.llm.texts import (
    ascii_lower,
    wrap_rows,
    evaluate_once,
    hash128,
    null_to_empty,
)
from rowtide.plans.staging import stored

# Non-alphanumeric ASCII characters. They are listed individually because Java's regex engine then
# uses a lookup table, which is several times faster than testing ranges in sequence.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_CHUNK_WORDS = 256


def benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``spans`` and ``item_ids`` for each input row.

    A word is a hit if it is part of a match for a benchmark window. ``spans`` holds the ranges of
    consecutive hits as zero-based, end-exclusive word indices. Other columns are ignored.
    """
    hits = _scan_for_contamination(docs, benchmark, window_words)
    hits_per_row = hits.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    return hits_per_row.select("doc_id", "n_words", "n_hit", "spans", "item_ids")


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    remove: Literal["documents", "spans"] = "documents",
) -> DataFrame:
    """Drop contaminated ``documents``, or remove only the matching ``spans`` from their text.

    Words are removed along with their trailing separators. All other columns are preserved, and
    clean documents are not shuffled.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"cannot remove {remove!r}; choose 'documents' or 'spans'")
    hits = _scan_for_contamination(docs, benchmark, window_words).filter("n_hit > 0")
    doc_key = F.struct("doc_id", "text_hash").alias("document")
    hits = stored(
        hits.select(doc_key, "spans").dropDuplicates(["document"]), "benchmark_hits"
    )

    candidates, clean_docs = BitmapFilter(hits.select("document.doc_id")).split(
        wrap_rows(docs), "doc_id"
    )
    candidates = candidates.withColumn("text_hash", hash128(F.col("text")))
    candidates = candidates.select("row", doc_key).join(hits, "document", "left")
    if remove == "documents":
        decontaminated = candidates.filter("spans IS NULL")
    else:
        text, spans = F.col("row.text"), F.col("spans")
        clean_text = F.when(spans.isNull(), text).otherwise(_remove_spans(text, spans))
        decontaminated = candidates.withColumn(
            "row", F.col("row").withField("text", clean_text)
        )
    return clean_docs.select("row.*").union(decontaminated.select("row.*"))


def _scan_for_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int
) -> DataFrame:
    """Return hits per distinct document and input partition, with its row count in ``copies``."""
    index = _build_window_index(benchmark, window_words)
    lengths, index_bytes = index.select(
        F.array_distinct(
            F.flatten(F.collect_set(F.transform("entries.words", F.size)))
        ),
        F.zeroifnull(F.sum(3 * F.octet_length(F.to_json("entries")))),
    ).first()
    lengths = lengths or [window_words]

    text = null_to_empty("text")
    tokenized_docs = docs.select(
        "doc_id",
        hash128(text).alias("text_hash"),
        F.spark_partition_id().alias("task"),
        _words(text).alias("words"),
    )
    windows = (
        _explode_window_positions(tokenized_docs, window_words)
        .withColumn("length", F.explode(F.lit(lengths)))
        .withColumn("words", F.slice("chunk", F.col("offset") + 1, F.col("length")))
        .withColumn(
            "hash", F.xxhash64(F.slice("hashes", F.col("offset") + 1, F.col("length")))
        )
        # Let one window per document bypass every filter so clean documents are reported too.
        .withColumn("opening", (F.col("start") == 0) & (F.col("length") == lengths[0]))
        .drop("chunk", "hashes")
    )
    if index_bytes > joins.BROADCAST_BYTES:
        # The index is too large to broadcast: prefilter with a bitmap and verify after a shuffle.
        marked = BitmapFilter(index.select("hash")).mark(windows, "hash", "listed")
        windows = marked.filter("opening OR listed")

    matching_entry = F.get(
        F.filter("entries", lambda entry: entry["words"] == F.col("words")), 0
    )
    word_positions = F.sequence("start", F.col("start") + F.size("words") - 1)
    hits = (
        windows.join(joins.broadcast_if_small(index, index_bytes), "hash", "left")
        .filter("opening OR entries IS NOT NULL")
        .withColumn("items", matching_entry["item_ids"])
        .groupBy(
            "doc_id",
            "text_hash",
            "task",
            F.col("n_words").cast("long").alias("n_words"),
        )
        .agg(
            F.count_if("opening").alias("copies"),
            _sorted_union(F.when(F.col("items").isNotNull(), word_positions)).alias(
                "hit"
            ),
            _sorted_union(F.col("items")).alias("item_ids"),
        )
    )
    spans = evaluate_once(F.col("hit"), _consecutive_ranges)
    return hits.withColumns({"n_hit": F.size("hit").cast("long"), "spans": spans})


def _build_window_index(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Index benchmark windows by ``hash``, with their ``words`` and ``item_ids`` in ``entries``."""
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    items = benchmark.select("item_id", _words(null_to_empty("text")).alias("words"))
    windows = (
        _explode_window_positions(items, window_words)
        .filter(f"start + {window_words} <= n_words OR start = 0 AND n_words > 0")
        .groupBy(F.slice("chunk", F.col("offset") + 1, window_words).alias("words"))
        .agg(F.collect_set("item_id").alias("item_ids"))
        .groupBy(F.xxhash64(_hash_words("words")).alias("hash"))
        .agg(F.collect_list(F.struct("words", "item_ids")).alias("entries"))
    )
    return stored(windows, "benchmark_windows")


def _words(text: Column) -> Column:
    return F.regexp_extract_all(ascii_lower(text), F.lit(f"[^{_SEPARATORS}]+"), 0)


def _hash_words(words_col: str) -> Column:
    return F.transform(words_col, lambda word: F.xxhash64(word))


def _explode_window_positions(df: DataFrame, window_words: int) -> DataFrame:
    """Explode ``words`` into one row per ``start`` position, or a single row if it is empty.

    The window at ``start`` begins at ``offset`` in both ``chunk`` and ``hashes``. Each row carries
    only its own chunk, so the cost stays linear in text length even if Spark copies the rows.
    """
    n_words = F.size("words")
    chunks = F.transform(
        F.sequence(F.lit(0), F.greatest(n_words - 1, F.lit(0)), F.lit(_CHUNK_WORDS)),
        lambda chunk_start: F.struct(
            chunk_start.alias("first"),
            F.slice("words", chunk_start + 1, _CHUNK_WORDS + window_words - 1).alias(
                "chunk"
            ),
        ),
    )
    last_offset = F.greatest(
        F.least(F.size("chunk"), F.lit(_CHUNK_WORDS)) - 1, F.lit(0)
    )
    return (
        df.withColumn("n_words", n_words)
        .select("*", F.inline_outer(chunks))
        .drop("words")
        .withColumn("hashes", _hash_words("chunk"))
        .withColumn("offset", F.explode(F.sequence(F.lit(0), last_offset)))
        .withColumn("start", F.col("first") + F.col("offset"))
    )


def _sorted_union(arrays: Column) -> Column:
    return F.sort_array(F.array_distinct(F.flatten(F.collect_set(arrays))))


def _consecutive_ranges(numbers: Column) -> Column:
    """Collapse a sorted array into end-exclusive ranges of consecutive values."""
    starts = F.filter(numbers, lambda n, i: ~F.get(numbers, i - 1).eqNullSafe(n - 1))
    inclusive_ends = F.filter(
        numbers, lambda n, i: ~F.get(numbers, i + 1).eqNullSafe(n + 1)
    )
    return F.zip_with(
        starts,
        inclusive_ends,
        lambda a, b: F.struct(a.alias("start"), (b + 1).alias("end")),
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    def keep_outside_spans(tokens: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.size(tokens))
        return F.flatten(
            F.zip_with(starts, ends, lambda a, b: F.slice(tokens, a + 1, b - a))
        )

    tokens = F.regexp_extract_all(text, F.lit(f"[^{_SEPARATORS}]+[{_SEPARATORS}]*"), 0)
    prefix = F.regexp_extract(text, f"^[{_SEPARATORS}]*", 0)
    return F.concat(prefix, F.array_join(evaluate_once(tokens, keep_outside_spans), ""))
