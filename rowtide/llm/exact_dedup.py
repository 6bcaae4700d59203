"""Find and drop documents with byte-identical text.

Documents are first grouped by a 128-bit content hash, which avoids shuffling the text. Texts are
shuffled and compared only for duplicate hashes, so a hash collision cannot merge different texts.
Map-side aggregation means that even a very large group shuffles only one text per task.

Null text is treated as empty, and no other normalisation is applied. Texts are never truncated,
and empty input produces no rows. A null ``doc_id`` is kept only if its group has no non-null ID.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.llm.joins import BitmapFilter, skew_join_groups
from rowtide.llm.texts import Keep, wrap_rows, hash128, pick_row_by_doc_id, sha256
from rowtide.plans.staging import stored

type ContentHash = Callable[[Column], Column]

_DEDUP_KEY_COLS = ["hash", "text_sha256"]


def find_exact_duplicates(
    docs: DataFrame, keep: Keep = "smallest", content_hash: ContentHash = hash128
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    ``keep_id`` is the smallest or largest ID among documents with identical text. Duplicate rows
    each count towards ``group_size``, and ``kept`` is true for every row whose ``doc_id`` equals
    ``keep_id``. Other columns are ignored.
    """
    hashed_docs = wrap_rows(docs).withColumn("hash", content_hash(F.col("text")))
    digest = sha256(F.col("text")).alias("text_sha256")
    doc_hashes = stored(hashed_docs.select("doc_id", "hash", digest), "text_hashes")

    candidates, _ = _build_duplicate_hash_filter(doc_hashes).split(hashed_docs, "hash")
    keep_id = {"smallest": F.min, "largest": F.max}[keep]("doc_id")
    groups = candidates.groupBy("hash", "text").agg(
        digest, keep_id.alias("keep_id"), F.count("*").alias("group_size")
    )
    groups = stored(groups.drop("text"), "equal_texts")
    # Groups are built from the full text but joined on hashes, so check the join key is unique.
    if not groups.groupBy(_DEDUP_KEY_COLS).count().filter("count > 1").isEmpty():
        raise RuntimeError(
            "different texts share both their content hash and their SHA-256"
        )

    keep_id = F.coalesce("keep_id", "doc_id")
    return skew_join_groups(doc_hashes, groups, _DEDUP_KEY_COLS, "group_size").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, keep: Keep = "smallest", content_hash: ContentHash = hash128
) -> DataFrame:
    """Keep exactly one full row per distinct text, even if rows or IDs are duplicated."""
    hashed_docs = wrap_rows(docs).withColumn("hash", content_hash(F.col("text")))
    candidates, unique_docs = _build_duplicate_hash_filter(hashed_docs).split(
        hashed_docs, "hash"
    )
    row, row_text = F.col("row"), F.col("row.text")
    # The text is shuffled in the grouping key, so the struct only needs to record if it was null.
    deduplicated = (
        candidates.withColumn(
            "row", row.withField("text", F.when(row_text.isNotNull(), ""))
        )
        .groupBy("hash", "text")
        .agg(pick_row_by_doc_id(keep))
        .withColumn(
            "row", row.withField("text", F.when(row_text.isNotNull(), F.col("text")))
        )
    )
    return unique_docs.select("row.*").union(deduplicated.select("row.*"))


def _build_duplicate_hash_filter(hashed_docs: DataFrame) -> BitmapFilter:
    return BitmapFilter(
        hashed_docs.groupBy("hash").count().filter("count > 1").select("hash")
    )
