"""Text and document expressions shared by several operators."""

from __future__ import annotations

import string
from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

type Keep = Literal["smallest", "largest"]


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase only A to Z, so that results do not depend on the Unicode version."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def hash128(text: Column) -> Column:
    return F.unhex(F.md5(text))


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, letting ``func`` use the value in a lambda without recomputing it."""
    return F.transform(F.array(value), func)[0]


def wrap_rows(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text`` (empty if null) and the full ``row``, nested to avoid name collisions."""
    return docs.select(
        "doc_id", null_to_empty("text").alias("text"), F.struct("*").alias("row")
    )


def pick_row_by_doc_id(keep: Keep) -> Column:
    """Aggregate :func:`wrap_rows` output to the row with the smallest or largest ``doc_id``.

    Non-null ids are preferred over null ids. Ties are broken by a hash of the row's content.
    """
    doc_id = F.col("doc_id")
    content_hash = F.xxhash64(F.to_json("row"))
    return {
        "smallest": F.min_by("row", F.struct(doc_id.isNull(), doc_id, content_hash)),
        "largest": F.max_by("row", F.struct(doc_id.isNotNull(), doc_id, content_hash)),
    }[keep].alias("row")
