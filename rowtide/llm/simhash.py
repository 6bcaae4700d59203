"""Find and drop near-duplicates by the Hamming distance between their SimHash fingerprints.

Documents with identical fingerprints are grouped first, so a group of duplicates is a single graph
node regardless of its size. Fingerprints within the distance threshold are joined by an edge, and
each connected *component* is a cluster of near-duplicates.

Null, empty and blank texts have fingerprint zero and are linked like any other text. Texts are not
truncated, and empty input produces empty output. A null ``doc_id`` represents a component only if
the component has no non-null id.
"""

from __future__ import annotations

from itertools import batched, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.llm.batches import map_texts, to_utf8_list
from rowtide.llm.components import connected_components
from rowtide.llm.hamming import find_near_pairs
from rowtide.llm.joins import BitmapFilter, skew_join_groups
from rowtide.llm.scratch import scratch_tables
from rowtide.llm.texts import wrap_rows, pick_row_by_doc_id
from rowtide.plans.staging import stored

_SEED = 42
_SHINGLE_BATCH_SIZE = 50_000


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash of ``text``: the bitwise majority of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A to Z lowercased. A shingle is ``shingle_words``
    words joined by spaces, or all words if there are fewer. Repeated shingles count each time, and
    a tied bit is 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text, shingle_words) for text in to_utf8_list(texts)], pa.int64()
        )

    return map_texts(text, hash_batch, "long")


def near_copies(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size`` for each row.

    ``component_id`` is the smallest id in the component. Duplicate rows are each returned and
    counted. Other columns are ignored.
    """
    fingerprints, components = _find_duplicate_components(
        docs, shingle_words, max_distance
    )
    return skew_join_groups(
        fingerprints, components, ["fingerprint"], "documents"
    ).select(
        "doc_id",
        "fingerprint",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("component_size", F.lit(1)).alias("component_size"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the smallest id in each component, preserving all columns.

    One row is kept even if rows or ids are duplicated; tied ids go to the smallest fingerprint.
    Only texts that are candidates for removal are shuffled, and only once.
    """
    fingerprints, components = _find_duplicate_components(
        docs, shingle_words, max_distance
    )
    is_non_leader = F.col("fingerprint") != F.col("leader")
    joined = skew_join_groups(fingerprints, components, ["fingerprint"], "documents")
    duplicates = joined.filter(is_non_leader | (F.col("documents") > 1))
    candidates, passthrough = BitmapFilter(duplicates.select("doc_id")).split(
        wrap_rows(docs), "doc_id"
    )
    deduplicated = (
        candidates.withColumn("fingerprint", fingerprint("text", shingle_words))
        .groupBy("fingerprint")
        .agg(pick_row_by_doc_id("smallest"))
        .join(
            components.filter(is_non_leader).select("fingerprint"),
            "fingerprint",
            "left_anti",
        )
    )
    return passthrough.select("row.*").union(deduplicated.select("row.*"))


def _find_duplicate_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each document's fingerprint, and the fingerprints in multi-document components.

    A component's ``leader`` is the fingerprint of the document whose id is the ``component_id``.
    """
    fingerprints = docs.select(
        "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
    )
    fingerprints = stored(fingerprints, "fingerprints")
    with scratch_tables(docs.sparkSession, "near_copies") as materialize:
        nodes = materialize(
            fingerprints.groupBy("fingerprint").agg(
                F.min("doc_id").alias("first_id"), F.count("*").alias("documents")
            )
        )
        roots = connected_components(
            find_near_pairs(nodes, max_distance, materialize), materialize
        )
        members = materialize(
            nodes.join(roots.toDF("fingerprint", "root"), "fingerprint", "left")
            .filter("documents > 1 OR root IS NOT NULL")
            .withColumn("root", F.coalesce("root", "fingerprint"))
        )
        sort_key = F.struct(F.isnull("first_id"), "first_id", "fingerprint")
        component_stats = members.groupBy("root").agg(
            F.min_by("fingerprint", sort_key).alias("leader"),
            F.min("first_id").alias("component_id"),
            F.sum("documents").alias("component_size"),
            F.count("*").alias("fingerprints"),
        )
        components = skew_join_groups(
            members, materialize(component_stats), ["root"], "fingerprints"
        )
        return fingerprints, stored(
            components.drop("root", "first_id", "fingerprints"), "components"
        )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(_SEED)
    )
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for batch in batched(hashes, _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(np.array(batch, np.uint64).view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        n_shingles += len(batch)
    return int(np.packbits(2 * bit_counts > n_shingles).view(np.int64)[0])
