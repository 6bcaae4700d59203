"""Score document quality from passages, using a model trained on document-level labels only.

Each text is split into equal passages of at most ``PASSAGE_BYTES``, and every passage is encoded.
Gated attention learns which passages matter, so a low-quality section can affect the score of a
long document. Features are computed on the executors from the text alone. Only the features of a
bounded sample are collected to fit the model, and scoring requires no shuffle.

A null or empty text is treated as one empty passage, and long texts are not truncated.
Duplicate rows get the same score, and empty input produces empty output.
"""

from __future__ import annotations

import math
import zlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.llm.attention import GatedAttentionModel, TrainingConfig
from rowtide.llm.batches import map_texts, lengths_to_offsets, to_utf8_list
from rowtide.llm.scratch import scratch_tables
from rowtide.llm.texts import hash128, null_to_empty

PASSAGE_BYTES = 1024

_WORD_LENGTH_BUCKETS = 16
_WORD_HASH_BUCKETS = 64
N_FEATURES = 256 + _WORD_LENGTH_BUCKETS + _WORD_HASH_BUCKETS + 3


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 10_000,
    max_passages: int = 60_000,
    config: TrainingConfig = TrainingConfig(),
) -> GatedAttentionModel:
    """Fit a model on the documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    Documents are sampled by a hash of their id, up to ``max_documents`` complete texts and
    ``max_passages`` passages in total. Null ids and labels are skipped, and conflicting labels are
    averaged. With no training examples, the model scores every document 0.5.
    """
    id_hash = F.xxhash64("doc_id")
    sample = (
        labels.dropna(subset=["doc_id", "quality"])
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.avg(F.col("quality").cast("double")).alias("label"))
        .orderBy(id_hash, "doc_id")
        .limit(max_documents)
    )
    examples = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    features = map_texts("text", _extract_serialized_features, "binary")
    sort_key = F.struct(
        id_hash, hash128(null_to_empty("text")), F.monotonically_increasing_id()
    )
    n_passages = F.length("bag") / (N_FEATURES * np.float16().itemsize)

    with scratch_tables(docs.sparkSession, "quality_sample") as materialize:
        examples = examples.select(
            sort_key.alias("order"), "label", features.alias("bag")
        )
        examples = materialize(examples.withColumn("passages", n_passages))
        selected = (
            examples.select("order", "passages")
            .filter(F.col("passages") <= max_passages)
            .orderBy("order")
            .limit(max_documents)
            .withColumn("so_far", F.sum("passages").over(Window.orderBy("order")))
            .filter(F.col("so_far") <= max_passages)
        )
        rows = sorted(
            examples.join(F.broadcast(selected), "order", "left_semi").collect()
        )
    bags = [np.frombuffer(row.bag, np.float16).reshape(-1, N_FEATURES) for row in rows]
    return GatedAttentionModel.fit(
        bags, np.array([row.label for row in rows]), N_FEATURES, config
    )


def score_quality(docs: DataFrame, model: GatedAttentionModel) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` from 0 to 1 and per-passage ``attention`` weights.

    Other columns are ignored.
    """
    return docs.select("doc_id", _judged(model).alias("judged")).select(
        "doc_id", "judged.*"
    )


def drop_low_quality(
    docs: DataFrame, model: GatedAttentionModel, threshold: float
) -> DataFrame:
    """Keep the rows that score at least ``threshold``, preserving all columns."""
    return docs.filter(_judged(model)["score"] >= threshold)


def extract_passage_features(text: bytes) -> np.ndarray:
    """Return a matrix with one row of ``N_FEATURES`` values per passage of ``text``."""
    n_passages = max(1, math.ceil(len(text) / PASSAGE_BYTES))
    offsets = (len(text) * index // n_passages for index in range(n_passages + 1))
    return np.array(
        [_extract_features(text[start:end]) for start, end in pairwise(offsets)],
        np.float16,
    )


def _extract_features(passage: bytes) -> np.ndarray:
    """Return square-rooted byte, word-length and word-hash frequencies, repetition rates and log length."""
    words = passage.split()
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    hashes = np.fromiter(map(zlib.crc32, words), np.int64, len(words))
    n_bytes = max(1, len(passage))
    n_words = max(1, len(words))
    histograms = [
        np.bincount(np.frombuffer(passage, np.uint8), minlength=256) / n_bytes,
        np.bincount(
            np.minimum(lengths, _WORD_LENGTH_BUCKETS) - 1,
            minlength=_WORD_LENGTH_BUCKETS,
        )
        / n_words,
        np.bincount(hashes % _WORD_HASH_BUCKETS, minlength=_WORD_HASH_BUCKETS)
        / n_words,
    ]
    summary_stats = [
        (len(words) - len(set(words))) / n_words,
        (n_words - 1 - len(set(pairwise(words)))) / n_words,
        math.log(n_bytes, PASSAGE_BYTES),
    ]
    return np.concatenate([np.sqrt(np.concatenate(histograms)), summary_stats])


def _extract_serialized_features(texts: pa.Array) -> pa.Array:
    return pa.array(
        [extract_passage_features(text).tobytes() for text in to_utf8_list(texts)],
        pa.binary(),
    )


def _judged(model: GatedAttentionModel) -> Column:
    def score_batch(texts: pa.Array) -> pa.Array:
        bags = [extract_passage_features(text) for text in to_utf8_list(texts)]
        bag_sizes = np.array([len(bag) for bag in bags])
        result = model.apply(np.concatenate(bags), bag_sizes)
        attention = pa.ListArray.from_arrays(
            lengths_to_offsets(bag_sizes), result.attention
        )
        return pa.StructArray.from_arrays(
            [result.scores, attention], ["score", "attention"]
        )

    return map_texts(
        "text", score_batch, "struct<score: double, attention: array<double>>"
    )
