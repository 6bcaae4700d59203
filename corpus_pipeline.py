"""Training corpus pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage takes a session, the output of the previous stage, and the corpus directory, which holds
the labels and the benchmark. Every stage but the last returns a subset of its input rows with all
columns intact, regardless of column names. Null text is treated as empty, long texts are not
truncated, duplicate rows are removed by the second stage, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowtide.llm import queries
from rowtide.llm.decontamination import decontaminate
from rowtide.llm.exact_dedup import drop_exact_duplicates
from rowtide.llm.quality import drop_low_quality
from rowtide.llm.scratch import scratch_tables
from rowtide.llm.simhash import drop_near_duplicates
from rowtide.plans.staging import stored


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled data in ``sf_dir``."""
    return drop_low_quality(
        docs, queries.train_quality_model(spark, sf_dir), queries.QUALITY_THRESHOLD
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest id."""
    return drop_exact_duplicates(docs, queries.DEDUP_KEEP_POLICY)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each connected component of SimHash near-duplicates."""
    return drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_HAMMING_DISTANCE
    )


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word n-gram with the benchmark in ``sf_dir``."""
    return decontaminate(
        docs, queries.read_table(spark, sf_dir, "benchmark"), queries.WINDOW_WORDS
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, with digests of the ids and of the decoded text."""
    return queries.tokenize_documents(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", remove_contaminated),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing the output of each.

    The final output is kept under ``spark.checkpoint.dir``; intermediates are deleted at the end.
    """
    docs = queries.read_repartitioned_documents(spark, sf_dir)
    *filter_stages, (final_name, final_stage) = STAGES
    with scratch_tables(spark, "corpus") as materialize:
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return stored(final_stage(spark, docs, sf_dir), final_name)
