"""Fixtures for the corpus operators. ``TOKENIZER_DIR`` must point to the tokenizer directory."""

import os

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from rowtide.llm import joins
from rowtide.llm.bpe import load_tokenizer
from rowtide.llm.queries import TOKENIZER_FILE
from rowtide.plans.staging import create_small_df
from tests.llm.corpus import CONFLICTING_COLUMNS


@pytest.fixture
def docs(spark):
    """Return a factory for ``(doc_id, text)`` DataFrames.

    Extra columns are added whose names collide with the operators' internal columns.
    """

    def create(rows):
        extra_columns = [f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS]
        return create_small_df(
            spark, list(rows), "doc_id long, text string"
        ).selectExpr("*", *extra_columns)

    return create


@pytest.fixture(scope="session")
def sample(sample_dir):
    """Return a function that reads the given columns of a sample table as tuples."""

    def read(table, *columns):
        rows = pq.read_table(
            f"{sample_dir}/{table}.parquet", columns=list(columns)
        ).to_pylist()
        return [tuple(row.values()) for row in rows]

    return read


@pytest.fixture(scope="session")
def tokenizer(spark):
    return load_tokenizer(spark, TOKENIZER_FILE)


@pytest.fixture(scope="session")
def library_tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so small shuffles span multiple tasks, as large ones do."""
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf_key, "false")
    yield
    spark.conf.unset(conf_key)


@pytest.fixture
def as_if_large(monkeypatch):
    """Simulate large input: too many groups to broadcast, and bitmap filter false positives."""
    for name, value in {
        "BROADCAST_GROUPS": 0,
        "HOT_GROUPS": 4,
        "SIEVE_BITS": 16,
    }.items():
        monkeypatch.setattr(joins, name, value)
