"""Test the quality model's gradients, attention weights and accuracy on held-out documents."""

import os
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from rowtide.llm import quality
from rowtide.llm.attention import (
    GatedAttentionModel,
    ForwardPass,
    TrainingConfig,
    init_weights,
)
from rowtide.llm.quality import drop_low_quality, fit_quality_model, score_quality
from rowtide.llm.queries import quality_scores
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    collect_ids_and_texts,
    generate_text,
)
from tests.support.compare import assert_same_rows

LABEL_SCHEMA = "doc_id long, quality int"


def generate_corrupted_text(seed):
    """Generate synthetic text whose last passage is deliberately corrupted."""
    return generate_text(seed, 600) + generate_text(seed + 1, 100).replace(" ", "$$$ ")


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = init_weights(
        5, TrainingConfig(encoding_size=4, attention_size=3), rng
    )
    weights = {
        name: rng.normal(size=value.shape) for name, value in initial_weights.items()
    }
    instances = rng.normal(size=(7, 5))
    bag_sizes = np.array([1, 4, 2])
    labels = np.array([1, 0, 1])

    def compute_loss(name, delta):
        scores = ForwardPass(
            weights | {name: weights[name] + delta}, instances, bag_sizes
        ).scores
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, gradient in (
        ForwardPass(weights, instances, bag_sizes).gradient(labels).items()
    ):
        delta = 1e-6 * rng.normal(size=gradient.shape)
        assert compute_loss(name, delta) - compute_loss(name, -delta) == pytest.approx(
            2 * (gradient * delta).sum(), 1e-4
        )


def test_attention_is_highest_on_corrupted_passage(docs, frame):
    rows = [
        (i, generate_corrupted_text(i) if i % 2 else generate_text(i, 750))
        for i in range(60)
    ]
    model = fit_quality_model(
        docs(rows), frame([(i, 1 - i % 2) for i in range(40)], LABEL_SCHEMA)
    )
    for doc_id, score, attention in score_quality(docs(rows[40:]), model).collect():
        assert sum(attention) == pytest.approx(1)
        assert (
            (score < 0.3 and max(attention) == attention[-1])
            if doc_id % 2
            else score > 0.7
        )
    filtered_rows = collect_ids_and_texts(
        drop_low_quality(docs(rows), model, 0.7), docs(rows)
    )
    assert_same_rows(filtered_rows, rows[::2])


def test_handles_edge_case_documents_and_labels(docs, frame):
    labels = [(1, 0), (2, 0), (4, 1), (4, 0), (5, 1), (5, 1), (-7, 1)]
    labels += [(6, None), (None, 1), (99, 0)]
    model = fit_quality_model(docs(EDGE_CASE_DOCUMENTS), frame(labels, LABEL_SCHEMA))
    rows = score_quality(docs(EDGE_CASE_DOCUMENTS), model).collect()
    assert [row.doc_id for row in rows] == [doc_id for doc_id, _ in EDGE_CASE_DOCUMENTS]
    assert all(0 <= row.score <= 1 for row in rows)
    assert rows[0].score == pytest.approx(rows[1].score)
    assert rows[5].score == pytest.approx(rows[6].score) == rows[7].score
    assert len(rows[-1].attention) == -(-len(LONG_TEXT) // quality.PASSAGE_BYTES)


def test_score_is_one_half_without_training_data(docs, frame):
    model = fit_quality_model(docs([]), frame([], LABEL_SCHEMA))
    assert score_quality(docs([]), model).collect() == []
    assert score_quality(docs([(1, "text")]), model).first().score == 0.5


def test_training_sample_respects_document_and_passage_limits(docs, frame, monkeypatch):
    monkeypatch.setattr(
        GatedAttentionModel, "fit", lambda bags, *_: list(map(len, bags))
    )
    docs_df = docs(
        [(-1, LONG_TEXT), *[(i, "x" * 2 * quality.PASSAGE_BYTES) for i in range(30)]]
    )
    labels_df = frame([(i, 1) for i in range(-1, 1000)], LABEL_SCHEMA)
    assert len(fit_quality_model(docs_df, labels_df, max_documents=5)) == 5
    assert fit_quality_model(docs_df, labels_df, max_passages=15) == [2] * 7


def test_held_out_recall_meets_threshold_for_each_class(spark, sample_dir):
    data_dir = os.path.join(os.path.dirname(sample_dir), "sf0.01")
    labels = pq.read_table(f"{data_dir}/labels.parquet").to_pydict()
    label_by_id = dict(zip(labels["doc_id"], labels["quality"]))
    rows = quality_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.7) for row in rows)
    for label in (0, 1):
        held_out_rows = [
            row for row in rows if row.held_out and label_by_id.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) >= 0.9
