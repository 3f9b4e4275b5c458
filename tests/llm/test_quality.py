"""Test the attention model's gradients, training on document-level labels, and held-out accuracy."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stagebook.llm import quality, queries
from stagebook.llm.attention import AttentionModel, fit, init_random_model
from stagebook.llm.corpus import is_held_out, train_quality_model
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from tests.support import bag

# Synthetic spam text.
SPAM = "BUY $$$ NOW!!! " * 30


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return train_quality_model(spark, sample_dir)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    sizes = np.array([3, 1, 4])
    labels = np.array([1.0, 0.0, 0.0])
    network = AttentionModel(
        *(values.astype(float) for values in init_random_model(5, rng))
    )
    features = rng.normal(size=(8, 5))

    def compute_loss(name, delta):
        scores, _ = network._replace(**{name: getattr(network, name) + delta}).predict(
            features, sizes
        )
        return -np.log(np.where(labels == 1, scores, 1 - scores)).mean()

    for name, gradient in network.gradients(features, sizes, labels)._asdict().items():
        step = 1e-6 * rng.normal(size=gradient.shape)
        assert compute_loss(name, step) - compute_loss(name, -step) == pytest.approx(
            2 * (gradient * step).sum(), rel=1e-4
        )


def test_attention_identifies_single_spam_passage_in_long_text():
    rng, labels = Random(1), np.arange(200) % 2
    insertions = ["" if label else SPAM for label in labels]
    texts = [
        f"{generate_text(n, rng.randrange(600))} {insertion}{generate_text(n + 999, 99)}"
        for n, insertion in enumerate(insertions)
    ]
    network = fit(*quality.passage_features(pa.array(texts))[:2], labels)
    features, sizes, _ = quality.passage_features(
        pa.array([generate_text(-5000, 3000), f"{generate_text(-5000, 3000)} {SPAM}"])
    )
    scores, weights = network.predict(features, sizes)
    assert scores[0] > 0.9 and scores[1] < 0.1
    assert weights[-1] > 0.5 and sizes[1] > 40


def test_held_out_recall_is_high_for_each_class(spark, sample_dir):
    labels = dict(read_rows(sample_dir, "labels", "doc_id", "quality"))
    rows = queries.quality_scores(spark, sample_dir).collect()
    assert len(rows) == len(read_rows(sample_dir, "documents", "doc_id"))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    for label in (0, 1):
        label_matches = [
            row.predicted == label
            for row in rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert sum(label_matches) >= 0.9 * len(label_matches) > 0


def test_training_is_independent_of_held_out_labels_and_partitioning(
    spark, sample_dir, tmp_path, model
):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    flipped_label = F.when(
        is_held_out(F.col("doc_id")), 1 - F.col("quality")
    ).otherwise(F.col("quality"))
    labels_df.withColumn("quality", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    docs_df.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    assert all(
        map(
            np.array_equal,
            train_quality_model(spark, str(tmp_path)).network,
            model.network,
        )
    )


def test_reloaded_model_scores_edge_case_rows(spark, tmp_path, model):
    model.save(spark, str(tmp_path / "model.json"))
    loaded_model = quality.QualityModel.load(spark, str(tmp_path / "model.json"))
    assert all(map(np.array_equal, loaded_model.network, model.network))
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [*EDGE_CASE_DOCUMENTS, (9, SPAM)])
    )
    rows = quality.score(docs_df, loaded_model).collect()
    assert bag(row[:2] for row in rows) == bag([*EDGE_CASE_DOCUMENTS, (9, SPAM)])
    assert all(
        0 <= row.score <= 1 and sum(row.attention) == pytest.approx(1, abs=1e-3)
        for row in rows
    )
    assert {row.score for row in rows if row.doc_id in (1, 2, 3)} == {model.prior}
    assert_conflicting_columns_preserved(rows)
    filtered_rows = bag(
        quality.filter_by_quality(docs_df, loaded_model).select("doc_id", "text")
    )
    assert (
        filtered_rows == bag(row[:2] for row in rows if row.score >= 0.7)
        and (9, SPAM) not in filtered_rows
    )


def test_training_sample_is_bounded_and_skips_unusable_labels(spark):
    docs_df = create_documents_df(
        spark,
        [
            *EDGE_CASE_DOCUMENTS,
            *((doc_id, generate_text(doc_id, 100)) for doc_id in range(100, 150)),
        ],
    )

    def fit_prior(labels, **limits):
        return quality.train(
            docs_df,
            spark.createDataFrame(labels, "doc_id bigint, quality int"),
            **limits,
        ).prior

    assert fit_prior([]) == 1
    assert (
        fit_prior(
            [
                (1, 0),
                (3, 0),
                (4, None),
                (5, 0),
                (5, 0),
                (6, 0),
                (6, 1),
                (None, 0),
                (77, 0),
                (100, 2),
            ]
        )
        == 1 / 2
    )
    negative_labels = [(doc_id, 0) for doc_id in range(100, 150)]
    assert fit_prior(negative_labels, max_documents=9) == 1 / 10
    assert fit_prior(negative_labels, max_passages=9) == 1 / 5
