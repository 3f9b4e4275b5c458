"""Test the five-stage corpus pipeline end to end."""

import shutil

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    generate_text,
    read_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import bag


def read_stage_tables(spark, output_dir):
    return [
        spark.read.parquet(str(path)) for path in sorted(output_dir.glob("[1-9]_*"))
    ]


def test_every_stage_takes_effect_and_interrupted_run_resumes(
    spark, sample_dir, tmp_path, monkeypatch
):
    def fail_stage(*args):
        raise RuntimeError("stopped for the test")

    # A lowercased copy is not an exact duplicate, but has the same SimHash fingerprint.
    source_df, data_dir = spark.read.parquet(f"{sample_dir}/documents.parquet"), str(
        tmp_path / "data"
    )
    source_df = source_df.union(
        source_df.where("doc_id = 1").withColumns(
            {"doc_id": F.lit(10**6), "text": F.lower("text")}
        )
    )
    source_df.write.parquet(f"{data_dir}/documents.parquet")
    for table in ("labels", "benchmark"):
        shutil.copy(f"{sample_dir}/{table}.parquet", data_dir)

    stages = corpus_pipeline.STAGES
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [*stages[:2], *((name, fail_stage) for name, _ in stages[2:])],
    )
    with pytest.raises(RuntimeError, match="stopped"):
        corpus_pipeline.run(spark, data_dir, target=str(tmp_path))
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [*((name, fail_stage) for name, _ in stages[:2]), *stages[2:]],
    )
    tokens_df = corpus_pipeline.run(spark, data_dir, target=str(tmp_path))

    stage_rows = [
        bag(table) for table in (source_df, *read_stage_tables(spark, tmp_path)[:-1])
    ]
    assert len(stage_rows) == 5 and all(
        later < earlier for earlier, later in zip(stage_rows, stage_rows[1:])
    )
    assert bag(tokens_df.select("doc_id")) == bag(row[:1] for row in stage_rows[-1])
    passed_ids = {row[0] for row in stage_rows[1]}
    label_matches = [
        (doc_id in passed_ids) == label
        for doc_id, label in read_rows(sample_dir, "labels", "doc_id", "quality")
    ]
    assert sum(label_matches) >= 0.97 * len(label_matches)


def test_all_stages_handle_edge_case_rows(spark, tmp_path):
    data_dir = write_corpus(tmp_path, [], [(1, generate_text(3, 12)), (2, None)])
    docs_df = with_conflicting_columns(
        create_documents_df(
            spark, [*EDGE_CASE_DOCUMENTS, (40, f"{LONG_TEXT} and more")]
        )
    )
    for name, stage in corpus_pipeline.STAGES:
        assert_conflicting_columns_preserved(docs_df.collect())
        stage(spark, docs_df, data_dir).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
    assert bag((row.doc_id, row.n_tokens > 0) for row in docs_df.collect()) == bag(
        [(1, False), *((doc_id, True) for doc_id in (-(2**63), 4, 5, 6, 2**63 - 1))]
    )


def test_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).isEmpty()
