"""Tests that larger inputs increase the number of tasks rather than the size of each task."""

import pyarrow.parquet as pq

from stagebook import session
from stagebook.plans.queries import load_database


def test_load_database_scales_join_partitions_with_table_size(
    spark, sample_dir, tmp_path, as_if_huge, monkeypatch
):
    monkeypatch.setattr(session, "TASK_ROWS", 2000)
    original_conf = spark.conf.getAll
    load_database(spark, sample_dir, target=str(tmp_path))
    assert (
        max(
            pq.read_metadata(file).num_rows
            for file in (tmp_path / "payment_date").rglob("*.parquet")
        )
        < 3000
    )
    assert spark.conf.getAll == original_conf
