"""Test joining findings back to their source rows."""

import pytest
from pyspark.sql import functions as F

from stagebook.llm import rows
from tests.support import bag


@pytest.mark.parametrize(
    "max_bits", [1 << 28, 3000, 8], ids=["sparse bitmap", "crowded bitmap", "no bitmap"]
)
def test_joins_all_findings_regardless_of_bitmap_size(spark, monkeypatch, max_bits):
    monkeypatch.setattr(rows, "_MAX_BITMAP_BITS", max_bits)
    docs_df = spark.range(10_000).selectExpr(
        "nullif(id, 0) AS doc_id", "string(id) AS text"
    )
    findings_df = docs_df.where("int(text) % 7 = 0").select(
        rows.row_key().alias("key"), F.lit(True).alias("found")
    )
    joined_df = rows.join_findings(docs_df, findings_df).select("row.doc_id", "found")
    assert bag(joined_df) == bag((n or None, n % 7 == 0 or None) for n in range(10_000))


def test_sparse_bitmap_has_few_false_positives(spark):
    might_contain = rows._bitmap_contains(spark.range(1000), F.xxhash64("id"), 64_000)
    assert spark.range(1000, 11_000).where(might_contain).count() < 250


def test_unpack_row_overwrites_same_name_columns_in_place(spark):
    packed_df = spark.sql("SELECT struct(1 AS Score, 2 AS `a.b`) AS row")
    assert rows.unpack_row(
        packed_df, score=F.lit(3), added=F.lit(4)
    ).first().asDict() == {"Score": 3, "a.b": 2, "added": 4}
