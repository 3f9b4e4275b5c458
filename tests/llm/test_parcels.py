"""Test packing records into buckets and unpacking them."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stagebook.llm.parcels import (
    bucket_count,
    unpack_buckets,
    pack_buckets_by_hash,
    find_duplicate_records,
    pack_buckets,
)

RECORD_DTYPE = np.dtype([("value", "i8"), ("shared", "?")])


@pytest.mark.parametrize("count", [0, 1, 500])
def test_records_round_trip_with_one_packed_row_per_bucket(count):
    records = np.array(
        [(n * 2**55 - 2**63, n % 3 == 0) for n in range(count)], RECORD_DTYPE
    )
    buckets = np.arange(count) % 7 * 2**16
    packed = pa.table(pack_buckets(records, buckets))
    assert packed["bucket"].to_pylist() == sorted(set(buckets))
    assert len(unpack_buckets(packed, RECORD_DTYPE)) == count
    for i, bucket in enumerate(packed["bucket"].to_pylist()):
        assert (
            unpack_buckets(packed[i : i + 1], RECORD_DTYPE).tolist()
            == records[buckets == bucket].tolist()
        )


def test_finds_all_duplicate_hashes_and_spreads_hot_key_across_buckets():
    batches = [[5] * 1000 + [-8, 9, 9, 20], [5, -8, 21]]
    packed_batches = [
        pack_buckets_by_hash(
            np.array([(value, False) for value in batch], RECORD_DTYPE), "value", 10
        )
        for batch in batches
    ]
    packed = pa.Table.from_batches(packed_batches)
    duplicates = [
        find_duplicate_records(
            packed.filter(packed["bucket"].to_numpy() == bucket), RECORD_DTYPE, "value"
        )
        for bucket in range(10)
    ]
    assert sorted(pa.concat_tables(duplicates)["value"].to_pylist()) == [-8, -8] + [
        5
    ] * 1001 + [9, 9]
    assert max(map(len, duplicates)) < 110


def test_bucket_count_scales_with_text_size(spark):
    texts_df = spark.range(10_000).selectExpr("repeat('x', 100) AS text")
    assert bucket_count(texts_df, F.octet_length("text"), 10) == 100_001
    assert bucket_count(texts_df.limit(0), F.octet_length("text"), 10) > 0
