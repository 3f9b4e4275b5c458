"""Pack small NumPy records into one binary row per batch and bucket for an efficient shuffle.

With one row per record, conversion, sorting and storage would cost more than computing the records.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagebook.llm.arrays import run_starts

PACKED_BUCKET_SCHEMA = "bucket bigint, records binary"

_BUCKETS_PER_CORE = 8


def bucket_count(df: DataFrame, size_col: Column, target_size: int) -> int:
    """Return a bucket count that keeps all cores busy, with a bucket per ``target_size`` of the summed ``size_col``."""
    total_size = df.agg(F.sum(size_col)).first()[0] or 0
    return max(
        total_size // target_size + 1,
        _BUCKETS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism,
    )


def pack_buckets(records: np.ndarray, bucket_ids: np.ndarray) -> pa.RecordBatch:
    """Serialize records into one row per bucket, transposing their bytes for better compression."""
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))), kind="stable"
    )
    bucket_starts = run_starts(bucket_ids[order])
    byte_matrix = records.take(order).view(np.uint8).reshape(-1, records.itemsize)
    payloads = [
        byte_matrix[start:end].T.tobytes()
        for start, end in pairwise([*bucket_starts.tolist(), len(order)])
    ]
    return pa.record_batch(
        {
            "bucket": pa.array(bucket_ids[order[bucket_starts]], pa.int64()),
            "records": pa.array(payloads, pa.binary()),
        }
    )


def unpack_buckets(packed: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Deserialize packed rows into a single array of records."""
    byte_matrices = (
        np.frombuffer(payload, np.uint8).reshape(dtype.itemsize, -1)
        for payload in packed["records"].to_pylist()
    )
    return np.frombuffer(
        b"".join(matrix.T.tobytes() for matrix in byte_matrices), dtype
    )


def pack_buckets_by_hash(
    records: np.ndarray, hash_field: str, num_buckets: int
) -> pa.RecordBatch:
    """Partition records by ``hash_field`` and pack them for ``find_duplicate_records``.

    The third and later records with the same hash are known duplicates. They are flagged as ``shared`` in place
    and spread across all buckets, so that a hot key doesn't cause skew.
    """
    hashes = records[hash_field].copy()
    order = np.argsort(hashes)
    sorted_hashes = hashes[order]
    bucket_ids = (hashes >> 1) % num_buckets
    duplicate_idx = order[2:][sorted_hashes[2:] == sorted_hashes[:-2]]
    records["shared"][duplicate_idx], bucket_ids[duplicate_idx] = (
        True,
        duplicate_idx % num_buckets,
    )
    return pack_buckets(records, bucket_ids)


def find_duplicate_records(
    packed: pa.Table, dtype: np.dtype, hash_field: str
) -> pa.Table:
    """Return the records with a duplicate hash in one ``pack_buckets_by_hash`` bucket, sorted by hash."""
    records = unpack_buckets(packed, dtype)
    order = np.argsort(records[hash_field])
    sorted_hashes = records[hash_field][order]
    equals_previous = np.pad(sorted_hashes[1:] == sorted_hashes[:-1], 1)
    duplicates = records.take(
        order[equals_previous[:-1] | equals_previous[1:] | records["shared"][order]]
    )
    return pa.table(
        {name: duplicates[name].copy() for name in dtype.names if name != "shared"}
    )
