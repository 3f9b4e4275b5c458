"""Exact deduplication, using cuckoo filters to find candidates and text comparison to confirm them.

Two texts are equal if they match after collapsing each run of ASCII whitespace to one space; null is treated
as empty. Their SHA-256 digests are hash-partitioned into shards, each with one cuckoo filter. A filter miss
guarantees that a digest is new, so texts are compared only for filter hits, grouped by digest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, PandasCogroupedOps, SparkSession
from pyspark.sql import functions as F

from stagebook.llm.cuckoo import CuckooFilter
from stagebook.llm.rows import (
    join_findings,
    deduplicate_by_group,
    row_key,
    store,
    sanitize_text,
)
from stagebook.llm.words import WHITE_SPACE
from stagebook.operators.joins import anti_join, keep_found, join_aggregate

DIGESTS_PER_SHARD = 500_000

_CONTENT_SCHEMA = "doc_id bigint, digest binary, text string"
_FILTER_SCHEMA = "shard int, slots binary"


def normalize_whitespace(text: Column | str = "text") -> Column:
    # The pattern skips single spaces, which avoids most replacements.
    return F.regexp_replace(
        sanitize_text(text), f"[{WHITE_SPACE}](?:[{WHITE_SPACE}]++|(?<! ))", " "
    )


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and ``digest``, with its group's lowest id (``keep_id``) and ``group_size``.

    Rows are grouped by equal text; null and empty texts form one group. Duplicate rows are all returned and
    counted. ``keep_id`` is null only if every id in the group is null. Empty input returns no rows.
    """
    digests, candidates = _find_duplicate_candidates(docs)
    texts = join_findings(docs.select("doc_id", "text"), candidates).where(
        F.isnotnull("digest")
    )
    texts = store(
        texts.select(
            F.col("key.id").alias("doc_id"),
            "digest",
            normalize_whitespace("row.text").alias("text"),
        )
    )
    groups = texts.groupBy("digest", "text").agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    confirmed = join_aggregate(texts, groups, ["text", "digest"]).select(
        "doc_id", "digest", "keep_id", "group_size"
    )
    unique = digests.join(candidates, "key", "left_anti")
    return confirmed.union(unique.select("key.id", "digest", "key.id", F.lit(1)))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate documents, keeping one full row with the lowest id from each of the ``duplicate_groups``."""
    _, candidates = _find_duplicate_candidates(docs)
    return deduplicate_by_group(
        join_findings(docs, candidates),
        F.when(F.isnotnull("digest"), normalize_whitespace("row.text")),
    )


@dataclass(frozen=True)
class DigestIndex:
    """Index of a corpus's current documents for incremental deduplication, with support for inserts and deletes.

    ``content`` holds each indexed document's id, digest and normalized text. ``filters`` holds one cuckoo filter
    per shard with a fingerprint of each indexed digest, using two to five bytes per digest. Choose ``shards`` so
    that each holds about ``DIGESTS_PER_SHARD`` digests. The index is immutable; updates return a new one.
    """

    shards: int
    content: DataFrame
    filters: DataFrame

    @classmethod
    def empty(cls, spark: SparkSession, shards: int) -> DigestIndex:
        return cls(
            shards,
            spark.createDataFrame([], _CONTENT_SCHEMA),
            spark.createDataFrame([], _FILTER_SCHEMA),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> DigestIndex:
        return cls(
            spark.read.json(f"{folder}/layout").first()["shards"],
            spark.read.schema(_CONTENT_SCHEMA).parquet(f"{folder}/content"),
            spark.read.schema(_FILTER_SCHEMA).parquet(f"{folder}/filters"),
        )

    def save(self, folder: str) -> None:
        """Write the index to a new directory, with the content range-partitioned by digest."""
        self.content.repartitionByRange("digest", "doc_id").sortWithinPartitions(
            "digest"
        ).write.parquet(f"{folder}/content")
        self.filters.write.parquet(f"{folder}/filters")
        self.content.sparkSession.range(1).select(
            F.lit(self.shards).alias("shards")
        ).write.json(f"{folder}/layout")

    def matches(self, docs: DataFrame) -> DataFrame:
        """Return the ``doc_id`` of each row whose text is indexed, with the lowest matching indexed id as ``keep_id``."""
        batch = store(_build_content_table(docs))
        hits = store(
            self._by_shard(batch.select("digest").distinct()).applyInArrow(
                _probe_filter, "digest binary"
            )
        )
        candidates = keep_found(self.content, hits, ["digest"])
        keep_ids = candidates.groupBy("digest", "text").agg(
            F.min("doc_id").alias("keep_id")
        )
        return join_aggregate(
            keep_found(batch, hits, ["digest"]), keep_ids, ["text", "digest"]
        ).select("doc_id", "keep_id")

    def insert(self, docs: DataFrame) -> DigestIndex:
        """Insert documents into the index. Documents with the same digest share one fingerprint."""
        batch = store(_build_content_table(docs))
        digests = batch.select("digest").distinct()
        hits = store(
            self._by_shard(digests).applyInArrow(_probe_filter, "digest binary")
        )
        new_digests = anti_join(
            digests,
            keep_found(self.content.select("digest"), hits, ["digest"]),
            ["digest"],
        )
        return self._updated(
            self.content.unionByName(batch),
            self._by_shard(new_digests).applyInArrow(_add_to_filter, _FILTER_SCHEMA),
        )

    def delete(self, docs: DataFrame) -> DigestIndex:
        """Delete documents by ``doc_id``, ignoring unknown ids. A digest is removed once no document references it."""
        ids = store(docs.select("doc_id").distinct())
        remaining = anti_join(self.content, ids, ["doc_id"])
        affected_digests = store(
            keep_found(self.content, ids, ["doc_id"]).select("digest").distinct()
        )
        orphaned_digests = anti_join(
            affected_digests,
            keep_found(remaining.select("digest"), affected_digests, ["digest"]),
            ["digest"],
        )
        return self._updated(
            remaining,
            self._by_shard(orphaned_digests).applyInArrow(
                _remove_from_filter, _FILTER_SCHEMA
            ),
        )

    def _by_shard(self, digests: DataFrame) -> PandasCogroupedOps:
        """Cogroup the digests and filters by shard."""
        sharded = digests.select(_shard_id(self.shards), "digest")
        return sharded.groupBy("shard").cogroup(self.filters.groupBy("shard"))

    def _updated(self, content: DataFrame, filters: DataFrame) -> DigestIndex:
        """Return a new index with this content and filters, rebuilding overflowed filters from the stored digests."""
        filters = store(filters)
        overflowed = filters.where(F.isnull("slots"))
        if not overflowed.isEmpty():
            digests = keep_found(
                content.select(_shard_id(self.shards), "digest"), overflowed, ["shard"]
            ).distinct()
            rebuilt = digests.groupBy("shard").applyInArrow(
                _rebuild_filter, _FILTER_SCHEMA
            )
            filters = store(filters.where(F.isnotnull("slots")).unionByName(rebuilt))
        return DigestIndex(self.shards, content, filters)


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256)).alias("digest")


def _shard_id(shards: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(shards)).cast("int").alias("shard")


def _build_content_table(docs: DataFrame) -> DataFrame:
    texts = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        normalize_whitespace().alias("text"),
    )
    return texts.select("doc_id", _digest(F.col("text")), "text")


def _find_duplicate_candidates(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the (``key``, ``digest``) pairs of all rows, and the distinct pairs whose digest was a filter hit."""
    digests = store(
        docs.select(row_key().alias("key"), _digest(normalize_whitespace()))
    )
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shards = max(4 * partitions, digests.count() // DIGESTS_PER_SHARD + 1)
    digest_counts = digests.select("digest").mapInArrow(
        _deduplicate_batch_digests, "digest binary, copies bigint"
    )
    hits = (
        digest_counts.select("*", _shard_id(shards))
        .groupBy("shard")
        .applyInArrow(_find_seen_digests, "digest binary")
    )
    return digests, store(
        join_aggregate(digests, hits, ["digest"], "left_semi").distinct()
    )


def _deduplicate_batch_digests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit each digest once per batch with its count, so that heavily duplicated texts don't skew a shard."""
    for batch in batches:
        yield pa.record_batch(
            batch["digest"].value_counts().flatten(), names=["digest", "copies"]
        )


def _find_seen_digests(arrivals: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stream a shard's digests through an initially empty cuckoo filter and return the probable duplicates."""
    seen, inserted, hits = CuckooFilter(), [], set()
    for batch in arrivals:
        for digest, copies in zip(
            batch["digest"].to_pylist(), batch["copies"].to_pylist()
        ):
            if digest not in seen:
                inserted.append(digest)
                if not seen.add(digest):
                    seen = CuckooFilter.of(inserted, 4 * seen.buckets)
                copies -= 1
            if copies:
                hits.add(digest)
    yield pa.record_batch({"digest": pa.array(sorted(hits), pa.binary())})


def _deserialize_filter(filters: pa.Table) -> CuckooFilter:
    return CuckooFilter(*filters["slots"].to_pylist())


def _build_filter_row(key: tuple[pa.Scalar], slots: bytes | None) -> pa.Table:
    return pa.table(
        {"shard": pa.array(key, pa.int32()), "slots": pa.array([slots], pa.binary())}
    )


def _probe_filter(digests: pa.Table, filters: pa.Table) -> pa.Table:
    cuckoo_filter = _deserialize_filter(filters)
    return pa.table(
        {
            "digest": pa.array(
                filter(cuckoo_filter.__contains__, digests["digest"].to_pylist()),
                pa.binary(),
            )
        }
    )


def _add_to_filter(
    key: tuple[pa.Scalar], digests: pa.Table, filters: pa.Table
) -> pa.Table:
    cuckoo_filter = _deserialize_filter(filters)
    all_inserted = all(map(cuckoo_filter.add, digests["digest"].to_pylist()))
    return _build_filter_row(key, bytes(cuckoo_filter) if all_inserted else None)


def _remove_from_filter(
    key: tuple[pa.Scalar], digests: pa.Table, filters: pa.Table
) -> pa.Table:
    cuckoo_filter = _deserialize_filter(filters)
    for digest in digests["digest"].to_pylist():
        cuckoo_filter.remove(digest)
    return _build_filter_row(key, bytes(cuckoo_filter))


def _rebuild_filter(key: tuple[pa.Scalar], digests: pa.Table) -> pa.Table:
    return _build_filter_row(key, bytes(CuckooFilter.of(digests["digest"].to_pylist())))
