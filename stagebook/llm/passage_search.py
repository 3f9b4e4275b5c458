"""Exact similarity search for the earliest near-duplicate of each query passage in a set of excerpts.

1. Prefix filtering: shingles are sorted by ascending frequency. Similar passages join on their rarest shared
   shingle, so a passage is indexed only by the *prefix* of that order which leaves enough shingles for a match.
2. Deduplication: for a given index shingle, only a passage's size and its *suffix* (``rest``, the shingles from
   there on) matter. Passages equal in both, like copies and templates filled in with rare words, form one variant.
3. Bitmask filtering: an index shingle's *mask* has a bit set for every shingle in its query suffixes. A source
   suffix keeps only shingles whose bit is set, and is pruned if too few remain, as when just one sentence is shared.
4. Verification: query and source variants with the same index shingle are compared pairwise, in blocks that are
   distributed across tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagebook.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    mix64,
    lengths_to_offsets,
    parent_indices,
    local_indices,
    run_starts,
    slice_batches,
)
from stagebook.llm.parcels import (
    PACKED_BUCKET_SCHEMA,
    bucket_count,
    unpack_buckets,
    pack_buckets,
)
from stagebook.llm.rows import prefilter_by_membership, store
from stagebook.llm.words import WHITE_SPACE, TokenizedTexts, ngram_hashes, split_words
from stagebook.operators.joins import join_aggregate

if TYPE_CHECKING:
    from stagebook.llm.substring_dedup import PassageRule

_PASSAGE_BATCH_SIZE = 2048
_VARIANTS_PER_BLOCK = 256
_MASK_WORDS = 8
_VARIANT_COLUMNS = ["rest", "size"]
_SHARD_TEXT_BYTES = 4 << 20
_SHINGLE_STATS_DTYPE = np.dtype(
    [
        ("shingle", "i8"),
        ("count", "i8"),
        ("fewest", "i4"),
        ("earliest", "i8"),
        ("shared", "?"),
        ("lot", "i4"),
    ]
)
_POSITION_STATS_DTYPE = np.dtype([("count", "i8"), ("fewest", "i4"), ("known", "?")])
_OCCURRENCE_SCHEMA = "shingle bigint, number bigint, doc_id bigint, at int"
_SOURCE_PREFIX_SCHEMA = (
    "key struct<id: bigint, content: bigint>, start int, rest array<bigint>, size int"
)
_QUERY_PREFIX_SCHEMA = (
    f"{_SOURCE_PREFIX_SCHEMA}, shingles array<bigint>, mask array<bigint>"
)
_MATCH_SCHEMA = "rest array<bigint>, size int, source_id bigint, source_start int, similarity double, theirs array<bigint>"


def shingle_hashes(words: TokenizedTexts, rule: PassageRule) -> np.ndarray:
    """Hash the shingle starting at each word, with enough padding for a passage to start at any position."""
    return mix64(
        ngram_hashes(np.pad(words.hashes(), (0, rule.words)), rule.shingle_words)
    )


def find_earliest_matches(excerpts: DataFrame, rule: PassageRule) -> DataFrame:
    """Return each query passage's best match in the earliest preceding document that has a match.

    An excerpt is the ``text`` of row ``key`` from word ``first`` on, and ``asking`` holds the ranges where its query
    passages start. The result has ``key``, the word range ``start`` up to ``end`` (trimmed to shingles present in
    the source), ``source_id``, ``source_start`` and ``similarity``.
    """

    def map_batches(
        df: DataFrame, func: Callable[..., Iterator[pa.RecordBatch]], schema: str
    ) -> DataFrame:
        return df.mapInArrow(
            lambda batches: (
                out
                for batch in slice_batches(batches, "text")
                for out in func(batch, rule)
            ),
            schema,
        )

    excerpts = store(excerpts.withColumn("number", F.monotonically_increasing_id()))
    occurrences = map_batches(
        excerpts.drop("asking"), _emit_occurrences, _OCCURRENCE_SCHEMA
    )
    annotated = store(_with_shared_shingles(excerpts, rule))
    query_prefixes = store(
        map_batches(
            annotated.where(F.size("asking") > 0),
            partial(_emit_prefix_shingles, asks=True),
            _QUERY_PREFIX_SCHEMA,
        )
    )

    query_stats = query_prefixes.groupBy(F.col("rest")[0].alias("shingle")).agg(
        F.max("key.id").alias("latest"),
        F.min("size").alias("fewest"),
        F.max(F.size("rest")).alias("longest"),
        F.array(
            *(F.bit_or(F.col("mask")[word_idx]) for word_idx in range(_MASK_WORDS))
        ).alias("mask"),
    )
    query_stats = store(query_stats)
    candidates = join_aggregate(
        prefilter_by_membership(occurrences, query_stats, "shingle"),
        query_stats,
        ["shingle"],
    )
    candidates = candidates.where(F.col("doc_id") < F.col("latest"))
    query_list = F.collect_list(F.struct("at", "fewest", "longest", "mask"))
    queries_by_excerpt = store(
        candidates.groupBy("number").agg(query_list.alias("asked"))
    )
    source_prefixes = map_batches(
        prefilter_by_membership(annotated, queries_by_excerpt, "number").join(
            queries_by_excerpt, "number"
        ),
        partial(_emit_prefix_shingles, asks=False),
        _SOURCE_PREFIX_SCHEMA,
    )
    sources = source_prefixes.groupBy(*_VARIANT_COLUMNS).agg(
        F.min(F.struct("key.id", "start")).alias("place")
    )

    block_pairs = join_aggregate(
        _blocks(query_prefixes.select(*_VARIANT_COLUMNS).distinct(), "own"),
        _blocks(sources, "sources"),
        ["shingle"],
    )
    matches = store(
        block_pairs.mapInArrow(partial(_match_variants, rule=rule), _MATCH_SCHEMA)
    )
    return _select_best_matches(
        join_aggregate(query_prefixes, matches, _VARIANT_COLUMNS).where(
            F.col("source_id") < F.col("key.id")
        ),
        rule,
    )


def _shingle_positions(
    words: TokenizedTexts, rule: PassageRule
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each complete shingle's row index, word offset within that row, and word position across all rows."""
    counts = np.maximum(words.counts() - rule.shingle_words + 1, 0)
    row_idx = parent_indices(counts)
    offsets = local_indices(counts)
    return row_idx, offsets, words.bounds[row_idx] + offsets


def _emit_occurrences(
    batch: pa.RecordBatch, rule: PassageRule
) -> Iterator[pa.RecordBatch]:
    """Emit one row per shingle occurrence, with its excerpt, document and word offset."""
    words = split_words(batch["text"], WHITE_SPACE)
    row_idx, offsets, positions = _shingle_positions(words, rule)
    yield pa.record_batch(
        {
            "shingle": shingle_hashes(words, rule)[positions].view(np.int64),
            "number": batch["number"].take(row_idx),
            "doc_id": batch["key"].field("id").take(row_idx),
            "at": offsets.astype(np.int32),
        }
    )


def _count_distinct_shingles(shingles: np.ndarray, window_size: int) -> np.ndarray:
    """Count the distinct shingles in the sliding window that starts at each position."""
    positions = np.arange(len(shingles))
    gaps = np.full(len(shingles), window_size)
    for distance in range(window_size - 1, 0, -1):
        gaps[distance:][shingles[distance:] == shingles[:-distance]] = distance
    # A shingle only counts toward windows that start after its previous occurrence.
    return (
        np.bincount(
            np.maximum(positions - gaps + 1, 0), minlength=len(shingles)
        ).cumsum()
        - positions
    )


def _with_shared_shingles(excerpts: DataFrame, rule: PassageRule) -> DataFrame:
    """Return the excerpts that share a shingle with another document, adding per-word stats in ``shared``.

    Excerpts are hash-partitioned into shards (``lot``). Each shard pre-aggregates its shingle stats and gets the
    global totals back, so even the most frequent shingle shuffles only one record per shard.
    """
    num_shards = bucket_count(excerpts, F.octet_length("text"), _SHARD_TEXT_BYTES)

    def pre_aggregate(shard: pa.Table) -> pa.Table:
        partial_stats, _ = _aggregate_shingle_stats(
            _sort_by_shingle(_build_shingle_stats(shard, rule))
        )
        return pa.table(
            pack_buckets(partial_stats, partial_stats["shingle"] % num_shards)
        )

    def merge_stats(packed: pa.Table) -> pa.Table:
        partial_stats = _sort_by_shingle(unpack_buckets(packed, _SHINGLE_STATS_DTYPE))
        totals = np.repeat(*_aggregate_shingle_stats(partial_stats))
        totals["lot"] = partial_stats["lot"]
        totals = totals.compress(totals["shared"])
        return pa.table(pack_buckets(totals, totals["lot"]))

    def annotate(shard: pa.Table, packed: pa.Table) -> pa.Table:
        return _attach_shingle_stats(
            shard.drop_columns("lot"),
            unpack_buckets(packed, _SHINGLE_STATS_DTYPE),
            rule,
        )

    by_shard = excerpts.withColumn(
        "lot", F.pmod(F.xxhash64("number"), F.lit(num_shards))
    ).groupBy("lot")
    totals = (
        by_shard.applyInArrow(pre_aggregate, PACKED_BUCKET_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(merge_stats, PACKED_BUCKET_SCHEMA)
    )
    schema = excerpts.withColumn("shared", F.lit(None).cast("binary")).schema
    return by_shard.cogroup(totals.groupBy("bucket")).applyInArrow(annotate, schema)


def _build_shingle_stats(shard: pa.Table, rule: PassageRule) -> np.ndarray:
    """Build a record per shingle occurrence; ``fewest`` is the minimum distinct count of the passages covering it."""
    words = split_words(shard["text"].combine_chunks(), WHITE_SPACE)
    window_size = rule.shingles
    shingles, (row_idx, offsets, positions) = shingle_hashes(
        words, rule
    ), _shingle_positions(words, rule)
    starts = positions[offsets + rule.words <= words.counts()[row_idx]]
    sizes = np.full(len(shingles) + window_size - 1, window_size, np.int32)
    sizes[starts + window_size - 1] = _count_distinct_shingles(shingles, window_size)[
        starts
    ]
    stats = np.zeros(len(positions), _SHINGLE_STATS_DTYPE)
    stats["shingle"], stats["count"], stats["lot"] = (
        shingles[positions].view(np.int64),
        1,
        shard["lot"][0].as_py(),
    )
    stats["fewest"] = sliding_window_view(sizes, len(shingles)).min(axis=0)[positions]
    stats["earliest"] = pc.struct_field(shard["key"], "id").to_numpy()[row_idx]
    return stats


def _sort_by_shingle(stats: np.ndarray) -> np.ndarray:
    return stats.take(np.argsort(stats["shingle"]))


def _aggregate_shingle_stats(stats: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return per-shingle totals and group sizes of sorted stats. Shingles in multiple documents are ``shared``."""
    group_starts = run_starts(stats["shingle"])
    totals = stats.take(group_starts)
    for name, reducer in {
        "count": np.add,
        "fewest": np.minimum,
        "earliest": np.minimum,
        "shared": np.maximum,
    }.items():
        totals[name] = reducer.reduceat(stats[name], group_starts)
    totals["shared"] |= (
        np.maximum.reduceat(stats["earliest"], group_starts) > totals["earliest"]
    )
    return totals, np.diff(group_starts, append=len(stats))


def _attach_shingle_stats(
    shard: pa.Table, totals: np.ndarray, rule: PassageRule
) -> pa.Table:
    """Attach each shingle's totals to its first word. A shingle is ``known`` if it occurs in an earlier document."""
    words = split_words(shard["text"].combine_chunks(), WHITE_SPACE)
    row_idx, _, positions = _shingle_positions(words, rule)
    shingles = shingle_hashes(words, rule)[positions].view(np.int64)
    totals_idx = (
        pc.index_in(shingles, pa.array(totals["shingle"])).fill_null(-1).to_numpy()
    )
    row_idx = row_idx[totals_idx >= 0]
    positions = positions[totals_idx >= 0]
    totals = totals.take(totals_idx[totals_idx >= 0])
    position_stats = np.zeros(words.bounds[-1], _POSITION_STATS_DTYPE)
    position_stats["count"][positions], position_stats["fewest"][positions] = (
        totals["count"],
        totals["fewest"],
    )
    position_stats["known"][positions] = (
        pc.struct_field(shard["key"], "id").to_numpy()[row_idx] > totals["earliest"]
    )
    return shard.append_column(
        "shared", to_binary_array(position_stats, words.bounds)
    ).take(row_idx[run_starts(row_idx)])


def _emit_prefix_shingles(
    batch: pa.RecordBatch, rule: PassageRule, asks: bool
) -> Iterator[pa.RecordBatch]:
    """Emit a row per query prefix shingle if ``asks`` is set, otherwise per queried source shingle that may match."""
    words = split_words(batch["text"], WHITE_SPACE)
    window_size = rule.shingles
    shingles = shingle_hashes(words, rule).view(np.int64)
    excerpt_starts = batch["first"].to_numpy()
    position_stats = flatten_bytes(batch["shared"])[0].view(_POSITION_STATS_DTYPE)
    shared_idx = np.flatnonzero(position_stats["count"])
    # A shingle's match candidates have a size of at least ``min_size`` and a suffix of at most ``max_suffix_len``.
    (frequency, min_size, max_suffix_len), is_eligible = np.zeros(
        (3, len(shingles)), np.int64
    ), np.zeros(len(shingles), bool)
    frequency[shared_idx] = position_stats["count"][shared_idx]
    if asks:
        is_eligible[shared_idx] = position_stats["known"][shared_idx]
        min_size[shared_idx], max_suffix_len[shared_idx] = (
            position_stats["fewest"][shared_idx],
            window_size,
        )
        row_idx, spans = _flatten_lists(batch["asking"])
        start = spans.field("start").to_numpy()
        end = spans.field("end").to_numpy()
        span_offsets = start - excerpt_starts[row_idx]
        lengths = end - start
    else:
        row_idx, queries = _flatten_lists(batch["asked"])
        is_eligible[shared_idx], queried_idx = (
            True,
            words.bounds[row_idx] + queries.field("at").to_numpy(),
        )
        min_size[queried_idx], max_suffix_len[queried_idx] = (
            queries.field("fewest").to_numpy(),
            queries.field("longest").to_numpy(),
        )
        masks = queries.field("mask").flatten().to_numpy()
        mask_offsets = np.zeros(len(shingles), np.int64)
        mask_offsets[queried_idx] = _MASK_WORDS * np.arange(len(queried_idx))
        row_idx = np.arange(len(batch))
        span_offsets = 0
        lengths = np.maximum(words.counts() - rule.words + 1, 0)
    row_idx, starts = np.repeat(row_idx, lengths), np.repeat(
        words.bounds[row_idx] + span_offsets, lengths
    ) + local_indices(lengths)

    def may_match(
        suffix_len: np.ndarray, size: np.ndarray, prefix_positions: np.ndarray
    ) -> np.ndarray:
        overlap = np.minimum(suffix_len, max_suffix_len[prefix_positions])
        return (
            overlap / (size + np.maximum(min_size[prefix_positions] - overlap, 0))
            >= rule.similarity
        )

    eligible_cumsum = lengths_to_offsets(is_eligible)
    max_similarity = (
        eligible_cumsum[starts + window_size] - eligible_cumsum[starts]
    ) / _count_distinct_shingles(shingles, window_size)[starts]
    candidates = np.flatnonzero(max_similarity >= rule.similarity)
    frequency_order = np.lexsort((shingles, frequency))
    ranks = sliding_window_view(
        np.argsort(frequency_order).astype(np.int32), window_size
    )
    for offset in range(0, len(candidates), _PASSAGE_BATCH_SIZE):
        chunk = candidates[offset : offset + _PASSAGE_BATCH_SIZE]
        positions = frequency_order[np.sort(ranks[starts[chunk]])]
        sorted_shingles = shingles[positions]
        is_distinct = np.insert(
            sorted_shingles[:, 1:] != sorted_shingles[:, :-1], 0, True, axis=1
        )
        size, is_retained = (
            is_distinct.sum(axis=1),
            is_distinct & is_eligible[positions],
        )
        suffix_len = is_retained[:, ::-1].cumsum(axis=1)[:, ::-1]
        passage_idx, rank = np.nonzero(
            is_retained & (suffix_len / size[:, None] >= rule.similarity)
        )
        in_prefix = may_match(
            suffix_len[passage_idx, rank],
            size[passage_idx],
            positions[passage_idx, rank],
        )
        passage_idx = passage_idx[in_prefix]
        rank = rank[in_prefix]
        in_suffix = is_retained[passage_idx] & (np.arange(window_size) >= rank[:, None])
        mask_word, mask_bit = _mask_bits(sorted_shingles[passage_idx])
        if asks:
            mask = [
                np.bitwise_or.reduce(
                    mask_bit, axis=1, where=in_suffix & (mask_word == word_idx)
                )
                for word_idx in range(_MASK_WORDS)
            ]
            passage_shingles = sliding_window_view(shingles, window_size)[
                starts[chunk[passage_idx]]
            ]
            query_columns = {
                "shingles": _matrix_to_list_array(passage_shingles),
                "mask": _matrix_to_list_array(np.column_stack(mask)),
            }
        else:
            prefix_positions = positions[passage_idx, rank]
            in_suffix &= (
                masks[mask_offsets[prefix_positions, None] + mask_word] & mask_bit
            ) != 0
            meets_threshold = may_match(
                in_suffix.sum(axis=1), size[passage_idx], prefix_positions
            )
            passage_idx, in_suffix, query_columns = (
                passage_idx[meets_threshold],
                in_suffix[meets_threshold],
                {},
            )
        excerpt_idx = row_idx[chunk[passage_idx]]
        yield pa.record_batch(
            {
                "key": batch["key"].take(excerpt_idx),
                "start": pa.array(
                    starts[chunk[passage_idx]]
                    - words.bounds[excerpt_idx]
                    + excerpt_starts[excerpt_idx],
                    pa.int32(),
                ),
                "rest": _to_list_array(
                    sorted_shingles[passage_idx][in_suffix], in_suffix.sum(axis=1)
                ),
                "size": pa.array(size[passage_idx], pa.int32()),
                **query_columns,
            }
        )


def _mask_bits(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Map each shingle to the index of a 64-bit mask word and a bit within that word."""
    return (shingles >> 6) % _MASK_WORDS, 1 << (shingles & 63)


def _blocks(variants: DataFrame, name: str) -> DataFrame:
    """Collect variants into lists by index shingle, salting large groups to keep each block small."""
    variants = store(variants.withColumn("shingle", F.col("rest")[0]))
    block_counts = variants.groupBy("shingle").agg(
        F.ceil(F.count("*") / _VARIANTS_PER_BLOCK).alias("blocks")
    )
    salted = join_aggregate(variants, block_counts, ["shingle"]).withColumn(
        "block", F.pmod(F.xxhash64(*_VARIANT_COLUMNS), F.col("blocks"))
    )
    members = F.collect_list(F.struct(*variants.drop("shingle").columns))
    return salted.groupBy("shingle", "block").agg(members.alias(name)).drop("block")


def _match_variants(
    batches: Iterator[pa.RecordBatch], rule: PassageRule
) -> Iterator[pa.RecordBatch]:
    """For each query variant (``own``) in a block, emit the most similar source in the earliest matching document."""
    for batch in batches:
        for queries, sources in zip(batch["own"], batch["sources"]):
            queries, sources = queries.values, sources.values
            similarity = _pairwise_jaccard(queries, sources)
            matched_idx = np.flatnonzero((similarity >= rule.similarity).any(axis=1))
            if not len(matched_idx):
                continue
            ids, starts = (
                sources.field("place").field(name).to_numpy()
                for name in ("id", "start")
            )
            order = np.lexsort((starts, ids))
            ordered_similarity = similarity[matched_idx][:, order]
            earliest_ids = ids[
                order[(ordered_similarity >= rule.similarity).argmax(axis=1)]
            ]
            best_idx = order[
                np.where(
                    ids[order] == earliest_ids[:, None], ordered_similarity, -1
                ).argmax(axis=1)
            ]
            yield pa.record_batch(
                {
                    "rest": queries.field("rest").take(matched_idx),
                    "size": queries.field("size").take(matched_idx),
                    "source_id": ids[best_idx],
                    "source_start": starts[best_idx],
                    "similarity": similarity[matched_idx, best_idx],
                    "theirs": sources.field("rest").take(best_idx),
                }
            )


def _pairwise_jaccard(queries: pa.StructArray, sources: pa.StructArray) -> np.ndarray:
    """Compute pairwise Jaccard similarity: exact for pairs joined on their rarest shared shingle, else a lower bound."""
    suffixes = [_flatten_lists(side.field("rest")) for side in (queries, sources)]
    common = np.intersect1d(*(shingles.to_numpy() for _, shingles in suffixes))
    indicator_matrices = [
        np.zeros((len(side), len(common)), np.float32) for side in (queries, sources)
    ]
    for matrix, (row_idx, shingles) in zip(indicator_matrices, suffixes):
        col_idx = np.searchsorted(common[:-1], shingles.to_numpy())
        is_common = common[col_idx] == shingles.to_numpy()
        matrix[row_idx[is_common], col_idx[is_common]] = 1
    overlap = np.einsum("ik,jk->ij", *indicator_matrices).astype(np.int64)
    return overlap / (
        queries.field("size").to_numpy()[:, None]
        + sources.field("size").to_numpy()
        - overlap
    )


def _select_best_matches(matches: DataFrame, rule: PassageRule) -> DataFrame:
    def count_leading_unmatched(shingles: Column) -> Column:
        return (
            F.array_position(shingles, F.array_intersect(shingles, "theirs")[0]) - 1
        ).cast("int")

    left_trim = count_leading_unmatched(F.col("shingles"))
    right_trim = count_leading_unmatched(F.reverse("shingles"))
    trimmed_match = F.struct(
        (F.col("start") + left_trim).alias("start"),
        (F.col("start") + rule.words - right_trim).alias("end"),
        "source_id",
        (F.col("source_start") + left_trim).alias("source_start"),
        "similarity",
    )
    sort_key = F.struct("source_id", -F.col("similarity"), "source_start")
    return (
        matches.groupBy("key", "start")
        .agg(F.min_by(trimmed_match, sort_key).alias("repeat"))
        .select("key", "repeat.*")
    )


def _flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, pa.Array]:
    """Return each element's parent list index and the flattened elements."""
    return parent_indices(lists.value_lengths().to_numpy()), lists.flatten()


def _to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def _matrix_to_list_array(table: np.ndarray) -> pa.ListArray:
    return _to_list_array(table.ravel(), np.full(len(table), table.shape[1]))
