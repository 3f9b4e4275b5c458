"""Detect passages that are exact or near duplicates of a passage in an earlier document.

1. Group each text's passages into compact windows by MinHash signature, once per LSH band.
2. Align each occurrence of a signature with its first occurrence in the corpus. A passage found in a million
   documents therefore generates a million candidates rather than one per pair of documents.
3. Merge intervals with the same source and alignment across bands, and verify each of their passages using
   the exact Jaccard similarity of the two shingle sets.
4. The first occurrence of a signature may be a false positive, so one band is flagged ``thorough``: its
   passages that fail verification are matched against each other by content hash. Identical passages have the
   same signature in every band, so no exact duplicate is missed.
5. For passages that still have no match in any band, run the exact search in ``passage_search`` over all
   earlier occurrences of their signatures, so false positives can't mask the source of a near duplicate.

Text is split into words on ASCII whitespace, and A-Z is lowercased. *Earlier* means a lower ``doc_id``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagebook.llm.arrays import (
    mix64,
    parent_indices,
    local_indices,
    slice_batches,
    find_run_bounds,
)
from stagebook.llm.compact_windows import band_segments
from stagebook.llm.parcels import (
    PACKED_BUCKET_SCHEMA,
    bucket_count,
    pack_buckets_by_hash,
    find_duplicate_records,
)
from stagebook.llm.passage_search import find_earliest_matches, shingle_hashes
from stagebook.llm.rows import (
    join_findings,
    prefilter_by_membership,
    row_key,
    store,
    select_id_and_text,
    unpack_row,
    working_tables,
)
from stagebook.llm.spans import (
    SPANS_TYPE,
    remove_spans,
    merge_spans,
    subtract_spans,
    count_span_words,
)
from stagebook.llm.words import WHITE_SPACE, split_words
from stagebook.operators.joins import join_aggregate

# Fetch sources in blocks of this many passage starts, so each block of a frequently copied text is requested once.
_BLOCK_STARTS = 256
_PASSAGE_BATCH_SIZE = 8192
_SEND_TEXT_BYTES = 8 << 20
_BUCKET_TEXT_BYTES = 4 << 20
_BUCKET_PASSAGES = 1 << 18
_SEGMENT_DTYPE = np.dtype(
    [
        ("signature", "i8"),
        ("doc_id", "i8"),
        ("first", "i4"),
        ("further", "i4"),
        ("lead", "i4"),
        ("shared", "?"),
    ]
)
_SEGMENT_SCHEMA = "signature bigint, doc_id bigint, first int, further int, lead int"
# A passage that failed verification: both halves of its 128-bit content hash, its row key and its word span.
_FAILURE_DTYPE = np.dtype(
    [
        ("high", "i8"),
        ("low", "i8"),
        ("id", "i8"),
        ("content", "i8"),
        ("start", "i4"),
        ("end", "i4"),
        ("shared", "?"),
    ]
)
_FAILURE_SCHEMA = (
    "high bigint, low bigint, id bigint, content bigint, start int, end int"
)
_VERIFICATION_SCHEMA = (
    "key struct<id: bigint, content: bigint>, start int, end int, "
    "source_id bigint, source_start int, similarity double, kind tinyint"
)
# Verification result kinds. _REPEAT spans cover words; _PASSED and _FAILED spans cover passage start positions.
_REPEAT, _PASSED, _FAILED = range(3)


@dataclass(frozen=True)
class PassageRule:
    """Matching criteria: passages of ``words`` words match if their shingle sets reach the Jaccard ``similarity``.

    A pair with similarity s becomes a candidate with probability 1 - (1 - s ** hashes_per_band) ** bands, by
    default 98.3% at 0.8 and 99.9% at 0.9. A longer duplicate has multiple chances to be detected.
    """

    words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    bands: int = 4
    hashes_per_band: int = 2

    def __post_init__(self) -> None:
        if (
            not 1 <= self.shingle_words <= self.words
            or min(self.bands, self.hashes_per_band) < 1
        ):
            raise ValueError(
                "a passage needs at least one shingle, and a signature at least one hash"
            )

    @property
    def shingles(self) -> int:
        return self.words - self.shingle_words + 1


STANDARD_RULE = PassageRule()


def find_repeats(docs: DataFrame, rule: PassageRule = STANDARD_RULE) -> DataFrame:
    """Return the word spans [``start``, ``end``) of each ``doc_id`` that duplicate an earlier document.

    ``source_id`` and ``source_start`` locate the original. ``similarity`` is the minimum over the passages in
    the span, and both ends are trimmed to shingles present in the source. A long duplicate is returned as
    several overlapping spans. See ``mark_repeats`` for edge cases.
    """
    return (
        _find_keyed_repeats(docs, rule)
        .select(F.col("key.id").alias("doc_id"), "*")
        .drop("key")
    )


def mark_repeats(docs: DataFrame, rule: PassageRule = STANDARD_RULE) -> DataFrame:
    """Add the word ``spans`` that duplicate earlier documents, their word count ``n_repeated`` and ``source_ids``.

    ``n_repeaters`` is the number of later documents that have this one as a source. Every row is returned.
    Null or empty texts, texts shorter than a passage and rows with a null id are excluded from matching. Rows
    that share an id count as one document, and duplicates found only within a document aren't marked.
    """
    repeats = _find_keyed_repeats(docs, rule)
    source_counts = repeats.groupBy("source_id").agg(
        F.count_distinct("key.id").alias("n_repeaters")
    )
    marked = join_findings(docs, _aggregate_spans(repeats)).join(
        source_counts, F.col("key.id") == F.col("source_id"), "left"
    )
    spans = F.coalesce("spans", F.array().cast(SPANS_TYPE))
    return unpack_row(
        marked,
        spans=spans,
        n_repeated=count_span_words(spans),
        source_ids=F.coalesce("source_ids", F.array()),
        n_repeaters=F.coalesce("n_repeaters", F.lit(0)),
    )


def remove_repeats(docs: DataFrame, rule: PassageRule = STANDARD_RULE) -> DataFrame:
    """Return all rows with the ``mark_repeats`` spans removed from the text. Keeps first occurrences and null texts."""
    marked = join_findings(docs, _aggregate_spans(_find_keyed_repeats(docs, rule)))
    return unpack_row(
        marked, text=remove_spans(F.col("row.text"), F.col("spans"), WHITE_SPACE)
    )


def _aggregate_spans(repeats: DataFrame) -> DataFrame:
    aggregated = repeats.groupBy("key").agg(
        F.collect_set(F.struct("start", "end")).alias("spans"),
        F.collect_set("source_id").alias("source_ids"),
    )
    return store(
        aggregated.withColumns(
            {
                "spans": merge_spans(F.col("spans")),
                "source_ids": F.sort_array("source_ids"),
            }
        )
    )


def _find_keyed_repeats(docs: DataFrame, rule: PassageRule) -> DataFrame:
    texts = select_id_and_text(docs).where(F.isnotnull("doc_id"))
    with working_tables(docs.sparkSession) as materialize:
        with working_tables(docs.sparkSession) as materialize_for_search:
            segments = store(_find_shared_segments(texts, rule))
            results = _verify_candidates(
                store(_generate_candidates(segments)), texts, rule
            )
            verified_matches = materialize(
                results.where(F.col("kind") == _REPEAT).drop(
                    "kind", "bucket", "records"
                )
            )
            hash_matches = materialize(_match_verbatim_failures(results))
            search_spans = materialize_for_search(
                _collect_search_spans(
                    _find_unmatched_passages(results, hash_matches, rule),
                    segments,
                    rule,
                )
            )
        near_matches = materialize(
            find_earliest_matches(_build_search_excerpts(search_spans, texts), rule)
        )
    exact_matches = hash_matches.select(
        "key", "start", "end", "source.id", "source.start", F.lit(1.0)
    )
    return verified_matches.union(exact_matches).unionByName(near_matches)


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, rule: PassageRule
) -> DataFrame:
    """Verify all candidates and materialize the results.

    Rows with a null ``kind`` hold packed buckets of the ``thorough`` band's failed passages.
    """
    num_buckets = bucket_count(
        candidates.where("thorough"),
        F.col("last") - F.col("first") + 1,
        _BUCKET_PASSAGES,
    )

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "source_excerpt", _SEND_TEXT_BYTES):
            results, failures = zip(
                *(
                    _verify_batch(chunk, rule)
                    for chunk in slice_batches([batch], "source_excerpt")
                )
            )
            packed_buckets = pa.table(
                pack_buckets_by_hash(np.concatenate(failures), "high", num_buckets)
            )
            yield from pa.concat_tables(
                [*results, packed_buckets], promote_options="default"
            ).combine_chunks().to_batches()

    with working_tables(texts.sparkSession) as materialize:
        return materialize(
            _with_excerpts(candidates, texts, rule).mapInArrow(
                verify_partition, f"{_VERIFICATION_SCHEMA}, {PACKED_BUCKET_SCHEMA}"
            )
        )


def _match_verbatim_failures(results: DataFrame) -> DataFrame:
    """Match the ``thorough`` band's failed passages to each other by content hash.

    Returns those with an exact duplicate in an earlier document, with the first occurrence as ``source``.
    """
    by_bucket = (
        results.where(F.isnull("kind")).select("bucket", "records").groupBy("bucket")
    )
    failures = store(
        by_bucket.applyInArrow(
            lambda bucket: find_duplicate_records(bucket, _FAILURE_DTYPE, "high"),
            _FAILURE_SCHEMA,
        )
    )
    hash_groups = failures.groupBy("high", "low").agg(
        F.min(F.struct("id", "start")).alias("source"), F.max("id").alias("latest")
    )
    cross_doc_hashes = hash_groups.where(F.col("latest") > F.col("source.id"))
    duplicates = join_aggregate(failures, cross_doc_hashes, ["high", "low"]).where(
        F.col("id") > F.col("source.id")
    )
    return duplicates.select(
        F.struct("id", "content").alias("key"), "start", "end", "source"
    )


def _find_unmatched_passages(
    results: DataFrame, hash_matches: DataFrame, rule: PassageRule
) -> DataFrame:
    """Return each row's spans of passage ``starts`` that were compared with an earlier document but never matched."""
    kind = F.col("kind")
    span = F.struct("start", "end")
    matched_starts = hash_matches.select(
        "key", "start", F.col("end") - rule.words + 1, F.lit(_PASSED)
    )
    outcomes = (
        results.where(kind.isin(_PASSED, _FAILED))
        .select("key", "start", "end", "kind")
        .union(matched_starts)
    )
    aggregated = outcomes.groupBy("key").agg(
        F.collect_list(F.when(kind == _FAILED, span)).alias("failed"),
        F.collect_list(F.when(kind == _PASSED, span)).alias("passed"),
    )
    starts = subtract_spans(F.col("failed"), F.col("passed")).alias("starts")
    return store(
        aggregated.select(F.col("key.id").alias("doc_id"), "key.content", starts)
    ).where(F.size("starts") > 0)


def _collect_search_spans(
    unmatched: DataFrame, segments: DataFrame, rule: PassageRule
) -> DataFrame:
    """Return the word ``spans`` covering unmatched passages and earlier occurrences of their signatures.

    Each span's ``asking`` field lists the unmatched passages it contains, which are the search queries.
    """
    overlaps = F.exists(
        "starts",
        lambda span: (span["start"] <= F.col("last")) & (span["end"] > F.col("first")),
    )
    query_segments = join_aggregate(
        prefilter_by_membership(segments, unmatched, "doc_id"), unmatched, ["doc_id"]
    ).where(overlaps)
    query_signatures = store(
        query_segments.groupBy("signature").agg(F.max("doc_id").alias("latest"))
    )
    source_segments = join_aggregate(
        prefilter_by_membership(segments, query_signatures, "signature"),
        query_signatures,
        ["signature"],
    )
    source_segments = source_segments.where(F.col("doc_id") < F.col("latest"))
    starts = unmatched.select("doc_id", "content", F.inline("starts"))
    starts = starts.union(
        source_segments.select("doc_id", F.lit(None), "first", F.col("last") + 1)
    )
    search_spans = starts.groupBy("doc_id").agg(
        F.collect_list(
            F.struct("start", (F.col("end") + rule.words - 1).alias("end"))
        ).alias("spans"),
        F.collect_list(
            F.when(F.isnotnull("content"), F.struct("start", "end", "content"))
        ).alias("asking"),
    )

    def attach_queries(span: Column) -> Column:
        queries = F.filter(
            "asking", lambda query: query["start"].between(span["start"], span["end"])
        )
        return span.withField("asking", queries)

    return search_spans.select(
        "doc_id",
        F.transform(merge_spans(F.col("spans")), attach_queries).alias("spans"),
    )


def _build_search_excerpts(search_spans: DataFrame, texts: DataFrame) -> DataFrame:
    """Build an excerpt for each search span, keeping only the ``asking`` queries that come from the same row."""
    row_queries = F.filter(
        "asking", lambda query: query["content"] == F.col("key.content")
    )
    return _extract_excerpts(search_spans, texts).select(
        "key", F.col("start").alias("first"), "text", row_queries.alias("asking")
    )


def _extract_excerpts(doc_spans: DataFrame, texts: DataFrame) -> DataFrame:
    """Extract the ``text`` of each span in the materialized ``doc_spans``, per distinct row ``key`` of its ``doc_id``."""

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            words, spans = (
                split_words(batch["text"], WHITE_SPACE),
                batch["spans"].flatten(),
            )
            row_idx = parent_indices(batch["spans"].value_lengths().to_numpy())
            word_bounds = words.bounds[row_idx] + [
                spans.field(name).to_numpy() for name in ("start", "end")
            ]
            starts, ends = words.starts[
                np.minimum(word_bounds, words.bounds[row_idx + 1])
            ].tolist()
            text = pa.array(
                [words.data[start:end][:-1] for start, end in zip(starts, ends)],
                pa.string(),
            )
            keyed_spans = pa.RecordBatch.from_struct_array(spans).append_column(
                "key", batch["key"].take(row_idx)
            )
            yield keyed_spans.append_column("text", text)

    joined = (
        prefilter_by_membership(texts, doc_spans, "doc_id")
        .join(doc_spans, "doc_id")
        .withColumn("key", row_key())
    )
    return joined.dropDuplicates(["doc_id", "key"]).mapInArrow(
        extract_partition, joined.select(F.inline("spans"), "key", "text").schema
    )


def _find_shared_segments(texts: DataFrame, rule: PassageRule) -> DataFrame:
    """Return the segments whose signature occurs more than once. This is the only shuffle over all segments."""
    num_buckets = bucket_count(texts, F.octet_length("text"), _BUCKET_TEXT_BYTES)

    def segment_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", _SEND_TEXT_BYTES):
            segment_batch = pa.concat_batches(
                [
                    band
                    for chunk in slice_batches([batch], "text")
                    for band in _emit_segments(chunk, rule)
                ]
            )
            segments = np.zeros(len(segment_batch), _SEGMENT_DTYPE)
            for name in segment_batch.column_names:
                segments[name] = segment_batch[name].to_numpy()
            yield pack_buckets_by_hash(segments, "signature", num_buckets)

    by_bucket = texts.mapInArrow(segment_partition, PACKED_BUCKET_SCHEMA).groupBy(
        "bucket"
    )
    return by_bucket.applyInArrow(
        lambda bucket: find_duplicate_records(bucket, _SEGMENT_DTYPE, "signature"),
        _SEGMENT_SCHEMA,
    ).select(
        "signature",
        "doc_id",
        "first",
        (F.col("first") + F.col("further")).alias("last"),
        (F.col("first") + F.col("lead")).alias("centre"),
    )


def _emit_segments(
    batch: pa.RecordBatch, rule: PassageRule
) -> Iterator[pa.RecordBatch]:
    """Yield one batch of segments per band. Odd signatures identify the ``thorough`` band."""
    words = split_words(batch["text"], WHITE_SPACE)
    # Allocate one slot per shingle, plus a separator slot after each text.
    slot_counts = np.maximum(words.counts() - rule.shingle_words + 1, 0) + 1
    text_idx = parent_indices(slot_counts)
    position = local_indices(slot_counts)
    shingles = shingle_hashes(words, rule)[words.bounds[text_idx] + position]
    is_shingle = position < slot_counts[text_idx] - 1
    for band in range(rule.bands):
        seeds = range(band * rule.hashes_per_band, (band + 1) * rule.hashes_per_band)
        segments = band_segments(shingles, is_shingle, rule.shingles, seeds)
        yield pa.record_batch(
            {
                "signature": (segments.signature << 1 | (band == 0)).view(np.int64),
                "doc_id": batch["doc_id"].take(text_idx[segments.first]),
                "first": position[segments.first].astype(np.int32),
                "further": (segments.last - segments.first).astype(np.int32),
                "lead": (segments.centre - segments.first).astype(np.int32),
            }
        )


def _generate_candidates(segments: DataFrame) -> DataFrame:
    """Generate candidates: passages ``first`` to ``last`` of ``doc_id`` that may match a source block at offset ``shift``."""
    location = F.struct("doc_id", "centre")
    is_thorough = F.col("signature") % 2 != 0
    first_occurrences = segments.groupBy("signature").agg(
        F.min(location).alias("origin"),
        F.max("doc_id").alias("latest"),
        F.bool_or(F.col("last") > F.col("centre")).alias("periodic"),
    )
    cross_doc_signatures = first_occurrences.where(
        F.col("latest") > F.col("origin.doc_id")
    )
    # Periodic text has no unique alignment. Pair it with itself so it fails verification and is matched by hash.
    sources = F.array(
        F.when(location != F.col("origin"), F.col("origin")),
        F.when(F.col("periodic") & is_thorough, location),
    )
    aligned = (
        join_aggregate(segments, cross_doc_signatures, ["signature"])
        .withColumn("source", F.explode(sources))
        .where(F.isnotnull("source"))
        .withColumns(
            {
                "source_id": F.col("source.doc_id"),
                "shift": F.col("source.centre") - F.col("centre"),
            }
        )
    )

    first, last, shift, block = map(F.col, ("first", "last", "shift", "block"))
    first_block, last_block = (
        (F.greatest(start + shift, F.lit(0)) / _BLOCK_STARTS).cast("int")
        for start in (first, last)
    )
    by_block = aligned.withColumn(
        "block", F.explode(F.sequence(first_block, last_block))
    )
    return by_block.groupBy("doc_id", "source_id", "shift", "block").agg(
        F.min(
            F.greatest(first, F.when(block > 0, block * _BLOCK_STARTS - shift))
        ).alias("first"),
        F.max(F.least(last, (block + 1) * _BLOCK_STARTS - 1 - shift)).alias("last"),
        F.bool_or(is_thorough).alias("thorough"),
    )


def _with_excerpts(
    candidates: DataFrame, texts: DataFrame, rule: PassageRule
) -> DataFrame:
    """Join the target and source excerpts to each candidate, using a single pass over the texts."""
    block_start = F.col("block") * _BLOCK_STARTS
    targets = candidates.select(
        "doc_id", F.lit(False).alias("is_source"), "first", "last"
    )
    sources = candidates.select(
        "source_id", F.lit(True), block_start, block_start + _BLOCK_STARTS - 1
    )
    span = F.struct(
        "is_source",
        F.col("first").alias("start"),
        (F.col("last") + rule.words).alias("end"),
    )
    doc_spans = store(
        targets.union(sources).groupBy("doc_id").agg(F.collect_set(span).alias("spans"))
    )

    excerpts = store(_extract_excerpts(doc_spans, texts))
    source_blocks = excerpts.where("is_source").select("key.id", "start", "text")
    source_blocks = source_blocks.toDF("source_id", "source_first", "source_excerpt")
    target_excerpts = excerpts.where(~F.col("is_source")).select(
        "key.id", "start", F.col("end") - rule.words, "key", "text"
    )
    with_targets = candidates.join(
        target_excerpts.toDF("doc_id", "first", "last", "key", "excerpt"),
        ["doc_id", "first", "last"],
    )
    return with_targets.withColumn("source_first", block_start).join(
        source_blocks, ["source_id", "source_first"]
    )


def _verify_batch(
    batch: pa.RecordBatch, rule: PassageRule
) -> tuple[pa.Table, np.ndarray]:
    """Verify a batch of candidates against their source excerpts.

    Returns a table of duplicate word spans and passed and failed passage ranges, and an array of the
    ``thorough`` band's failures with their content hashes.
    """
    doc_id, first, shift, source_id, source_first = (
        batch[name].to_numpy()
        for name in ("doc_id", "first", "shift", "source_id", "source_first")
    )
    target, source = (
        _Passages(batch[name], rule) for name in ("excerpt", "source_excerpt")
    )
    row_idx = parent_indices(target.counts)
    offset = local_indices(target.counts)
    source_offset = np.maximum(
        np.minimum(
            offset + (first + shift - source_first)[row_idx], source.counts[row_idx] - 1
        ),
        0,
    )
    target_idx = target.bounds[row_idx] + offset
    source_idx = source.bounds[row_idx] + source_offset

    is_comparable = ((source.counts > 0) & (source_id != doc_id))[row_idx]
    similarity = (
        is_comparable
        & (target.contents[target_idx] == source.contents[source_idx]).all(axis=1)
    ).astype(float)
    inexact_idx = np.flatnonzero(is_comparable & (similarity == 0))
    for chunk in np.split(
        inexact_idx, range(_PASSAGE_BATCH_SIZE, len(inexact_idx), _PASSAGE_BATCH_SIZE)
    ):
        similarity[chunk] = _jaccard(
            target.shingles[target_idx[chunk]], source.shingles[source_idx[chunk]]
        )
    is_match = is_comparable & (similarity >= rule.similarity)

    def build_results(
        kind: int,
        indices: np.ndarray,
        left_trim: np.ndarray | int,
        length: np.ndarray,
        scores: np.ndarray,
    ) -> pa.Table:
        start = first[row_idx[indices]] + offset[indices]
        return pa.table(
            {
                "key": batch["key"].take(row_idx[indices]),
                "start": pa.array(start + left_trim, pa.int32()),
                "end": pa.array(start + length, pa.int32()),
                "source_id": source_id[row_idx[indices]],
                "source_start": pa.array(
                    source_first[row_idx[indices]] + source_offset[indices] + left_trim,
                    pa.int32(),
                ),
                "similarity": scores,
                "kind": np.full(len(indices), kind, np.int8),
            }
        )

    def is_in_source(indices: np.ndarray) -> np.ndarray:
        return (
            target.shingles[target_idx[indices], :, None]
            == source.shingles[source_idx[indices], None, :]
        ).any(axis=2)

    run_first, run_last = find_run_bounds(is_match, row_idx)
    length = (
        run_last
        - run_first
        + rule.words
        - is_in_source(run_last)[:, ::-1].argmax(axis=1)
    )
    min_similarity = np.minimum.reduceat(np.where(is_match, similarity, 1), run_first)
    repeats = build_results(
        _REPEAT,
        run_first,
        is_in_source(run_first).argmax(axis=1),
        length,
        min_similarity,
    )
    passed = build_results(
        _PASSED, run_first, 0, run_last - run_first + 1, min_similarity
    )

    run_first, run_last = find_run_bounds(
        ~is_match & (source_id != doc_id)[row_idx], row_idx
    )
    failed = build_results(
        _FAILED, run_first, 0, run_last - run_first + 1, similarity[run_first]
    )

    is_thorough = batch["thorough"].to_numpy(zero_copy_only=False)
    run_first, run_last = find_run_bounds(
        ~is_match & is_thorough[row_idx], row_idx, target.contents[target_idx, 0]
    )
    failures = np.zeros(len(run_first), _FAILURE_DTYPE)
    start = first[row_idx[run_first]] + offset[run_first]
    failures["high"], failures["low"] = target.contents[target_idx[run_first]].T.view(
        np.int64
    )
    failures["id"], failures["content"] = (
        doc_id[row_idx[run_first]],
        batch["key"].field("content").to_numpy()[row_idx[run_first]],
    )
    failures["start"], failures["end"] = (
        start,
        start + run_last - run_first + rule.words,
    )
    return pa.concat_tables([repeats, passed, failed]), failures


class _Passages:
    """Sliding-window passages over excerpts, each with its ``shingles`` and their 128-bit hash in ``contents``.

    Excerpt e has ``counts[e]`` complete passages, starting at word ``bounds[e]``. Identical excerpts are hashed once.
    """

    def __init__(self, excerpts: pa.Array, rule: PassageRule):
        encoded = excerpts.dictionary_encode()
        words = split_words(encoded.dictionary, WHITE_SPACE)
        dict_indices = encoded.indices.to_numpy()
        shingles = shingle_hashes(words, rule)
        prefix_sums = np.pad(
            np.cumsum([shingles, mix64(shingles)], axis=1), ((0, 0), (1, 0))
        )
        self.bounds = words.bounds[dict_indices]
        self.counts = np.maximum(words.counts()[dict_indices] - rule.words + 1, 0)
        self.shingles = sliding_window_view(shingles, rule.shingles)
        self.contents = (
            prefix_sums[:, rule.shingles :] - prefix_sums[:, : -rule.shingles]
        ).T


def _jaccard(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the row-wise Jaccard similarity of two arrays, treating each row as a set."""

    def count_distinct(rows: np.ndarray) -> np.ndarray:
        rows = np.sort(rows, axis=1)
        return 1 + (rows[:, 1:] != rows[:, :-1]).sum(axis=1)

    union_size = count_distinct(np.hstack([left, right]))
    return (count_distinct(left) + count_distinct(right) - union_size) / union_size
