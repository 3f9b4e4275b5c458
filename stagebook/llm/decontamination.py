"""Detect and remove benchmark contamination in a corpus.

Texts are tokenized into words: runs of ASCII letters, digits and non-ASCII characters, with A-Z
lowercased. Every n-gram of ``window`` words in a benchmark item is hashed into a broadcast index.
The corpus is scanned without a shuffle, and each hash match is verified against the item's words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagebook.llm.arrays import parent_indices, iter_slices
from stagebook.llm.rows import join_findings, row_key, store, sanitize_text, unpack_row
from stagebook.llm.spans import SPANS_TYPE, remove_spans, merge_spans, count_span_words
from stagebook.llm.words import (
    NON_ALPHANUMERIC,
    TokenizedTexts,
    ngram_hashes,
    split_words,
)
from stagebook.operators.joins import union_all
from stagebook.operators.ordering import with_running_columns

WINDOW_WORDS = 10
BROADCAST_BYTES = 16 << 20

_SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32())])
_LEAKS = pa.struct(
    [
        ("n_words", pa.int64()),
        ("spans", pa.list_(_SPAN)),
        ("item_ids", pa.list_(pa.string())),
    ]
)


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Add ``n_words``, the contaminated word ``spans``, their word count ``n_hit`` and the matched ``item_ids``.

    ``benchmark`` has ``item_id`` and ``text`` columns. An item shorter than ``window`` is a single window, and
    an item with no words matches nothing. ``item_ids`` are sorted, distinct strings; a null id becomes the
    empty string. Null text has no words. All rows are returned, including duplicates, and an empty benchmark
    produces no matches.

    Each broadcast holds at most ``broadcast_bytes`` of benchmark text plus one item. A larger benchmark is
    split into shards of that size and the corpus is scanned once per shard, which gives the same result.
    """
    spans = F.col("leaks.spans")
    return unpack_row(
        _scan_documents(docs, benchmark, window, broadcast_bytes),
        n_words=F.col("leaks.n_words"),
        spans=spans,
        n_hit=count_span_words(spans),
        item_ids=F.col("leaks.item_ids"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return the rows where ``mark_contamination`` finds no match, unchanged. Null and empty texts are kept."""
    return unpack_row(
        _scan_documents(docs, benchmark, window, broadcast_bytes).where(
            F.size("leaks.spans") == 0
        )
    )


def remove_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return all rows with the spans found by ``mark_contamination`` removed from their text. Null text stays null."""
    text = remove_spans(F.col("row.text"), F.col("leaks.spans"), NON_ALPHANUMERIC)
    return unpack_row(
        _scan_documents(docs, benchmark, window, broadcast_bytes), text=text
    )


def _scan_documents(
    docs: DataFrame, benchmark: DataFrame, window: int, broadcast_bytes: int
) -> DataFrame:
    """Return each document as a ``row`` struct, with its benchmark matches in ``leaks``."""
    shards = _shard_benchmark(benchmark, broadcast_bytes)
    if len(shards) == 1:
        return docs.select(
            F.struct("*").alias("row"),
            _find_shard_leaks(sanitize_text(), shards[0], window).alias("leaks"),
        )

    def scan_shard(shard: DataFrame) -> DataFrame:
        scanned = docs.select(
            row_key().alias("key"),
            _find_shard_leaks(sanitize_text(), shard, window).alias("found"),
        )
        return store(scanned.where(F.size("found.spans") > 0))

    other_matches = (
        union_all(map(scan_shard, shards[1:]))
        .groupBy("key")
        .agg(F.collect_set("found").alias("others"))
    )
    first_matches = _find_shard_leaks(sanitize_text("row.text"), shards[0], window)
    combined = join_findings(docs, other_matches).select(
        "row",
        F.array_append(F.coalesce("others", F.array()), first_matches).alias("found"),
    )
    leaks = F.struct(
        F.col("found")[0]["n_words"].alias("n_words"),
        merge_spans(F.flatten("found.spans")).alias("spans"),
        F.sort_array(F.array_distinct(F.flatten("found.item_ids"))).alias("item_ids"),
    )
    return combined.select("row", leaks.alias("leaks"))


def _shard_benchmark(benchmark: DataFrame, max_bytes: int) -> list[DataFrame]:
    items = benchmark.select(
        sanitize_text(F.col("item_id").cast("string")).alias("item_id"),
        sanitize_text().alias("text"),
    )
    item_bytes = F.octet_length("item_id").cast("bigint") + F.octet_length("text") + 16
    total_bytes = items.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= max_bytes:
        return [items]
    with_offsets = store(
        with_running_columns(
            items, [], ["item_id", "text"], split=True, sums={"end": item_bytes}
        )
    )
    shard_id = F.floor((F.col("end") - 1) / max_bytes)
    return [
        with_offsets.where(shard_id == i).drop("end")
        for i in range(-(-total_bytes // max_bytes))
    ]


class _WindowIndex(NamedTuple):
    """Index of benchmark item windows, sorted by hash.

    Window i is ``text[starts[i]:ends[i]]`` and belongs to ``item_ids[items[i]]``. ``occupied`` is a prefilter
    indexed by a hash's leading bits, which lets most probes skip the binary search.
    """

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    items: np.ndarray
    occupied: np.ndarray
    sizes: list[int]
    item_ids: list[str]
    text: bytes

    def probe(self, hashes: np.ndarray) -> np.ndarray:
        """Return the positions in ``hashes`` whose values are present in the index."""
        candidates = np.flatnonzero(
            self.occupied[_leading_bits(hashes, len(self.occupied))]
        )
        positions = np.minimum(
            np.searchsorted(self.hashes, hashes[candidates]), len(self.hashes) - 1
        )
        return candidates[self.hashes[positions] == hashes[candidates]]

    def items_with(self, ngram: bytes, ngram_hash: np.uint64) -> set[str]:
        """Return the ids of items with this exact window, comparing text to rule out hash collisions."""
        candidates = range(
            self.hashes.searchsorted(ngram_hash),
            self.hashes.searchsorted(ngram_hash, "right"),
        )
        return {
            self.item_ids[self.items[i]]
            for i in candidates
            if self.text[self.starts[i] : self.ends[i]] == ngram
        }


def _leading_bits(hashes: np.ndarray, slots: int) -> np.ndarray:
    return (hashes >> (65 - slots.bit_length())).view(np.int64)


def _build_window_index(items: pa.Table, window: int) -> _WindowIndex:
    words = split_words(items["text"].combine_chunks(), NON_ALPHANUMERIC)
    window_counts, window_starts, lengths = words.windows(window)
    word_hashes = words.hashes()
    sizes = np.unique(lengths).tolist()
    hashes = np.empty(len(window_starts), np.uint64)
    for size in sizes:
        hashes[lengths == size] = ngram_hashes(word_hashes, size)[
            window_starts[lengths == size]
        ]
    occupied = np.zeros(1 << max(18, (4 * len(hashes)).bit_length()), bool)
    occupied[_leading_bits(hashes, len(occupied))] = True
    order = np.argsort(hashes)
    columns = (
        words.starts[window_starts],
        words.starts[window_starts + lengths],
        parent_indices(window_counts),
    )
    starts, ends, item_indices = (column[order].astype(np.uint32) for column in columns)
    return _WindowIndex(
        hashes[order],
        starts,
        ends,
        item_indices,
        occupied,
        sizes,
        items["item_id"].to_pylist(),
        words.data,
    )


def _find_shard_leaks(text: Column, items: DataFrame, window: int) -> Column:
    """Return a struct column of the matches between ``text`` and one benchmark shard."""
    broadcast_index = items.sparkSession.sparkContext.broadcast(
        tuple(_build_window_index(items.toArrow(), window))
    )

    @F.arrow_udf(
        f"struct<n_words: bigint, spans: {SPANS_TYPE}, item_ids: array<string>>"
    )
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = _WindowIndex(*broadcast_index.value)
        for texts in batches:
            for chunk in iter_slices(texts):
                yield _match_windows(split_words(texts[chunk], NON_ALPHANUMERIC), index)

    # The UDF is deterministic, but marking it nondeterministic stops the optimizer from evaluating it per reference.
    return scan.asNondeterministic()(text)


def _match_windows(words: TokenizedTexts, index: _WindowIndex) -> pa.Array:
    word_hashes, items_by_ngram = words.hashes(), {}
    is_contaminated = np.zeros(len(word_hashes), bool)
    ngrams_by_text = {}
    for size in index.sizes:
        hashes = ngram_hashes(word_hashes, size)
        match_starts = index.probe(hashes)
        text_indices = np.searchsorted(words.bounds, match_starts, "right") - 1
        in_bounds = match_starts + size <= words.bounds[text_indices + 1]
        for text_index, start in zip(
            text_indices[in_bounds].tolist(), match_starts[in_bounds].tolist()
        ):
            ngram = words.data[words.starts[start] : words.starts[start + size]]
            if ngram not in items_by_ngram:
                items_by_ngram[ngram] = index.items_with(ngram, hashes[start])
            if items_by_ngram[ngram]:
                is_contaminated[start : start + size] = True
                ngrams_by_text.setdefault(text_index, set()).add(ngram)

    leaks = [(count, [], []) for count in words.counts().tolist()]
    for text_index, ngrams in ngrams_by_text.items():
        span_bounds = np.flatnonzero(
            np.diff(
                is_contaminated[
                    words.bounds[text_index] : words.bounds[text_index + 1]
                ],
                prepend=False,
                append=False,
            )
        )
        _, spans, item_ids = leaks[text_index]
        spans += map(tuple, span_bounds.reshape(-1, 2).tolist())
        item_ids += sorted(set().union(*map(items_by_ngram.get, ngrams)))
    return pa.array(leaks, _LEAKS)
