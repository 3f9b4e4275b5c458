"""Byte-level BPE using a merge rank table in ``.tiktoken`` format. Encoding and decoding require no shuffle."""

from __future__ import annotations

import base64
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagebook.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    run_starts,
    iter_slices,
)
from stagebook.llm.rows import sanitize_text
from stagebook.sources.folders import Location

# Pre-tokens: English contractions, runs of letters, digits or symbols with an optional leading space, and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_NONE = -1
_MEMO_BYTES = 128 << 20
_MEMO_ENTRY_BYTES = 150
_DECODE_BATCH_SIZE = 256


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Read a token-to-rank mapping from a file with one base64-encoded token and its rank per line."""
    lines = map(str.split, Location(spark, path).read_text().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


def encode(
    docs: DataFrame, ranks: Mapping[bytes, int], *, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Add ``ids``, the token ids of the full text, encoding each match of ``pattern`` independently.

    No special tokens are used. Null or empty text produces an empty array. Each input row produces one output
    row, regardless of its id. Encoding time is roughly linear in pre-token length.
    """
    broadcast_ranks = _broadcast_ranks(docs, ranks)

    @F.arrow_udf("array<int>")
    def byte_pair_encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return Encoder(broadcast_ranks.value, pattern).encode_batches(batches)

    # The UDF is deterministic, but marking it nondeterministic stops the optimizer from evaluating it per reference.
    return docs.withColumn(
        "ids", byte_pair_encode.asNondeterministic()(sanitize_text())
    )


def decode(encoded: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode ``ids`` into a binary ``decoded`` column. Null decodes to empty bytes; an unknown id raises an error."""
    broadcast_ranks = _broadcast_ranks(encoded, ranks)

    @F.arrow_udf("binary")
    def byte_pair_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = _tokens_by_id(broadcast_ranks.value)
        for batch in batches:
            for start in range(0, len(batch), _DECODE_BATCH_SIZE):
                yield _decode(batch[start : start + _DECODE_BATCH_SIZE], tokens)

    return encoded.withColumn("decoded", byte_pair_decode("ids"))


def round_trip(
    docs: DataFrame, ranks: Mapping[bytes, int], *, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Encode and decode each row in a single Python worker, returning ``doc_id``, ``ids`` and audit columns.

    The audit columns are ``n_tokens`` and SHA-256 checksums of the comma-separated decimal ids and the decoded bytes.
    """
    broadcast_ranks = _broadcast_ranks(docs, ranks)

    @F.arrow_udf("struct<ids: array<int>, decoded: binary>")
    def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = _tokens_by_id(broadcast_ranks.value)
        for ids in Encoder(broadcast_ranks.value, pattern).encode_batches(batches):
            yield pa.StructArray.from_arrays(
                [ids, _decode(ids, tokens)], ["ids", "decoded"]
            )

    return docs.select(
        "doc_id", encode_and_decode.asNondeterministic()(sanitize_text()).alias("coded")
    ).select(
        "doc_id",
        F.size("coded.ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("coded.ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
        "coded.ids",
    )


def _broadcast_ranks(
    df: DataFrame, ranks: Mapping[bytes, int]
) -> Broadcast[dict[bytes, int]]:
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("the ranks must have a token for every single byte")
    return df.sparkSession.sparkContext.broadcast(dict(ranks))


def _tokens_by_id(ranks: Mapping[bytes, int]) -> pa.Array:
    tokens = {rank: token for token, rank in ranks.items()}
    return pa.array(map(tokens.get, range(max(tokens) + 1)), pa.large_binary())


def _decode(ids: pa.ListArray, tokens: pa.Array) -> pa.Array:
    token_bytes = tokens.take(ids.flatten())
    if token_bytes.null_count:
        raise IndexError("an id is not in the vocabulary")
    data, offsets = flatten_bytes(token_bytes)
    return to_binary_array(
        data, offsets[lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())]
    )


class RankQueue:
    """Bucket queue of positions by merge rank. A hierarchical bitmap of 64-bit words tracks non-empty buckets."""

    def __init__(self, n_ranks: int):
        self._buckets: dict[int, list[int]] = defaultdict(list)
        self._levels = [[0] * -(-n_ranks // 64)]
        while len(self._levels[-1]) > 1:
            self._levels.append([0] * -(-len(self._levels[-1]) // 64))
        self._lowest = 0

    def bucket(self, rank: int) -> list[int]:
        """Return the bucket for ``rank`` and mark it non-empty. The caller is expected to append to it."""
        positions = self._buckets[rank]
        if not positions:
            self._lowest = min(self._lowest, rank)
            for level in self._levels:
                level[rank >> 6] |= 1 << (rank & 63)
                rank >>= 6
        return positions

    def drain(self) -> Iterator[tuple[int, int]]:
        """Pop every (rank, position) by lowest rank, then leftmost position, including entries added meanwhile."""
        sorted_lengths: dict[int, int] = {}
        while self._levels[-1][0]:
            self._lowest = rank = self._find_first_set()
            positions = self._buckets[rank]
            if sorted_lengths.pop(rank, 0) != len(positions):
                positions.sort(reverse=True)
            while positions and self._lowest == rank:
                yield rank, positions.pop()
            if positions:
                sorted_lengths[rank] = len(positions)
            else:
                self._clear(rank)

    def _find_first_set(self) -> int:
        index = 0
        for level in reversed(self._levels):
            word = level[index]
            index = (index << 6) + (word & -word).bit_length() - 1
        return index

    def _clear(self, rank: int) -> None:
        for level in self._levels:
            level[rank >> 6] &= ~(1 << (rank & 63))
            rank >>= 6
            if level[rank]:
                return


class Encoder:
    """Per-task BPE encoder that caches the ids of each pre-token, up to a fixed memory limit."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        self._ranks = ranks
        self._pattern = regex.compile(pattern)
        self._queue = RankQueue(max(ranks.values()) + 1)
        self._byte_ranks = np.array([ranks[bytes([byte])] for byte in range(256)])
        self._pair_ranks = np.full((256, 256), _NONE)
        for token, rank in ranks.items():
            if len(token) == 2:
                self._pair_ranks[token[0], token[1]] = rank
        self._memo: dict[str, bytes] = {}
        self._memo_bytes = 0

    def encode_batches(self, batches: Iterable[pa.Array]) -> Iterator[pa.ListArray]:
        return (
            self.encode(texts[chunk].to_pylist())
            for texts in batches
            for chunk in iter_slices(texts)
        )

    def encode(self, texts: Sequence[str]) -> pa.ListArray:
        if self._memo_bytes > _MEMO_BYTES:
            self._memo, self._memo_bytes = {}, 0
        pretokenized = [self._pattern.findall(text, concurrent=False) for text in texts]
        if uncached := set(chain.from_iterable(pretokenized)).difference(self._memo):
            pretokens = [pretoken.encode() for pretoken in uncached]
            self._memo.update(zip(uncached, self._merge(pretokens)))
            self._memo_bytes += _MEMO_ENTRY_BYTES * len(pretokens) + 5 * sum(
                map(len, pretokens)
            )
        packed = pa.array(
            [
                b"".join(map(self._memo.__getitem__, pretokens))
                for pretokens in pretokenized
            ],
            pa.large_binary(),
        )
        data, offsets = flatten_bytes(packed)
        return pa.ListArray.from_arrays(
            pa.array(offsets // 4, pa.int32()), data.view("<i4")
        )

    def _merge(self, pretokens: Sequence[bytes]) -> list[bytes]:
        """Apply BPE merges and return each pre-token's ids, packed as 32-bit integers.

        The pre-tokens are concatenated into one linked list, with each token indexed by its starting byte offset.
        ``pair_ranks`` holds the rank of merging each token with the next. Queue entries with any other rank are stale.
        """
        data = b"".join(pretokens)
        offsets = lengths_to_offsets(np.fromiter(map(len, pretokens), np.int64))
        token_ids, pair_ranks, is_boundary = self._single_bytes(
            pretokens, np.frombuffer(data, np.uint8), offsets
        )
        next_pos = list(range(1, len(data) + 1))
        prev_pos = list(range(-1, len(data)))
        get_rank = self._ranks.get
        get_bucket = self._queue.bucket
        for rank, left in self._queue.drain():
            if pair_ranks[left] != rank:
                continue
            right = next_pos[left]
            next_pos[left] = end = next_pos[right]
            prev_pos[end], token_ids[left] = left, rank
            token_ids[right] = pair_ranks[right] = _NONE
            pair_ranks[left] = next_rank = (
                _NONE
                if is_boundary[end]
                else get_rank(data[left : next_pos[end]], _NONE)
            )
            if next_rank != _NONE:
                get_bucket(next_rank).append(left)
            if not is_boundary[left]:
                previous = prev_pos[left]
                pair_ranks[previous] = prev_rank = get_rank(data[previous:end], _NONE)
                if prev_rank != _NONE:
                    get_bucket(prev_rank).append(previous)
        ids = np.array(token_ids, "<i4")
        return to_binary_array(
            ids[ids != _NONE], lengths_to_offsets(ids != _NONE)[offsets]
        ).to_pylist()

    def _single_bytes(
        self, pretokens: Sequence[bytes], data: np.ndarray, offsets: np.ndarray
    ) -> tuple[list[int], list[int], bytes]:
        """Enqueue all mergeable byte pairs and return each position's token id, pair rank and pre-token boundary flag.

        A pre-token that is already in the vocabulary is initialized as a single token.
        """
        pretoken_ids = np.array(
            [self._ranks.get(pretoken, _NONE) for pretoken in pretokens]
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        in_vocab = np.repeat(pretoken_ids != _NONE, np.diff(offsets))
        token_ids = np.where(in_vocab, _NONE, self._byte_ranks[data])
        token_ids[offsets[:-1][pretoken_ids != _NONE]] = pretoken_ids[
            pretoken_ids != _NONE
        ]
        pair_ranks = np.where(
            in_vocab | is_boundary[1:], _NONE, self._pair_ranks[data, np.roll(data, -1)]
        )
        order = np.argsort(pair_ranks, kind="stable")
        group_starts = run_starts(pair_ranks[order])
        for rank, positions in zip(
            pair_ranks[order[group_starts]].tolist(), np.split(order, group_starts[1:])
        ):
            if rank != _NONE:
                self._queue.bucket(rank).extend(positions.tolist())
        return token_ids.tolist(), pair_ranks.tolist(), is_boundary.tobytes()
