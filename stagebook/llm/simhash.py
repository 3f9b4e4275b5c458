"""SimHash near-duplicate detection: link documents whose fingerprints are within a small Hamming distance."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagebook.llm.arrays import (
    nearest_smaller,
    lengths_to_offsets,
    parent_indices,
    iter_slices,
)
from stagebook.llm.rows import (
    join_findings,
    deduplicate_by_group,
    row_key,
    store,
    sanitize_text,
)
from stagebook.llm.words import WHITE_SPACE, TokenizedTexts, split_words
from stagebook.operators.components import connected_components
from stagebook.operators.joins import join_aggregate, union_all
from stagebook.operators.ordering import get_group_limit

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_HASH_SEED = 42
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.int64)
_PAIRS_AT_ONCE = 1 << 16


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash as a bigint: a bit is 1 if it is set in over half the shingles' XXH64 hashes.

    Shingles are word n-grams, split on ASCII whitespace with A-Z lowercased. A text shorter than ``shingle_words``
    is a single shingle. Null texts and texts without words have fingerprint 0.
    """

    @F.arrow_udf("bigint")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for batch_slice in iter_slices(texts):
                yield pa.array(
                    _compute_fingerprints(
                        split_words(texts[batch_slice], WHITE_SPACE), shingle_words
                    )
                )

    return simhash(sanitize_text(text))


def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``group_size`` for each row.

    A group is a connected component of near duplicates, identified by its lowest id. Null and empty texts
    share fingerprint 0 and therefore a group. Duplicate rows are all returned and counted. ``component_id``
    is null only if every id in the group is null. Empty input produces no rows.
    """
    return _assign_groups(docs, shingle_words, max_distance).select(
        F.col("key.id").alias("doc_id"), "fingerprint", "component_id", "group_size"
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate by ``near_duplicate_groups``, keeping one full row with the lowest id per group."""
    duplicates = _assign_groups(docs, shingle_words, max_distance).where(
        F.col("group_size") > 1
    )
    return deduplicate_by_group(
        join_findings(docs, store(duplicates.select("key", "component").distinct())),
        F.col("component"),
    )


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    rows = store(
        docs.select(
            row_key().alias("key"),
            fingerprint(F.col("text"), shingle_words).alias("fingerprint"),
        )
    )
    fingerprints = store(
        rows.groupBy("fingerprint").agg(
            F.min("key.id").alias("lowest"), F.count("*").alias("copies")
        )
    )
    edges = store(link_fingerprints(fingerprints, max_distance))
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    components = connected_components(nodes, edges).select(
        F.col("node").alias("fingerprint"), "component"
    )
    members = store(fingerprints.join(components, "fingerprint"))
    totals = members.groupBy("component").agg(
        F.min("lowest").alias("lowest"), F.sum("copies").alias("copies")
    )
    exact_match_groups = fingerprints.where(F.col("copies") > 1).join(
        members, "fingerprint", "left_anti"
    )
    duplicate_groups = join_aggregate(
        members.select("fingerprint", "component"), totals, ["component"]
    ).unionByName(exact_match_groups.withColumn("component", F.col("fingerprint")))
    return join_aggregate(rows, duplicate_groups, ["fingerprint"], "left").select(
        "key",
        "fingerprint",
        "component",
        F.coalesce("lowest", "key.id").alias("component_id"),
        F.coalesce("copies", F.lit(1)).alias("group_size"),
    )


def link_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges ``a``, ``b`` with the same connectivity as all distinct fingerprint pairs within ``max_distance``.

    Each task self-joins its buckets using a binary trie and returns a spanning forest of the matching pairs,
    so a dense cluster needs only one edge per member.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["members"].flatten().to_numpy()
            offsets = lengths_to_offsets(batch["members"].value_lengths().to_numpy())
            root = np.arange(len(values))
            for left, right in find_close_pairs(
                values.view(np.uint64), offsets, max_distance
            ):
                _union_components(root, left, right)
            non_roots = np.flatnonzero(root != np.arange(len(values)))
            yield pa.record_batch(
                {"a": values[non_roots], "b": values[root[non_roots]]}
            )

    members = F.sort_array(F.collect_list("fingerprint")).alias("members")
    buckets = _buckets(fingerprints, max_distance).groupBy("mask", "bits").agg(members)
    return (
        buckets.where(F.size("members") > 1)
        .select("members")
        .mapInArrow(build_edges, "a bigint, b bigint")
    )


def _buckets(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Assign fingerprints to bounded-size buckets so that every pair within ``max_distance`` shares at least one.

    A bucket's members have the same ``bits`` under its ``mask``. If the remaining bits are split into
    ``max_distance + 1`` blocks, every such pair matches on a whole block (pigeonhole principle).
    Oversized buckets are split again this way, until too few bits remain for them to be large.
    """
    n_blocks = max_distance + 1
    bucket_key = ["mask", "bits"]
    pending = fingerprints.select("fingerprint", F.lit(0).cast("bigint").alias("mask"))
    bucketed_dfs = []
    masks = F.lit(
        [
            _to_signed_int64(sum(1 << bit for bit in range(block, 64, n_blocks)))
            for block in range(n_blocks)
        ]
    )
    while True:
        rows = pending.select(
            "fingerprint", F.explode(masks.cast("array<bigint>")).alias("mask")
        )
        rows = store(rows.distinct()) if bucketed_dfs else rows
        rows = rows.withColumn("bits", F.col("fingerprint").bitwiseAND(F.col("mask")))
        needs_split = (F.col("count") > get_group_limit(rows)) & (
            F.bit_count("mask") <= 64 - n_blocks
        )
        oversized = store(
            rows.groupBy(*bucket_key).count().where(needs_split).select(*bucket_key)
        )
        if oversized.isEmpty():
            return union_all([*bucketed_dfs, rows]).distinct() if bucketed_dfs else rows
        bucketed_dfs.append(join_aggregate(rows, oversized, bucket_key, "left_anti"))
        pending = join_aggregate(rows, oversized, bucket_key, "left_semi")
        masks = _extend_mask(F.col("mask"), n_blocks)


def _to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def _extend_mask(mask: Column, n_blocks: int) -> Column:
    """Split the mask's unset bits into ``n_blocks`` blocks and return one extended mask per block."""
    single_bits = F.lit([_to_signed_int64(1 << bit) for bit in range(64)]).cast(
        "array<bigint>"
    )
    unset_bits = F.filter(single_bits, lambda bit: mask.bitwiseAND(bit) == 0)

    def add_block(block: int) -> Column:
        block_bits = F.filter(unset_bits, lambda _, index: index % n_blocks == block)
        return F.aggregate(block_bits, mask, lambda acc, bit: acc.bitwiseOR(bit))

    return F.array(*map(add_block, range(n_blocks)))


def find_close_pairs(
    values: np.ndarray, offsets: np.ndarray, budget: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of all pairs within Hamming distance ``budget`` in each segment of sorted distinct values.

    Each segment is indexed as a path-compressed binary trie. Nodes are traversed in pairs, starting from the two
    children of every branch, and a pair is pruned once its prefixes differ in more than ``budget`` bits.
    """
    depth, prefix, children, branches = _build_tries(values, offsets)
    stack = [(children[0, branches], children[1, branches])]
    while stack:
        a, b = stack.pop()
        if len(a) > _PAIRS_AT_ONCE:
            stack += zip(np.array_split(a, 2), np.array_split(b, 2))
        elif len(a):
            min_depth = np.minimum(depth[a], depth[b])
            is_close = (
                np.bitwise_count(
                    (prefix[a] ^ prefix[b]) >> (64 - min_depth).astype(np.uint64)
                )
                <= budget
            )
            is_match = is_close & (min_depth == 64)
            should_expand = is_close & (min_depth < 64)
            yield a[is_match], b[is_match]
            a, b = a[should_expand], b[should_expand]
            shallower = np.where(depth[a] <= depth[b], a, b)
            stack.append(
                (children[:, shallower].ravel(), np.tile(a + b - shallower, 2))
            )


def _build_tries(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each node's depth in bits, a value from its subtree and its two children, plus the branch node indices.

    With n values, node i is the leaf for value i, and node n + i is the branch separating it from value i - 1.
    """
    n_values = len(values)
    diff_bits = values ^ np.roll(values, 1)
    for shift in (1, 2, 4, 8, 16, 32):
        diff_bits |= diff_bits >> shift
    prefix_lengths = np.append(
        64 - np.bitwise_count(diff_bits).astype(np.int8), np.int8(-1)
    )
    prefix_lengths[offsets] = -1
    splits = np.flatnonzero(prefix_lengths >= 0)
    before, after = (side[splits] for side in nearest_smaller(prefix_lengths))

    # A node's parent is the deeper of the two branches that bound its value range.
    leaves = np.arange(n_values)
    nodes = np.append(leaves, n_values + splits)
    left = np.append(leaves, before)
    right = np.append(leaves + 1, after)
    is_right_child = prefix_lengths[left] > prefix_lengths[right]
    children = np.zeros((2, 2 * n_values + 1), np.int64)
    children[
        is_right_child.astype(int), n_values + np.where(is_right_child, left, right)
    ] = nodes
    return (
        np.append(np.full(n_values, 64, np.int8), prefix_lengths),
        np.tile(values, 2),
        children,
        n_values + splits,
    )


def _union_components(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge each pair's union-find trees in place, compressing paths so every index points to its root."""
    while (root[left] != root[right]).any():
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root != root[root]).any():
            root[:] = root[root]


def _compute_fingerprints(words: TokenizedTexts, shingle_words: int) -> np.ndarray:
    n_shingles, first_word, length = words.windows(shingle_words)
    byte_slices = map(
        slice,
        words.starts[first_word].tolist(),
        (words.starts[first_word + length] - 1).tolist(),
    )
    digests = map(
        xxhash.xxh64_intdigest,
        map(words.data.__getitem__, byte_slices),
        repeat(_HASH_SEED),
    )
    hash_bytes = (
        np.fromiter(digests, "<u8", len(first_word)).view(np.uint8).reshape(-1, 8)
    )
    bin_offsets = 256 * parent_indices(n_shingles)
    histograms = (
        np.bincount(bin_offsets + column, minlength=256 * len(n_shingles)).reshape(
            -1, 256
        )
        for column in hash_bytes.T
    )
    bit_counts = np.hstack([histogram @ _BYTE_TO_BITS for histogram in histograms])
    return (
        np.packbits(2 * bit_counts > n_shingles[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )
