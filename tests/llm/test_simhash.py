"""Test SimHash grouping against a bit-by-bit reference implementation and brute-force pairwise comparison."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pytest
import xxhash

from stagebook.llm import queries, simhash
from stagebook.llm.simhash import (
    find_close_pairs,
    drop_near_duplicates,
    link_fingerprints,
)
from stagebook.operators.ordering import GROUP_LIMIT_SETTING
from stagebook.session import temporary_settings
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    lower_ascii,
    read_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import bag

DOCS = [
    *EDGE_CASE_DOCUMENTS,
    (40, f"{LONG_TEXT} and more"),
    (41, "Two WORDS"),
    (42, "two\nwords"),
]


def compute_reference_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))
    shingles = [
        " ".join(words[i : i + 3])
        for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_pairs_within_distance(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(sorted(fingerprints), 2)
        if (a ^ b).bit_count() <= max_distance
    ]


def generate_clustered_fingerprints(
    seed, num_random_centres, num_samples, max_distance
):
    """Generate fingerprints within Hamming distance ``max_distance`` of an all-zeros, all-ones or random centre."""
    rng = Random(seed)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(num_random_centres))]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, max_distance)))
        for _ in range(num_samples)
    )
    return {rng.choice(centres) ^ mask for mask in flip_masks}


@pytest.mark.parametrize("budget", [0, 1, 3, 7])
def test_trie_join_matches_brute_force_within_each_run(budget, monkeypatch):
    monkeypatch.setattr(simhash, "_PAIRS_AT_ONCE", 500)
    runs = [
        sorted(generate_clustered_fingerprints(seed, 2, size, 5))
        for seed, size in enumerate([400, 1, 2, 150])
    ]
    fingerprints = np.array([value for run in runs for value in run], np.uint64)
    index_batches = find_close_pairs(
        fingerprints, np.cumsum([0, *map(len, runs)]), budget
    )
    pairs = [
        sorted(pair)
        for a, b in index_batches
        for pair in zip(fingerprints[a].tolist(), fingerprints[b].tolist())
    ]
    assert bag(pairs) == bag(
        pair for run in runs for pair in find_pairs_within_distance(run, budget)
    )


def test_splitting_oversized_buckets_preserves_connected_components(spark):
    fingerprints = generate_clustered_fingerprints(7, 1, 900, 5)
    df = spark.createDataFrame(
        [(value - (value >> 63 << 64),) for value in fingerprints], "fingerprint bigint"
    )
    with temporary_settings(spark, {GROUP_LIMIT_SETTING: "70"}):
        max_bucket_size = (
            simhash._buckets(df, 3)
            .groupBy("mask", "bits")
            .count()
            .agg({"count": "max"})
            .first()[0]
        )
        edges = [(a % 2**64, b % 2**64) for a, b in link_fingerprints(df, 3).collect()]
    assert max_bucket_size <= 70
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, 3)
    )


def test_query_matches_all_pairs_reference(spark, sample_dir, tmp_path):
    for data_dir in (
        sample_dir,
        write_corpus(tmp_path / "odd", DOCS),
        write_corpus(tmp_path, []),
    ):
        doc_fingerprints = [
            (doc_id, compute_reference_simhash(text))
            for doc_id, text in read_rows(data_dir, "documents", "doc_id", "text")
        ]
        fingerprints = {value for _, value in doc_fingerprints}
        components = find_connected_components(
            fingerprints, find_pairs_within_distance(fingerprints, 3)
        )
        member_ids = {
            value: [
                doc_id
                for doc_id, other in doc_fingerprints
                if other in components[value]
            ]
            for value in fingerprints
        }
        expected = [
            (
                doc_id,
                f"{value:016x}",
                min(set(member_ids[value]) - {None}),
                len(member_ids[value]),
            )
            for doc_id, value in doc_fingerprints
        ]
        assert bag(queries.near_duplicates(spark, data_dir)) == bag(expected)


def test_dedup_keeps_one_complete_row_per_group(spark):
    rows = drop_near_duplicates(
        with_conflicting_columns(create_documents_df(spark, DOCS))
    ).collect()
    assert sorted(row.doc_id for row in rows) == [
        -(2**63),
        1,
        4,
        5,
        6,
        6,
        41,
        2**63 - 1,
    ]
    assert bag(row[:2] for row in rows) <= bag(DOCS)
    assert_conflicting_columns_preserved(rows)
