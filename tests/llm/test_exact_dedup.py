"""Test the cuckoo filter, and the exact deduplication and digest index built on it."""

import hashlib

import pyarrow as pa
import pytest

from stagebook.llm import exact_dedup, queries
from stagebook.llm.cuckoo import CuckooFilter
from stagebook.llm.exact_dedup import (
    DigestIndex,
    drop_exact_duplicates,
    duplicate_groups,
)
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_conflicting_columns_preserved,
    assert_matches_corpus_sql,
    create_documents_df,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import bag, get_reference_sql

WHITESPACE_VARIANTS = [
    (30, "a b"),
    (29, "a \t\r\n b"),
    (31, "a\x0bb"),
    (32, "a b "),
    (33, "A b"),
    (34, "a\u00a0b"),
]


def compute_digests(numbers):
    return [hashlib.sha256(str(number).encode()).digest() for number in numbers]


def test_filter_has_no_false_negatives_and_few_false_positives():
    inserted = compute_digests(range(5000))
    cuckoo_filter = CuckooFilter(bytes(CuckooFilter.of(inserted)))
    assert (
        sum(digest in cuckoo_filter for digest in compute_digests(range(5000, 45_000)))
        < 20
    )
    for digest in inserted[::2]:
        cuckoo_filter.remove(digest)
    assert all(digest in cuckoo_filter for digest in inserted[1::2])
    assert sum(digest in cuckoo_filter for digest in inserted[::2]) < 5


def test_filter_overflows_only_near_capacity():
    cuckoo_filter = CuckooFilter.of([], buckets=256)
    num_inserted = next(
        i
        for i, digest in enumerate(compute_digests(range(2000)))
        if not cuckoo_filter.add(digest)
    )
    assert 0.9 * 1024 < num_inserted <= 1024
    with pytest.raises(KeyError):
        CuckooFilter().remove(compute_digests([1])[0])


def test_digests_with_colliding_fingerprints_are_removed_individually():
    first, second = bytes(10) + b"1", bytes(10) + b"2"
    cuckoo_filter = CuckooFilter.of([first, second])
    cuckoo_filter.remove(first)
    assert second in cuckoo_filter


def test_no_duplicates_are_missed_while_filter_grows():
    digests = compute_digests([*range(3000), *range(0, 3000, 7)])
    (hits,) = exact_dedup._find_seen_digests(
        iter([pa.record_batch({"digest": digests, "copies": [1] * len(digests)})])
    )
    assert set(hits["digest"].to_pylist()) >= set(digests[3000:])
    assert len(hits) < len(digests[3000:]) + 10


def test_query_matches_reference_sql(spark, sample_dir, tmp_path):
    query = queries.exact_duplicates
    for data_dir in (
        sample_dir,
        write_corpus(tmp_path / "odd", EDGE_CASE_DOCUMENTS + WHITESPACE_VARIANTS),
        write_corpus(tmp_path, []),
    ):
        assert_matches_corpus_sql(
            query(spark, data_dir), data_dir, get_reference_sql(query)
        )


def test_dedup_keeps_one_complete_row_per_text(spark, as_if_huge):
    duplicates = [(doc_id, "much copied") for doc_id in range(100, 160)]
    rows = drop_exact_duplicates(
        with_conflicting_columns(
            create_documents_df(
                spark, EDGE_CASE_DOCUMENTS + WHITESPACE_VARIANTS + duplicates
            )
        )
    ).collect()
    assert sorted(row.doc_id for row in rows) == [
        -(2**63),
        1,
        3,
        4,
        5,
        6,
        6,
        29,
        32,
        33,
        34,
        100,
        2**63 - 1,
    ]
    assert bag(row[:2] for row in rows) <= bag(
        EDGE_CASE_DOCUMENTS + WHITESPACE_VARIANTS + duplicates
    )
    assert_conflicting_columns_preserved(rows)


def test_digest_collisions_are_resolved_by_comparing_content(spark, monkeypatch):
    original_digest = exact_dedup._digest
    monkeypatch.setattr(
        exact_dedup, "_digest", lambda text: original_digest(text.substr(1, 1))
    )
    groups_df = duplicate_groups(
        create_documents_df(spark, [(1, "ab"), (2, "ac"), (3, "ab")])
    ).drop("digest")
    assert bag(groups_df) == bag([(1, 1, 2), (2, 2, 1), (3, 1, 2)])


def test_index_supports_inserts_deletes_and_resizing(spark, tmp_path):
    batch_df = create_documents_df(
        spark, [(1, "one"), (2, "one"), (3, "three"), (4, None)]
    )
    initial_index = DigestIndex.empty(spark, shards=2).insert(batch_df)
    resized_index = initial_index.insert(
        create_documents_df(
            spark,
            [(doc_id, f"text {doc_id}") for doc_id in range(10, 400)] + [(0, "three")],
        )
    )
    assert all(
        len(row.slots) > len(initial_index.filters.first().slots)
        for row in resized_index.filters.collect()
    )
    resized_index.delete(
        create_documents_df(spark, [(1, None), (4, None), (10, None), (999, None)])
    ).save(str(tmp_path / "index"))

    index = DigestIndex.load(spark, str(tmp_path / "index"))
    probe_df = create_documents_df(
        spark, enumerate(["one", "three", "", "text 10", "text \n 399", "new"])
    )
    assert bag(index.matches(probe_df)) == bag([(0, 2), (1, 0), (4, 399)])
    num_fingerprints = sum(
        slot != 0
        for row in index.filters.collect()
        for slot in memoryview(row.slots).cast("H")
    )
    assert num_fingerprints == index.content.select("digest").distinct().count() == 391
