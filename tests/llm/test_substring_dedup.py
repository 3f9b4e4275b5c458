"""Test compact windows against a recursive Cartesian tree, and substring deduplication on synthetic and sample data."""

import re
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stagebook.llm import passage_search, queries, substring_dedup
from stagebook.llm.compact_windows import band_segments, compact_windows
from stagebook.llm.rows import select_id_and_text
from stagebook.llm.substring_dedup import (
    STANDARD_RULE,
    PassageRule,
    remove_repeats,
    find_repeats,
    mark_repeats,
)
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    lower_ascii,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from tests.support import bag


def list_subtrees(hashes, left, right, min_width):
    if right - left + 1 < min_width:
        return []
    root = hashes.index(min(hashes[left : right + 1]), left)
    return [
        *list_subtrees(hashes, left, root - 1, min_width),
        (left, root, right),
        *list_subtrees(hashes, root + 1, right, min_width),
    ]


def get_marked_word_positions(row):
    return {pos for span in row.spans for pos in range(*span)}


def replace_words(text, positions, tag):
    return " ".join(
        f"{tag}-{pos}" if pos in positions else word
        for pos, word in enumerate(text.split())
    )


def extract_passages(text, rule):
    """Return a (shingle list, shingle set, signature set) tuple for each passage."""
    words = text.split()
    shingles = [
        hash(tuple(words[pos : pos + rule.shingle_words])) for pos in range(len(words))
    ]
    windows = (
        shingles[pos : pos + rule.shingles]
        for pos in range(len(words) - rule.words + 1)
    )
    passages = [(window, set(window), set()) for window in windows]
    for band in substring_dedup._emit_segments(
        pa.record_batch({"doc_id": [0], "text": [text]}), rule
    ):
        for segment in band.to_pylist():
            for _, _, signatures in passages[segment["first"] :][
                : segment["further"] + 1
            ]:
                signatures.add(segment["signature"])
    return passages


def assert_matches_brute_force(results, rows, rule):
    """Assert that every passage matching an earlier one with a shared signature is marked, with no false positives."""
    passages = {row: extract_passages(row[1], rule) for row in rows}
    for (doc_id, text), doc_passages in passages.items():
        earlier_passages = [
            (source_id, *passage)
            for (source_id, _), source_passages in passages.items()
            if source_id < doc_id
            for passage in source_passages
        ]
        marked_positions, allowed_positions, source_ids = (
            get_marked_word_positions(results[doc_id, text]),
            set(),
            set(),
        )
        for start, (window, shingles, signatures) in enumerate(doc_passages):
            match_spans, is_candidate = [], False
            for source_id, _, source_shingles, source_signatures in earlier_passages:
                intersection = shingles & source_shingles
                if (
                    len(intersection)
                    / (len(shingles) + len(source_shingles) - len(intersection))
                    >= rule.similarity
                ):
                    positions = [
                        pos
                        for pos, shingle in enumerate(window, start)
                        if shingle in intersection
                    ]
                    match_spans.append(
                        set(range(positions[0], positions[-1] + rule.shingle_words))
                    )
                    is_candidate |= bool(signatures & source_signatures)
                    allowed_positions.update(range(start, start + rule.words))
                    source_ids.add(source_id)
            assert not is_candidate or any(
                span <= marked_positions for span in match_spans
            ), (doc_id, start)
        assert (
            marked_positions <= allowed_positions
            and set(results[doc_id, text].source_ids) <= source_ids
        )


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.integers(0, 9) | st.integers(0, 2**32 - 1), max_size=80),
    st.integers(1, 12),
)
def test_compact_windows_match_cartesian_subtrees_meeting_min_width(hashes, min_width):
    windows = compact_windows(np.array(hashes, np.uint64), min_width)
    assert list(zip(*windows)) == list_subtrees(hashes, 0, len(hashes) - 1, min_width)


def test_segments_cover_each_passage_once_and_equal_passages_share_a_signature():
    shingles = np.tile(
        np.random.default_rng(1).integers(2**64, size=100, dtype=np.uint64), 3
    )
    valid_mask = np.arange(300) != 130
    segments = band_segments(shingles, valid_mask, 10, range(2, 4))
    starts = [
        (pos, signature)
        for signature, first, last, _ in zip(*segments)
        for pos in range(first, last + 1)
    ]
    assert [pos for pos, _ in starts] == [*range(121), *range(131, 291)]
    assert len({(pos % 100, signature) for pos, signature in starts}) == 100


def test_mark_repeats_handles_edge_cases_and_injected_duplicates(spark):
    passage = generate_text(10, 51)
    injected_docs = [
        (20, f"{generate_text(11, 30)} {passage} {generate_text(12, 30)}"),
        (21, f"{generate_text(13, 7)}\n{passage.replace('a', 'A')}"),
        (22, f"{' '.join(passage.split()[:40])} {generate_text(14, 40)}"),
        (23, f"{generate_text(15, 60)} {generate_text(15, 60)}"),
        (24, f"{generate_text(16, 9)} {LONG_TEXT}"),
        (25, "la " * 300),
        (26, "la " * 700),
    ]
    rows = mark_repeats(
        with_conflicting_columns(
            create_documents_df(spark, EDGE_CASE_DOCUMENTS + injected_docs)
        )
    ).collect()
    assert bag(row[:2] for row in rows) == bag(EDGE_CASE_DOCUMENTS + injected_docs)
    assert {
        row.doc_id: (row.n_repeated, [*map(tuple, row.spans)], row.source_ids)
        for row in rows
        if row.spans
    } == {
        21: (51, [(7, 58)], [20]),
        24: (120_000, [(9, 120_009)], [4]),
        26: (700, [(0, 700)], [25]),
    }
    assert {row.doc_id: row.n_repeaters for row in rows if row.n_repeaters} == {
        4: 1,
        20: 1,
        25: 1,
    }
    assert_conflicting_columns_preserved(rows)


def test_near_duplicate_detection_respects_similarity_threshold(spark):
    def generate_edited_text(seed, interval, replacement):
        words = generate_text(seed, 120).split()
        return " ".join(
            replacement if pos % interval == interval // 2 else word
            for pos, word in enumerate(words)
        )

    source_docs = [(seed, generate_text(seed, 120)) for seed in range(100, 190)]
    similar_docs = [
        (
            seed + 1000,
            generate_edited_text(seed, 60, ["other", "", "two more"][seed % 3]),
        )
        for seed in range(100, 160)
    ]
    dissimilar_docs = [
        (seed + 1000, generate_edited_text(seed, 15, "other"))
        for seed in range(160, 190)
    ]
    matches = find_repeats(
        create_documents_df(spark, source_docs + similar_docs + dissimilar_docs)
    ).collect()
    assert {(row.doc_id, row.source_id) for row in matches} == {
        (doc_id, doc_id - 1000) for doc_id, _ in similar_docs
    }
    assert all(
        0.8 <= row.similarity <= 1 and abs(row.start - row.source_start) <= 2
        for row in matches
    )


def test_earlier_false_positive_candidate_does_not_mask_exact_duplicate(spark):
    rows = []
    for seed in range(200, 230):
        passage = generate_text(seed, 50)
        partial_copy = (
            f"{' '.join(passage.split()[:42])} {generate_text(-seed - 1000, 8)}"
        )
        rows += [(seed, partial_copy), (seed + 1000, passage), (seed + 2000, passage)]
    matches_df = find_repeats(
        create_documents_df(spark, rows), PassageRule(bands=1, hashes_per_band=1)
    )
    assert bag(matches_df) == bag(
        (seed + 2000, 0, 50, seed + 1000, 0, 1.0) for seed in range(200, 230)
    )


@pytest.mark.parametrize("look_alikes", [5, 30, 100])
def test_earlier_false_positive_candidates_do_not_mask_near_duplicate(
    spark, look_alikes
):
    docs_by_source, rng = {}, Random(look_alikes)
    for source_id in range(1000, 7000, 1000):
        passage = generate_text(source_id, 60)
        edits = {
            source_id - n - 1: (rng.randrange(14, 25), rng.randrange(36, 46))
            for n in range(look_alikes)
        }
        docs_by_source[source_id] = [
            (doc_id, replace_words(passage, positions, doc_id))
            for doc_id, positions in edits.items()
        ]
        docs_by_source[source_id] += [
            (source_id, passage),
            (source_id + 1, replace_words(passage, [30], "edited")),
        ]
    marked_df = mark_repeats(
        create_documents_df(
            spark, [row for rows in docs_by_source.values() for row in rows]
        )
    )
    results = {(row.doc_id, row.text): row for row in marked_df.collect()}
    for source_id, rows in docs_by_source.items():
        assert_matches_brute_force(results, rows, STANDARD_RULE)
        assert results[rows[-1]].source_ids == [source_id]


def test_repetitive_template_variants_with_duplicate_ids_match_brute_force(
    spark, as_if_huge
):
    rng = Random(7)
    rule = PassageRule(
        words=14, shingle_words=2, similarity=0.7, bands=2, hashes_per_band=1
    )
    templates = [
        rng.choices("abcdefghijkl"[:vocab_size], k=36) for vocab_size in (3, 6, 12)
    ]
    rows = []
    for i in range(90):
        words = rng.choice(templates)[rng.randrange(8) :]
        rows.append(
            (
                i // 2,
                " ".join(
                    rng.choice("awxyz") if rng.random() < 0.12 else w for w in words
                ),
            )
        )
    results = {
        (row.doc_id, row.text): row
        for row in mark_repeats(create_documents_df(spark, rows), rule).collect()
    }
    assert_matches_brute_force(results, rows, rule)


def test_passage_in_every_document_yields_few_candidates_and_is_kept_once(spark):
    passage, rng = generate_text(1, 60), Random(1)
    contexts = {
        n: (
            f"{generate_text(n, rng.randrange(30))} {n}",
            f"{n} {generate_text(n + 999, 20)}",
        )
        for n in range(10, 210)
    }
    docs_df = create_documents_df(
        spark,
        [
            (doc_id, f"{prefix} {passage} {suffix}")
            for doc_id, (prefix, suffix) in contexts.items()
        ],
    )
    candidates_df = substring_dedup._generate_candidates(
        substring_dedup._find_shared_segments(
            select_id_and_text(docs_df), STANDARD_RULE
        )
    )
    assert candidates_df.count() < 5 * len(contexts)
    expected = {
        doc_id: f"{prefix} {suffix}" for doc_id, (prefix, suffix) in contexts.items()
    }
    assert dict(remove_repeats(docs_df).collect()) == expected | {
        10: docs_df.first().text
    }


def test_passages_sharing_only_one_sentence_are_pruned_before_comparison(
    spark, monkeypatch
):
    sentences = [generate_text(1, 25), generate_text(2, 25)]
    captured_dfs = {}
    original_blocks = passage_search._blocks
    rows = [
        ((n, 0), 0, f"{sentences[n % 2]} {generate_text(3, 60)}", []) for n in range(20)
    ]
    rows += [
        ((50, 0), 0, " ".join(sentences), []),
        ((99, 0), 0, " ".join(sentences), [(0, 1)]),
    ]
    schema = "key struct<id: long, content: long>, first int, text string, asking array<struct<start: int, end: int>>"
    monkeypatch.setattr(
        passage_search,
        "_blocks",
        lambda df, name: original_blocks(captured_dfs.setdefault(name, df), name),
    )
    matches_df = passage_search.find_earliest_matches(
        spark.createDataFrame(rows, schema), STANDARD_RULE
    )
    assert bag(matches_df.drop("key")) == bag([(0, 50, 50, 0, 1.0)])
    assert {row.place.id for row in captured_dfs["sources"].collect()} == {50}


def test_handles_empty_input_and_rejects_invalid_rule(spark):
    assert remove_repeats(create_documents_df(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        PassageRule(words=3)


def test_query_marks_all_exact_duplicates_with_few_false_positives(spark, sample_dir):
    marked_positions = {
        row.doc_id: get_marked_word_positions(row)
        for row in queries.repeated_passages(spark, sample_dir).collect()
    }
    seen_passages = set()
    seen_shingles = set()
    n_docs_with_duplicates = 0
    for doc_id, text in sorted(read_rows(sample_dir, "documents", "doc_id", "text")):
        words = re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))
        passages, shingles = (
            [hash(tuple(words[pos : pos + n])) for pos in range(len(words) - n + 1)]
            for n in (50, 5)
        )
        duplicate_positions = {
            pos + offset
            for pos, passage in enumerate(passages)
            if passage in seen_passages
            for offset in range(50)
        }
        shared_positions = {
            pos + offset
            for pos, shingle in enumerate(shingles)
            if shingle in seen_shingles
            for offset in range(5)
        }
        assert duplicate_positions <= marked_positions[doc_id]
        assert len(marked_positions[doc_id] - shared_positions) <= 0.1 * len(
            marked_positions[doc_id]
        )
        seen_passages.update(passages)
        seen_shingles.update(shingles)
        n_docs_with_duplicates += bool(duplicate_positions)
    assert n_docs_with_duplicates > 50
