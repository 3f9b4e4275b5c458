"""Test benchmark decontamination against a brute-force n-gram search."""

import re

import numpy as np
import pyarrow as pa
import pytest

from stagebook.llm import decontamination, queries
from stagebook.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    mark_contamination,
)
from stagebook.llm.words import NON_ALPHANUMERIC, split_words
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    to_arrow_table,
    assert_conflicting_columns_preserved,
    assert_matches_corpus_sql,
    create_documents_df,
    lower_ascii,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import bag, get_reference_sql

QUESTION = "Which of these twelve rivers flows into the sea at a delta?"
BENCHMARK_ITEMS = [
    (9, QUESTION),
    (10, QUESTION),
    (10, "Only two"),
    (None, "çödé"),
    (3, None),
    (4, "?!"),
    (5, LONG_TEXT[-200:]),
]
DOCS = [
    *EDGE_CASE_DOCUMENTS,
    (20, f"Intro: {QUESTION.upper().replace(' ', ' - ')} Outro, only\ntwo."),
    (21, "Which of these twelve rivers flows into the sea"),
    (22, "ends with only"),
    (23, "two begins this one, only twofold, ÇÖDÉ"),
    (
        24,
        f"{generate_text(5, 20)} of these twelve rivers flows into the sea at a {generate_text(6, 20)}",
    ),
]


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def find_contamination_brute_force(doc_id, text):
    words = words_of(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in BENCHMARK_ITEMS:
        item_words = words_of(item_text)
        size = min(len(item_words), 10)
        ngrams = (
            {tuple(item_words[i : i + size]) for i in range(len(item_words) - size + 1)}
            if size
            else ()
        )
        for i in range(len(words)):
            if tuple(words[i : i + size]) in ngrams:
                hit_positions |= set(range(i, i + size))
                item_ids.add("" if item_id is None else str(item_id))
    return (
        doc_id,
        len(words),
        len(hit_positions),
        tuple(sorted(hit_positions)),
        tuple(sorted(item_ids)),
    )


@pytest.fixture
def benchmark(spark):
    return spark.createDataFrame(to_arrow_table(BENCHMARK_ITEMS, "item_id"))


@pytest.mark.parametrize(
    "broadcast_bytes",
    [decontamination.BROADCAST_BYTES, 180],
    ids=["one shard", "three shards"],
)
def test_finds_every_benchmark_ngram_occurrence(spark, benchmark, broadcast_bytes):
    rows = mark_contamination(
        with_conflicting_columns(create_documents_df(spark, DOCS)),
        benchmark,
        broadcast_bytes=broadcast_bytes,
    )
    rows = rows.collect()
    actual = [
        (
            row.doc_id,
            row.n_words,
            row.n_hit,
            tuple(i for span in row.spans for i in range(*span)),
            (*row.item_ids,),
        )
        for row in rows
    ]
    assert bag(actual) == bag(find_contamination_brute_force(*doc) for doc in DOCS)
    assert_conflicting_columns_preserved(rows)


def test_removes_contaminated_documents_or_spans(spark, benchmark):
    docs_df = create_documents_df(
        spark,
        [
            (1, None),
            (2, ""),
            (3, f"Before. {QUESTION}\nAfter, ONLY TWO"),
            (4, "Clean."),
        ],
    )
    assert bag(drop_contaminated(docs_df, benchmark)) == bag(
        [(1, None), (2, ""), (4, "Clean.")]
    )
    assert bag(remove_contaminated_spans(docs_df, benchmark)) == bag(
        [(1, None), (2, ""), (3, "Before. After, "), (4, "Clean.")]
    )


def test_empty_tables(spark, benchmark):
    assert mark_contamination(create_documents_df(spark, []), benchmark).isEmpty()
    assert drop_contaminated(
        create_documents_df(spark, DOCS), benchmark.limit(0)
    ).count() == len(DOCS)


def test_hash_collision_is_not_a_match(monkeypatch):
    monkeypatch.setattr(
        decontamination,
        "ngram_hashes",
        lambda hashes, size: np.zeros_like(hashes[size - 1 :]),
    )
    window_index = decontamination._build_window_index(
        pa.table({"item_id": ["a"], "text": ["red fox"]}), 10
    )
    matches = decontamination._match_windows(
        split_words(pa.array(["red hen", "a red fox"]), NON_ALPHANUMERIC), window_index
    )
    assert matches.field("item_ids").to_pylist() == [[], ["a"]]


def test_corpus_is_scanned_once_without_shuffle(spark, sample_dir):
    plan = (
        queries.benchmark_contamination(spark, sample_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_query_matches_reference_sql(spark, sample_dir, tmp_path):
    query = queries.benchmark_contamination
    for data_dir in (sample_dir, write_corpus(tmp_path, DOCS, BENCHMARK_ITEMS)):
        assert_matches_corpus_sql(
            query(spark, data_dir), data_dir, get_reference_sql(query)
        )
