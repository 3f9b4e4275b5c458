"""Test the shuffle volume and checkpoint cleanup of substring deduplication."""

from collections import defaultdict
from pathlib import Path
from random import Random

import numpy as np
import pyarrow.parquet as pq

from stagebook.llm import passage_search, substring_dedup
from stagebook.llm.rows import store
from stagebook.llm.substring_dedup import STANDARD_RULE, PassageRule, find_repeats
from tests.llm.support import create_documents_df, generate_text


def rows_shuffled(rows):
    """Execute a query and return the total number of shuffle records written."""

    def count_shuffle_records(node):
        if node.nodeName().endswith("QueryStage"):
            return count_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        records_written = metric.get().value() if metric.isDefined() else 0
        return records_written + sum(
            count_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    rows.collect()
    return count_shuffle_records(
        rows._jdf.queryExecution().executedPlan().executedPlan()
    )


def test_segments_are_not_shuffled_individually(spark):
    docs_df = store(
        create_documents_df(
            spark,
            [
                (1, generate_text(1, 50_000)),
                (2, generate_text(2, 50_000)),
                (3, generate_text(1, 60)),
            ],
        )
    )
    segments_df = substring_dedup._find_shared_segments(docs_df, STANDARD_RULE)
    assert 0 < rows_shuffled(segments_df) < 5000
    assert {row.doc_id for row in segments_df.collect()} == {1, 3}


def test_documents_without_candidates_are_not_shuffled(spark, as_if_huge, monkeypatch):
    docs_df = store(
        create_documents_df(spark, [(n, generate_text(n, 50)) for n in range(1000)])
    )
    stored_dfs = []
    candidates_df = spark.sql(
        "SELECT 2L AS doc_id, 1L AS source_id, 0 AS block, 0 AS first, 0 AS last"
    )
    monkeypatch.setattr(
        substring_dedup, "store", lambda rows: stored_dfs.append(rows) or store(rows)
    )
    [pair] = substring_dedup._with_excerpts(
        candidates_df, docs_df, STANDARD_RULE
    ).collect()
    assert (pair.excerpt, pair.source_excerpt) == (
        generate_text(2, 50),
        generate_text(1, 50),
    )
    assert 0 < sum(map(rows_shuffled, stored_dfs)) < 200


def test_only_checkpoints_read_by_result_remain_on_disk(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_files = set(checkpoint_dir.rglob("part-*.parquet"))
    matches_df = find_repeats(
        create_documents_df(
            spark, [(1, generate_text(1, 60)), (2, generate_text(1, 60))]
        )
    )
    new_files = set(checkpoint_dir.rglob("part-*.parquet")) - existing_files
    assert {file.name for file in new_files} == {
        Path(file).name for file in matches_df.inputFiles()
    }
    assert sum(pq.read_metadata(file).num_rows for file in new_files) == 1
    assert matches_df.collect() == [(2, 0, 60, 1, 0, 1.0)]


def test_shingles_are_counted_across_all_batches(spark):
    rng = Random(3)
    rule = PassageRule(words=6, shingle_words=2)
    texts = [
        " ".join(rng.choices([*"abc", f"x{n // 3}"], k=rng.randrange(15)))
        for n in range(200)
    ]
    rows = [
        ((excerpt_id // 2,), excerpt_id, text) for excerpt_id, text in enumerate(texts)
    ]
    shingles_by_excerpt = {
        excerpt_id: list(zip(text.split(), text.split()[1:]))
        for _, excerpt_id, text in rows
    }
    postings = defaultdict(list)
    set_sizes = defaultdict(lambda: [5])
    for excerpt_id, shingles in shingles_by_excerpt.items():
        for pos, shingle in enumerate(shingles):
            postings[shingle].append(excerpt_id // 2)
            set_sizes[shingle] += [
                len(set(shingles[n : n + 5]))
                for n in range(max(pos - 4, 0), min(pos + 1, len(shingles) - 4))
            ]
    expected = {
        (excerpt_id, pos): (
            len(postings[shingle]),
            min(set_sizes[shingle]),
            excerpt_id // 2 > min(postings[shingle]),
        )
        for excerpt_id, shingles in shingles_by_excerpt.items()
        for pos, shingle in enumerate(shingles)
        if len(set(postings[shingle])) > 1
    }
    excerpts_df = spark.createDataFrame(
        rows, "key struct<id: long>, number long, text string"
    )
    assert expected == {
        (row.number, pos): stats
        for row in passage_search._with_shared_shingles(excerpts_df, rule).collect()
        for pos, stats in enumerate(
            np.frombuffer(row.shared, passage_search._POSITION_STATS_DTYPE).tolist()
        )
        if any(stats)
    }
