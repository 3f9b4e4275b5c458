"""Test the word, array and span helpers against pure Python implementations and known results."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stagebook.llm.arrays import nearest_smaller, iter_slices
from stagebook.llm.spans import SPANS_TYPE, remove_spans, merge_spans, count_span_words
from stagebook.llm.words import NON_ALPHANUMERIC, WHITE_SPACE, split_words
from tests.llm.support import lower_ascii

hypothesis_settings = settings(deadline=None, derandomize=True, database=None)


@hypothesis_settings
@given(
    st.lists(st.text("aAb é\t\n,_\0🎭", max_size=40) | st.text()),
    st.sampled_from([WHITE_SPACE, NON_ALPHANUMERIC]),
)
def test_split_words_matches_regex_and_hashes_by_content(texts, separators):
    words = split_words(pa.array(["ignored", *texts], pa.string())[1:], separators)
    expected = [re.findall(f"[^{separators}]+", lower_ascii(text)) for text in texts]
    flat_words = [word for text_words in expected for word in text_words]
    assert words.data.decode() == "".join(f"{word} " for word in flat_words)
    assert words.counts().tolist() == [len(text_words) for text_words in expected]
    hashes = words.hashes().tolist()
    assert len(set(flat_words)) == len(set(hashes)) == len(set(zip(flat_words, hashes)))


@hypothesis_settings
@given(st.lists(st.integers(0, 6)))
def test_nearest_smaller_matches_brute_force(keys):
    prev_smaller, next_smaller = nearest_smaller(np.array(keys, int))
    smaller_indices = [
        [i for i, value in enumerate(keys) if value < key] for key in keys
    ]
    assert prev_smaller.tolist() == [
        max((i for i in indices if i < pos), default=-1)
        for pos, indices in enumerate(smaller_indices)
    ]
    assert next_smaller.tolist() == [
        min((i for i in indices if i > pos), default=len(keys))
        for pos, indices in enumerate(smaller_indices)
    ]


def test_slices_cover_all_rows_and_split_after_oversized_row():
    texts = pa.array(["", "x" * 5000, "y", "z"])
    assert list(iter_slices(texts, 1000)) == [slice(0, 2), slice(2, 4)]
    assert list(iter_slices(texts[:0])) == []


def test_spans_are_merged_counted_and_removed(spark):
    spans = [[(6, 7), (1, 2), (2, 4), (2, 3)], [(0, 7)], [], None]
    df = spark.createDataFrame(
        [(" a b, c\nd e  f g", row_spans) for row_spans in spans],
        f"text string, spans {SPANS_TYPE}",
    )
    merged_df = df.withColumn("spans", merge_spans(F.col("spans")))
    result_df = merged_df.select(
        count_span_words(F.col("spans")),
        remove_spans(F.col("text"), F.col("spans"), WHITE_SPACE),
    )
    assert list(map(tuple, result_df.collect())) == [
        (4, " a e  f "),
        (7, " "),
        (0, " a b, c\nd e  f g"),
        (None, " a b, c\nd e  f g"),
    ]
