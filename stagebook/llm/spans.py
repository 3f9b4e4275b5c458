"""Column expressions for arrays of word spans, represented as half-open ``[start, end)`` intervals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stagebook.llm.rows import let

SPANS_TYPE = "array<struct<start: int, end: int>>"


def merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans and return them in sorted order."""
    starts = F.sort_array(spans["start"])
    ends = F.sort_array(spans["end"])
    prev_ends = F.concat(F.array(F.lit(-1)), ends)
    next_starts = F.slice(starts, 2, F.size(starts))
    merged_starts = F.zip_with(
        starts, prev_ends, lambda start, end: F.when(start > end, start)
    )
    merged_ends = F.zip_with(
        ends,
        next_starts,
        lambda end, start: F.when(start.isNull() | (start > end), end),
    )
    return F.zip_with(
        F.array_compact(merged_starts),
        F.array_compact(merged_ends),
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )


def subtract_spans(spans: Column, excluded_spans: Column) -> Column:
    """Return the parts of ``spans`` not covered by ``excluded_spans``, as merged spans."""

    def complement(merged: Column) -> Column:
        starts = F.array_prepend(merged["end"], 0)
        ends = F.array_append(merged["start"], 2**31 - 1)
        gaps = F.zip_with(
            starts,
            ends,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )
        return F.filter(gaps, lambda gap: gap["start"] < gap["end"])

    return let(
        let(F.concat(let(merge_spans(spans), complement), excluded_spans), merge_spans),
        complement,
    )


def count_span_words(spans: Column) -> Column:
    """Count the words covered by ``spans``, which must already be merged."""
    return F.aggregate(
        spans,
        F.lit(0).cast("bigint"),
        lambda total, span: total + span["end"] - span["start"],
    )


def remove_spans(text: Column, spans: Column, separators: str) -> Column:
    """Remove the words covered by already merged ``spans`` from the text, along with their trailing separators."""

    def select_uncovered_words(words: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), spans["end"])
        ends = F.concat(spans["start"], F.array(F.size(words)))
        return F.flatten(
            F.zip_with(
                starts, ends, lambda start, end: F.slice(words, start + 1, end - start)
            )
        )

    remaining = let(
        F.regexp_extract_all(text, F.lit(f"[^{separators}]++[{separators}]*+"), 0),
        select_uncovered_words,
    )
    leading_separators = F.regexp_extract(text, f"^[{separators}]*+", 0)
    return F.when(
        F.size(spans) > 0, F.concat(leading_separators, F.array_join(remaining, ""))
    ).otherwise(text)
