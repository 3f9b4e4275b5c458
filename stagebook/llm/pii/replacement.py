"""Replace PII mentions with surrogates, preserving the format of each mention."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagebook.llm.pii.detection import (
    NAME_KINDS,
    PHONE_PREFIX,
    keyed_mentions,
    match_pattern,
    may_have_mentions,
)
from stagebook.llm.pii.surrogates import assign_surrogates
from stagebook.llm.rows import join_findings, store, sanitize_text, unpack_row


def replace_personal_data(docs: DataFrame, secret: str) -> DataFrame:
    """Replace every mention that ``find_mentions`` detects in ``text``, adding ``n_replaced`` and ``kinds`` columns.

    The surrounding text is preserved, as are each mention's separators, capitalisation and country code.
    Null and empty texts are unchanged. Each input row yields one output row, even with duplicate rows, duplicate
    ids or null ids. Most texts without a match bypass the shuffle.

    Mentions are written to scratch space, which needs the same protection as the corpus. The secret is sent
    to the executors but never appears in a query plan.
    """
    mentions = store(keyed_mentions(docs))
    replacement = _format_surrogate(
        F.col("mention"), F.col("kind"), F.col("surrogate")
    ).alias("written")
    edits_by_row = mentions.join(
        assign_surrogates(mentions, secret), ["kind", "value"]
    ).groupBy("key")
    edits_by_row = edits_by_row.agg(
        F.sort_array(F.collect_set(F.struct("place", "kind", replacement))).alias(
            "edits"
        )
    )

    text = sanitize_text("row.text")
    edits = F.col("edits")
    return unpack_row(
        join_findings(docs, store(edits_by_row), sieve=may_have_mentions(text)),
        text=F.when(edits.isNull(), F.col("row.text")).otherwise(
            _apply_edits(text, edits)
        ),
        n_replaced=F.coalesce(F.array_size(edits), F.lit(0)).cast("bigint"),
        kinds=F.coalesce(F.sort_array(F.array_distinct(edits["kind"])), F.array()),
    )


def _apply_edits(text: Column, edits: Column) -> Column:
    """Replace the match at each edit's ``place`` index with its ``written`` value. Edits must be sorted by index."""

    def pad_with_nulls(edit: Column, previous_index: Column) -> Column:
        return F.array_append(
            F.array_repeat(
                F.lit(None).cast("string"), edit["place"] - previous_index - 1
            ),
            edit["written"],
        )

    previous_indices = F.slice(F.array_prepend(edits["place"], -1), 1, F.size(edits))
    pattern = match_pattern(text)
    replacements = F.flatten(F.zip_with(edits, previous_indices, pad_with_nulls))
    matches = F.zip_with(
        replacements,
        F.regexp_extract_all(text, pattern, 0),
        lambda new, old: F.coalesce(new, old),
    )
    return _interleave(F.split(text, pattern), matches)


def _format_surrogate(mention: Column, kind: Column, surrogate: Column) -> Column:
    prefix = F.when(
        kind == "phone", F.regexp_extract(mention, PHONE_PREFIX, 0)
    ).otherwise("")
    separators = F.split(F.substr(mention, F.length(prefix) + 1), r"[\dA-Z]")
    with_separators = F.concat(prefix, _interleave(separators, F.split(surrogate, "")))
    first_char = F.substring(mention, 1, 1)
    is_capitalised = kind.isin("email", *NAME_KINDS) & (
        first_char != F.lower(first_char)
    )
    case_matched_words = F.zip_with(
        F.split(mention, " "), F.split(surrogate, " "), _match_case
    )
    return (
        F.when(kind.isin("phone", "card", "ssn", "iban"), with_separators)
        .when(kind == "street", F.array_join(case_matched_words, " "))
        .when((kind == "secret") | (mention == F.lower(mention)), surrogate)
        .when(mention == F.upper(mention), F.upper(surrogate))
        .when(
            is_capitalised,
            F.overlay(surrogate, F.upper(F.substring(surrogate, 1, 1)), 1),
        )
        .otherwise(surrogate)
    )


def _match_case(old: Column, new: Column) -> Column:
    return F.when(old == F.lower(old), new).otherwise(F.initcap(new))


def _interleave(segments: Column, values: Column) -> Column:
    """Concatenate alternating elements of ``segments`` and ``values`` into one string."""
    return F.array_join(
        F.zip_with(
            segments, values, lambda segment, value: F.concat_ws("", segment, value)
        ),
        "",
    )
