"""Verdict columns and error codes used to report validation results."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagebook.functions.conditions import any_null, any_of
from stagebook.operators.joins import join_aggregate
from stagebook.sources.folders import materialize

ACCEPTED = "accepted"
VERDICT_COLUMNS = {
    "verdict": "string",
    "error_code": "int",
    "violations": "string",
    "error_codes": "string",
}

# Error codes that booking and ticketing clients expect. Two rules share a code, and some rules have none.
BOOKING_ERROR_CODES = {
    "hall_taken": -20001,
    "show_taken": -20002,
    "unknown_show": -20002,
    "unknown_hall": -20003,
}
SALE_ERROR_CODES = {"unknown_customer": -20000, "wrong_fare": -20007}


def is_accepted() -> Column:
    return F.col("verdict") == ACCEPTED


def is_unmatched(match_flag: str, *key_cols: str) -> Column:
    """Check whether a key has no match according to ``match_flag``. Keys containing a null are exempt."""
    return ~F.col(match_flag) & ~any_null(key_cols)


def with_verdict(
    df: DataFrame, rules: Mapping[str, Column], error_codes: Mapping[str, int]
) -> DataFrame:
    """Add the verdict columns for ``rules``, a mapping of rule name to violation condition.

    verdict is the first violated rule, or ``accepted``, and error_code is its code, if any. violations lists
    all violated rules in alphabetical order, and error_codes lists their codes, both comma-separated.
    """

    def get_error_code(rule: Column) -> Column:
        return F.coalesce(
            *(F.when(rule == name, code) for name, code in error_codes.items()),
            F.lit(None).cast("int"),
        )

    violations = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in rules.items()))
    )
    first_violation = F.get("_broken", 0)
    sorted_violations = F.sort_array("_broken")
    verdict_cols = {
        "verdict": F.coalesce(first_violation, F.lit(ACCEPTED)),
        "error_code": get_error_code(first_violation),
        "violations": F.array_join(sorted_violations, ","),
        "error_codes": F.array_join(
            F.transform(sorted_violations, get_error_code).cast("array<string>"), ","
        ),
    }
    return (
        df.withColumn("_broken", violations).withColumns(verdict_cols).drop("_broken")
    )


def with_dedup_verdict(
    df: DataFrame,
    rules: Mapping[str, Column],
    duplicate_rule: str,
    key_cols: Sequence[str],
    order_col: Column | None = None,
    error_codes: Mapping[str, int] | None = None,
) -> DataFrame:
    """Apply ``with_verdict``, also flagging ``duplicate_rule`` when an earlier accepted row has the same key.

    Rows are ordered by ascending seq, or by ``order_col`` if given. A rejected row doesn't make later rows duplicates.
    """
    flagged_df = materialize(
        df.withColumns(
            {**rules, "turn": F.col("seq") if order_col is None else order_col}
        )
    )
    flags = {name: F.col(name) for name in rules}
    is_valid = ~F.coalesce(any_of(flags.values()), F.lit(False))
    first_valid_order = F.min(F.when(is_valid, F.col("turn")))
    key_stats_df = flagged_df.groupBy(*key_cols).agg(
        first_valid_order.alias("holder"), F.count("*").alias("claims")
    )
    joined_df = join_aggregate(
        flagged_df,
        materialize(key_stats_df.where(F.col("claims") > 1)),
        key_cols,
        "left",
    )
    flags[duplicate_rule] |= F.col("turn") > F.col("holder")
    return with_verdict(joined_df, flags, error_codes or {})


def with_violated_rule(rule: str, df: DataFrame) -> DataFrame:
    """Add the rule and error_code columns to rows that all violate the same rule."""
    return df.withColumns(
        {
            "rule": F.lit(rule),
            "error_code": F.lit((BOOKING_ERROR_CODES | SALE_ERROR_CODES)[rule]),
        }
    )
