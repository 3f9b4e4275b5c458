"""Booking rules: request validation, schedule conflicts and cost amendments."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagebook.functions.amounts import signed_amounts
from stagebook.functions.conditions import any_null, any_of, first_matching_label
from stagebook.functions.dates import day_first_parse_status, parse_day_first
from stagebook.operators.joins import (
    anti_join,
    build_range_filter,
    join_aggregate,
    with_match_flag,
    union_all,
)
from stagebook.operators.labels import get_room_labels, get_show_labels
from stagebook.operators.matching import first_come_first_served
from stagebook.rules.verdicts import (
    BOOKING_ERROR_CODES,
    VERDICT_COLUMNS,
    with_violated_rule,
    is_unmatched,
    with_verdict,
)
from stagebook.sources.folders import materialize
from stagebook.sources.schemas import (
    AMOUNTS,
    BOOKING_FEED,
    PERFORMANCE_KEY,
    REPRESENTATION,
    ROOM_KEY,
    SHOW_KEY,
)
from stagebook.sources.tables import Tables

_HALL = ("id_theater_hall",)

# Key columns of the resources that can be booked only once per day, by rule name.
DAILY_SLOTS = {"hall_taken": _HALL, "show_taken": SHOW_KEY}


def parse_booking_dates(requests: DataFrame) -> DataFrame:
    """Return each request's raw date string, parsed date (null if invalid) and parse status."""
    date_text = F.col("dat_text")
    return (
        requests.select("seq", F.col("dat").alias("dat_text"))
        .distinct()
        .withColumns(
            {
                "dat": parse_day_first(date_text),
                "state": day_first_parse_status(date_text),
            }
        )
    )


def with_real_dates(requests: DataFrame) -> DataFrame:
    """Parse ``dat`` as a date; invalid date strings become null."""
    return requests.withColumn("dat", parse_day_first(F.col("dat")))


def normalize_cost_signs(performances: DataFrame) -> DataFrame:
    """Normalize the signs of performance amounts and flag the affected rows as ``changed``."""
    normalized_amounts = signed_amounts()
    changed = any_of(
        ~amount.eqNullSafe(F.col(name)) for name, amount in normalized_amounts.items()
    )
    return performances.withColumns({**normalized_amounts, "changed": changed})


def judge_requests(
    tables: Tables,
    requests: DataFrame,
    *,
    turn: Column | None = None,
    optional: Collection[str] = (),
) -> DataFrame:
    """Validate deduplicated requests in ascending seq or ``turn`` order, adding the ``with_verdict`` columns.

    The verdict is the first of these that applies: ``missing_value`` (a null outside booked_at and the
    ``optional`` columns), ``bad_date``, ``unknown_show``, ``unknown_hall``, ``wrong_capacity``,
    ``hall_taken``, ``show_taken``, ``accepted``. A hall or show is taken if the schedule or an earlier
    accepted request has booked it for that day; rejected requests do not block later ones.
    """
    rules = {
        "missing_value": any_null(
            column for column in REPRESENTATION.columns if column not in optional
        ),
        "bad_date": F.isnotnull("dat") & F.isnull("day"),
        "unknown_show": is_unmatched("show_known", *SHOW_KEY),
        "unknown_hall": is_unmatched("hall_known", *_HALL),
        "wrong_capacity": is_unmatched("room_known", *ROOM_KEY),
        "hall_taken": F.col("hall_scheduled"),
        "show_taken": F.col("show_scheduled"),
    }
    prechecked = materialize(
        _precheck_requests(tables, requests).withColumn(
            "turn", F.col("seq") if turn is None else turn
        )
    )
    candidates = prechecked.where(~any_of(rules.values()))
    accepted = materialize(
        first_come_first_served(candidates, "turn", "day", _HALL, SHOW_KEY)
    )
    for rule, resource_key in DAILY_SLOTS.items():
        booked_slots = accepted.select(
            "day", *resource_key, F.col("turn").alias(f"{rule}_by")
        )
        prechecked = prechecked.join(booked_slots, ["day", *resource_key], "left")
        rules[rule] |= F.col(f"{rule}_by") < F.col("turn")
    return with_verdict(prechecked, rules, BOOKING_ERROR_CODES).select(
        *BOOKING_FEED.columns, *VERDICT_COLUMNS
    )


def _precheck_requests(tables: Tables, requests: DataFrame) -> DataFrame:
    """Deduplicate requests by seq and add each one's parsed date and match flags against the stored tables."""
    parsed = requests.withColumn("day", parse_day_first(F.col("dat")))
    schedule = tables.representation.withColumnRenamed("dat", "day").where(
        build_range_filter(parsed, "day")
    )
    lookups = {
        "show_known": get_show_labels(tables).select(*SHOW_KEY),
        "hall_known": get_room_labels(tables).select(*_HALL).distinct(),
        "room_known": get_room_labels(tables).select(*ROOM_KEY),
        "hall_scheduled": schedule.select("day", *_HALL).distinct(),
        "show_scheduled": schedule.select("day", *SHOW_KEY).distinct(),
    }
    flagged = parsed.dropDuplicates(["seq"])
    for flag_name, lookup_keys in lookups.items():
        flagged = with_match_flag(flagged, lookup_keys, flag_name)
    return flagged


def performances_of(accepted: DataFrame, *keep: str) -> DataFrame:
    """Convert accepted requests to schedule rows, normalizing amount signs and retaining the ``keep`` columns."""
    return (
        with_real_dates(accepted)
        .withColumns(signed_amounts())
        .select(*REPRESENTATION.columns, *keep)
    )


def double_bookings(schedule: DataFrame, requests: DataFrame, rule: str) -> DataFrame:
    """Return requests whose ``DAILY_SLOTS`` slot conflicts with the ``schedule`` or an earlier ``request``.

    The rule is checked in isolation: an earlier request counts even if another rule rejects it.
    """
    slot_key = [*DAILY_SLOTS[rule], "dat"]
    requested_slots = with_real_dates(requests).select("seq", *slot_key).dropna()
    slot_summary = (
        requested_slots.unionByName(
            schedule.select(*slot_key), allowMissingColumns=True
        )
        .groupBy(*slot_key)
        .agg(
            F.min("seq").alias("first_seq"),
            F.bool_or(F.isnull("seq")).alias("scheduled"),
        )
        .where(F.isnotnull("first_seq"))
    )
    conflict_source = first_matching_label(
        {"schedule": F.col("scheduled"), "request": F.col("seq") > F.col("first_seq")}
    )
    conflicts = join_aggregate(requested_slots, slot_summary, slot_key).select(
        "seq", *slot_key, conflict_source.alias("clashes_with")
    )
    return with_violated_rule(
        rule, conflicts.where(F.isnotnull("clashes_with")).distinct()
    )


def unknown_shows(tables: Tables, df: DataFrame) -> DataFrame:
    """Return performances or requests whose show does not exist for that company. Null ids never match."""
    return with_violated_rule(
        "unknown_show",
        df.join(get_show_labels(tables), list(SHOW_KEY), "left_anti").select(
            *df.columns
        ),
    )


def unknown_halls(tables: Tables, df: DataFrame) -> DataFrame:
    """Return performances or requests whose hall does not exist with any capacity. Null ids never match."""
    return with_violated_rule(
        "unknown_hall", anti_join(df, get_room_labels(tables), _HALL)
    )


def schedule_audit(tables: Tables) -> DataFrame:
    """Return one row per stored performance and violated booking rule. All rows in a conflict are listed."""
    schedule = tables.representation.select(*PERFORMANCE_KEY)
    violations = [unknown_shows(tables, schedule), unknown_halls(tables, schedule)]
    for rule, resource_key in DAILY_SLOTS.items():
        slot_key = ["dat", *resource_key]
        duplicate_slots = schedule.groupBy(*slot_key).count().where(F.col("count") > 1)
        violations.append(
            with_violated_rule(
                rule, join_aggregate(schedule, duplicate_slots, slot_key, "left_semi")
            )
        )
    return union_all(violations)


def amend_costs(schedule: DataFrame, requests: DataFrame) -> DataFrame:
    """Update each performance's amounts from its latest correction, recording that seq in amended_by.

    A request is a correction if it matches a scheduled performance and has all four amounts, which
    are applied as is. A correction is ignored if its seq is at or below the performance's amended_by.
    """
    latest_corrections = (
        with_real_dates(requests)
        .dropna(subset=list(REPRESENTATION.columns))
        .groupBy(*PERFORMANCE_KEY)
        .agg(
            F.max("seq").alias("new_amended_by"),
            *(F.max_by(name, "seq").alias(f"new_{name}") for name in AMOUNTS),
        )
    )
    is_newer = F.coalesce(
        F.col("new_amended_by") > F.col("amended_by"), F.isnotnull("new_amended_by")
    )
    amended_columns = (
        F.when(is_newer, F.col(f"new_{name}")).otherwise(F.col(name)).alias(name)
        for name in (*AMOUNTS, "amended_by")
    )
    return schedule.join(latest_corrections, list(PERFORMANCE_KEY), "left").select(
        *PERFORMANCE_KEY, *amended_columns
    )
