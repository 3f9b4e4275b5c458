"""Find the next free day for requests that were rejected as double bookings.

The calendar is split into fixed-size blocks, and the busy days of a hall or a show in each block are stored as a
bitmap. A request then needs two lookups per block, regardless of how many performances its hall and its show have.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagebook.functions.amounts import coalesce_zero
from stagebook.operators.joins import anti_join, join_aggregate, union_all
from stagebook.rules.bookings import DAILY_SLOTS, judge_requests, with_real_dates
from stagebook.rules.verdicts import is_accepted
from stagebook.sources.folders import materialize
from stagebook.sources.tables import Tables

_BLOCK_DAYS = 60
_SLOT_COLUMNS = [column for slot in DAILY_SLOTS.values() for column in slot]


def rebooking_offers(tables: Tables, requests: DataFrame) -> DataFrame:
    """Offer each double-booked request the first later day on which its hall and show are free in the final schedule.

    A request gets no offer if that schedule already has the same show, hall and date. Offers don't reserve a slot.
    """
    booking_key = ["dat", *_SLOT_COLUMNS]
    validated_df = materialize(
        with_real_dates(judge_requests(tables, requests)).select(
            "seq", "verdict", *booking_key
        )
    )
    schedule = tables.representation.select(*booking_key).union(
        validated_df.where(is_accepted()).select(*booking_key)
    )
    rejected_df = validated_df.where(F.col("verdict").isin(*DAILY_SLOTS))
    earliest_day = rejected_df.agg(F.min(F.unix_date("dat"))).first()[0]
    schedule = schedule.where(
        F.col("dat") >= F.date_from_unix_date(F.lit(earliest_day))
    )
    offers_df = with_next_free_day(
        anti_join(rejected_df, schedule, booking_key), schedule
    )
    return offers_df.select(
        "seq",
        "verdict",
        "dat",
        "offered_dat",
        F.datediff("offered_dat", "dat").alias("days_later"),
    )


def with_next_free_day(requests: DataFrame, schedule: DataFrame) -> DataFrame:
    """Add offered_dat to distinct requests: the first day after dat on which neither hall nor show is scheduled.

    Requests with no free day in the first two blocks are retried, with each pass searching four times as far ahead.
    """
    resolved_dfs, block_offsets = [], range(2)
    while True:
        searched_df = materialize(_search_free_day(requests, schedule, block_offsets))
        resolved_dfs.append(searched_df.where(F.isnotnull("offered_dat")))
        requests = searched_df.where(F.isnull("offered_dat")).drop("offered_dat")
        if requests.isEmpty():
            return union_all(resolved_dfs)
        block_offsets = range(block_offsets.stop, 4 * block_offsets.stop)


def _search_free_day(
    requests: DataFrame, schedule: DataFrame, block_offsets: range
) -> DataFrame:
    first_day = F.unix_date("dat") + 1
    blocks = F.sequence(
        _block_index(first_day) + block_offsets[0],
        _block_index(first_day) + block_offsets[-1],
    )
    exploded_df = requests.withColumn("block", F.explode(blocks))
    block_start = F.col("block") * _BLOCK_DAYS
    busy_mask = _bit_mask(F.greatest(first_day - block_start, F.lit(0))) - 1
    for rule, slot in DAILY_SLOTS.items():
        exploded_df = join_aggregate(
            exploded_df,
            _build_busy_day_bitmaps(schedule, slot, rule),
            [*slot, "block"],
            "left",
        )
        busy_mask = busy_mask.bitwiseOR(coalesce_zero(rule))
    first_free_bit = F.bit_count(busy_mask.bitwiseXOR(busy_mask + 1)) - 1
    offered_date = F.when(
        first_free_bit < _BLOCK_DAYS,
        F.date_from_unix_date(block_start + first_free_bit),
    )
    return exploded_df.groupBy(*requests.columns).agg(
        F.min(offered_date).alias("offered_dat")
    )


def _build_busy_day_bitmaps(
    schedule: DataFrame, slot_cols: Sequence[str], output_col: str
) -> DataFrame:
    day = F.unix_date("dat")
    grouped = schedule.groupBy(*slot_cols, _block_index(day).alias("block"))
    return grouped.agg(
        F.bit_or(_bit_mask(F.pmod(day, F.lit(_BLOCK_DAYS)))).alias(output_col)
    )


def _block_index(day: Column) -> Column:
    return F.floor(day / _BLOCK_DAYS).cast("int")


def _bit_mask(position: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
