"""Greedy first-come, first-served matching of requests that each need two slots."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stagebook.operators.joins import anti_join, union_all
from stagebook.operators.ordering import (
    get_group_limit,
    has_large_group,
    with_row_number,
)
from stagebook.sources.folders import materialize


def first_come_first_served(
    requests: DataFrame,
    order: str,
    period: str,
    first_slot: Sequence[str],
    second_slot: Sequence[str],
) -> DataFrame:
    """Return the requests that are allocated both slots when processed in ascending ``order``.

    A slot can be allocated once per ``period``. A request gets both slots or neither, so each
    outcome depends on earlier ones and can't be expressed as a window function. The named columns
    must be non-null, ``order`` must be unique, and the result contains only these columns.

    Periods are independent. In a period that fits in one task, requests with no conflict on either
    slot are accepted directly, and only the rest go through a sequential sweep. A larger period is
    first reduced iteratively, by accepting every request that is the earliest for both its slots
    and dropping those that conflict with it. Each iteration also sweeps the period's earliest
    requests, up to the per-task row limit, so even a long conflict chain needs few iterations.
    """
    slot_keys = ([period, *first_slot], [period, *second_slot])
    # Deduplicate requests for the same pair of slots, since only the earliest can be accepted.
    pending = requests.groupBy(period, *first_slot, *second_slot).agg(
        F.min(order).alias(order)
    )
    accepted_dfs = []
    while has_large_group(pending, [period]):
        ranked = with_row_number(pending, [period], [order], "_turn", split=True)
        earliest = ranked.where(F.col("_turn") <= get_group_limit(ranked)).drop("_turn")
        accepted = _sweep(earliest, order, period, first_slot, second_slot)
        accepted_dfs.append(
            materialize(
                accepted.unionByName(
                    _filter_uncontested(pending, order, slot_keys)
                ).distinct()
            )
        )
        pending = materialize(
            anti_join(
                anti_join(pending, accepted_dfs[-1], slot_keys[0]),
                accepted_dfs[-1],
                slot_keys[1],
            )
        )
    max_slot_requests = F.greatest(
        *(F.count("*").over(Window.partitionBy(*key)) for key in slot_keys)
    )
    counted = pending.repartition(period).withColumn("_claims", max_slot_requests)
    conflict_free, conflicting = (
        counted.where(f"_claims {op} 1").drop("_claims") for op in ("=", ">")
    )
    return union_all(
        [
            *accepted_dfs,
            conflict_free,
            _sweep(conflicting, order, period, first_slot, second_slot),
        ]
    )


def _filter_uncontested(
    requests: DataFrame, order: str, slots: Sequence[Sequence[str]]
) -> DataFrame:
    first, second = (
        requests.groupBy(*slot).agg(F.min(order).alias(order)).select(order)
        for slot in slots
    )
    return requests.join(first, order, "left_semi").join(second, order, "left_semi")


def _sweep(
    requests: DataFrame,
    order: str,
    period: str,
    first_slot: Sequence[str],
    second_slot: Sequence[str],
) -> DataFrame:
    """Allocate slots sequentially within each period. A task holds state for one period at a time."""

    def allocate_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_period = None
        used_first_slots = set()
        used_second_slots = set()
        for batch in batches:
            values = batch.to_pydict()
            first_keys, second_keys = (
                zip(*(values[column] for column in slot))
                for slot in (first_slot, second_slot)
            )
            accepted_mask = []
            for row_period, first_key, second_key in zip(
                values[period], first_keys, second_keys
            ):
                if row_period != current_period:
                    current_period = row_period
                    used_first_slots = set()
                    used_second_slots = set()
                accepted_mask.append(
                    first_key not in used_first_slots
                    and second_key not in used_second_slots
                )
                if accepted_mask[-1]:
                    used_first_slots.add(first_key)
                    used_second_slots.add(second_key)
            yield batch.filter(pa.array(accepted_mask, pa.bool_()))

    return (
        requests.repartition(period)
        .sortWithinPartitions(period, order)
        .mapInArrow(allocate_slots, requests.schema)
    )
