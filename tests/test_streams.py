"""Tests for streaming jobs across multiple micro-batches, with duplicate deliveries, late data and failures."""

import os
from datetime import date
from pathlib import Path
from random import Random

import pytest

from stagebook import Books
from stagebook.plans import intake
from stagebook.plans.queries import load_database, month_end_close
from stagebook.sources.schemas import (
    PAYMENT_DATE,
    SOURCE_TABLES,
    TICKET_FEED,
    TICKET_SHOW,
    TICKETS,
)
from stagebook.streaming import accounts, queries, sales
from stagebook.streaming.runner import StreamJob
from tests.support import bag, write_rows, write_source

NUM_BATCHES = 4

# Maps each job to its streaming input tables and the column their rows must be ordered by on arrival, if any.
STREAM_INPUTS = {
    queries.stream_booking_admission: (["booking_feed"], "seq"),
    queries.stream_ticket_intake: (["ticket_feed"], "seq"),
    queries.stream_performance_takings: (["ticket_feed"], "seq"),
    queries.stream_dynamic_price: (["ticket_feed"], "seq"),
    queries.stream_sell_out_alerts: (["ticket_feed"], "seq"),
    queries.stream_popular_shows: (["ticket_feed"], None),
    queries.stream_budget: (["donation", "representation", "ticket_show"], None),
    queries.stream_monthly_box_office: (["ticket_show"], "dat"),
    queries.stream_unpaid_seats: (["ticket_show", "payment_date"], None),
}


def write_batch_file(source: str, table: str, batch_id: int, rows) -> None:
    batch_path = Path(source) / f"{table}.parquet" / f"part-{batch_id}.parquet"
    staging_path = batch_path.with_name("_arriving")
    mtime = 1_700_000_000 + batch_id
    write_rows(staging_path, SOURCE_TABLES[table], rows)
    os.utime(staging_path, (mtime, mtime))
    staging_path.replace(batch_path)


def split_into_batches(rows: list[dict], order_by: str | None) -> list[list[dict]]:
    """Split rows into batches. For feed tables, add duplicates from the current and earlier batches to each."""
    rng = Random(0)
    rows = (
        sorted(rows, key=lambda row: row[order_by])
        if order_by
        else rng.sample(rows, len(rows))
    )
    offsets = [
        len(rows) * batch_id // NUM_BATCHES for batch_id in range(NUM_BATCHES + 1)
    ]
    num_duplicates = 10 if "seq" in rows[0] else 0
    return [
        rows[start:end] + rng.sample(rows[:end], num_duplicates)
        for start, end in zip(offsets, offsets[1:])
    ]


def test_accepted_sales_are_written_to_ticket_payment_and_seat_tables(
    spark, sample_dir, tmp_path
):
    accepted_count = queries.stream_ticket_intake(
        spark, sample_dir, target=str(tmp_path)
    ).count()
    books = Books(spark, str(tmp_path))
    source_books = Books(spark, source=sample_dir)
    for table in (TICKETS, PAYMENT_DATE, TICKET_SHOW):
        assert (
            books.read(table).count()
            == source_books.read(table).count() + accepted_count
        )
    assert (
        books.read(intake.REJECTED_SALES).count() + accepted_count
        == books.tables.ticket_feed.distinct().count()
    )


def box_office(source_dir: Path, **table_rows) -> str:
    """Write a source dataset with one company, show, 100-seat hall and customer, plus the given tables."""
    reference_data = {
        "theater_hall": [(1, "Mill", 100)],
        "theater_company": [(1, "Owls", 100, 0)],
        "shows": [(1, "Dusk", 1)],
    }
    return write_source(
        source_dir,
        theater_customer=[(1, None, 30, "normal")],
        **reference_data,
        **table_rows,
    )


def make_sale(seq: int, ticket_id: int, day: str) -> tuple:
    return (
        seq,
        f"{day} 12:00",
        "2022-06-10",
        ticket_id,
        None,
        25,
        1,
        1,
        1,
        100,
        1,
        "normal",
    )


def test_seat_stored_before_its_ticket_is_priced_without_duplication(spark, tmp_path):
    source = box_office(
        tmp_path / "source",
        ticket_show=[("2022-06-10", 1, 25, 1, 1, 1, 100)],
        payment_date=[("2022-06-01", 1, 25, 1, 1)],
        ticket_feed=[make_sale(1, 1, "2022-06-01"), make_sale(2, 2, "2022-01-01")],
    )
    target = str(tmp_path / "books")
    assert queries.stream_ticket_intake(spark, source, target=target).count() == 2
    tables = Books(spark, target).tables
    assert bag(tables.ticket_show.select("id_ticket", "price_paid")) == bag(
        [(1, 20), (2, 25)]
    )
    assert tables.payment_date.count() == 2
    assert (
        month_end_close(spark, source, target=target, run_dates=[date(2022, 7, 1)])
        .first()
        .box_office
        == 50
    )


def test_late_arriving_sale_reprices_subsequent_seats(spark, tmp_path):
    source = box_office(tmp_path / "source")
    target = str(tmp_path / "books")
    revenue_rows = []
    for batch_id, batch in enumerate(
        [
            [make_sale(n, n, "2022-06-10") for n in (1, 2, 3)],
            [make_sale(4, 4, "2022-06-09")],
        ]
    ):
        write_batch_file(source, "ticket_feed", batch_id, batch)
        revenue_rows += [
            row[5:]
            for row in queries.stream_performance_takings(
                spark, source, target=target
            ).collect()
        ]
    assert revenue_rows == [(3, 3, 3, 75, 37.5), (4, 4, 4, 100, 62.5)]
    seats_df = Books(spark, target).tables.ticket_show
    assert bag(seats_df.select("id_ticket", "price_paid")) == bag(
        [(1, 12.5), (2, 12.5), (3, 17.5), (4, 20)]
    )


@pytest.mark.parametrize(
    ("job", "tables", "arrival"),
    [
        (
            queries.stream_unpaid_seats,
            [accounts.UNPAID_SEATS, accounts.PAYMENTS_SEEN],
            ("payment_date", ("2001-01-01", 0, 25, 1, 1)),
        ),
        (
            queries.stream_sell_out_alerts,
            [sales.COUNTED_TICKETS],
            ("ticket_feed", make_sale(2, 2, "2022-06-01")),
        ),
    ],
)
def test_small_batch_does_not_read_or_rewrite_unaffected_partitions(
    spark, tmp_path, job, tables, arrival
):
    history = [
        (f"{2022 - n // 250}-06-10", 1000 * n, 25, 1, 1, 1, 100) for n in range(2000)
    ]
    source = box_office(
        tmp_path / "source",
        ticket_show=history,
        payment_date=history[1::2],
        ticket_feed=[make_sale(1, 1, "2022-06-01")],
    )
    target = str(tmp_path / "books")

    def list_data_files() -> set[str]:
        return {
            file
            for table in tables
            for file in Books(spark, target).read(table).inputFiles()
        }

    job(spark, source, target=target)
    initial_files = list_data_files()
    unaffected_files = {
        file for file in initial_files if "=0/" not in file and "=20222/" not in file
    }
    assert len(unaffected_files) >= len(initial_files) - 2 >= 7
    # Deliberately corrupt these files so that any attempt to read them fails.
    for file in (*unaffected_files, f"{source}/ticket_show.parquet/part-0.parquet"):
        Path(file.removeprefix("file://")).write_bytes(b"unreadable")
    write_batch_file(source, arrival[0], 1, [arrival[1]])
    job(spark, source, target=target)
    assert unaffected_files <= list_data_files() and 0 < len(
        list_data_files() - initial_files
    ) <= len(tables)


def test_late_arriving_seat_for_closed_month_is_ignored(spark, tmp_path):
    source = write_source(tmp_path / "source", theater_company=[(1, "Owls")])
    events = [
        ("2020-01-30", 1),
        ("2020-01-30", 1),
        ("2020-02-01", 9),
        ("2020-01-31", 1),
        ("2020-02-02", 1),
    ]
    for batch_id, (day, hall_id) in enumerate(events):
        write_batch_file(
            source, "ticket_show", batch_id, [(day, batch_id, 25, 1, 1, hall_id, 5)]
        )
    closed_months_df = queries.stream_monthly_box_office(
        spark, source, files_per_batch=1
    )
    assert bag(closed_months_df) == bag([(1, "2020-02-01", 2, 50)])


def test_on_time_payment_removes_seat_from_unpaid_seats(spark, tmp_path):
    source = write_source(
        tmp_path / "source", ticket_show=[("2020-01-10", 1, 25, 1, 1, 1, 5)]
    )
    days_late = []
    for batch_id, payment_dates in enumerate(
        [[], ["2020-01-15"], ["2020-01-20"], ["2020-01-10"]]
    ):
        write_batch_file(
            source,
            "payment_date",
            batch_id,
            [(day, 1, 25, 1, 1) for day in payment_dates],
        )
        unpaid_df = queries.stream_unpaid_seats(
            spark, source, target=str(tmp_path / "books")
        )
        days_late.append([row.days_late for row in unpaid_df.collect()])
    assert days_late == [[None], [5], [5], []]


def test_sell_out_alert_is_emitted_in_batch_that_reaches_capacity(spark, tmp_path):
    source = write_source(
        tmp_path / "source", ticket_show=[("2022-06-10", 1, 25, 1, 1, 1, 3)]
    )
    alerts = []
    for seq, ticket_id in enumerate([2, 1, 3, 4]):
        write_batch_file(
            source,
            "ticket_feed",
            seq,
            [(seq, "2022-06-01 12:00", "2022-06-10", ticket_id, None, 25, 1, 1, 1, 3)],
        )
        alerts_df = queries.stream_sell_out_alerts(
            spark, source, target=str(tmp_path / "books")
        )
        alerts.append([(row.seq, row.days_ahead) for row in alerts_df.collect()])
    assert alerts == [[], [], [(2, 9)], [(2, 9)]]


def test_running_stream_processes_new_files_with_old_modification_times(
    spark, tmp_path
):
    source = write_source(tmp_path)
    job = StreamJob(spark, "prices", source, every="1 second")
    streaming_query = job.start(job.follow(TICKET_FEED), sales.price_sales)
    try:
        for seq in (1, 2):
            write_batch_file(
                source,
                "ticket_feed",
                seq,
                [(seq, "2022-06-01 12:00", "2022-06-01", seq, None, 20, 1, 1, 1, 10)],
            )
            streaming_query.processAllAvailable()
    finally:
        streaming_query.stop()
    assert bag(job.books().read(sales.PRICED_SALES).select("seq", "price_paid")) == bag(
        [(1, 10), (2, 14)]
    )


def test_stream_reprocesses_input_after_database_reload(spark, tmp_path):
    source = write_source(
        tmp_path / "source",
        ticket_feed=[(1, "2022-06-01 12:00", None, 1, None, 25, 1, 1)],
    )
    target = str(tmp_path / "books")
    initial_ranking = bag(queries.stream_popular_shows(spark, source, target=target))
    load_database(spark, source, target=target)
    assert (
        bag(queries.stream_popular_shows(spark, source, target=target))
        == initial_ranking
        != bag([])
    )
