"""Tests for the output of write jobs, including reruns and interrupted runs."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from stagebook import Books, open_tables
from stagebook.plans import appending, budgets, exchange, intake, loading, queries
from stagebook.rules import queries as rules
from stagebook.sources.schemas import (
    DATES,
    DONATORS,
    PERFORMANCE_KEY,
    REPRESENTATION,
    SEAT_KEY,
    STORED_TABLES,
    TICKET_SHOW,
    TICKETS,
)
from tests.support import bag, write_rows, write_source

JOBS = [
    queries.load_database,
    queries.booking_intake,
    queries.amend_performance_costs,
    queries.ticket_sale_intake,
    queries.booking_budget_update,
    queries.donation_budget_update,
    queries.month_end_close,
    queries.append_validated,
    queries.gift_instalment_run,
    queries.late_seat_credits,
]


def assert_dates_table_complete(books):
    dates = {
        row.dat
        for table in STORED_TABLES
        if "dat" in table.columns
        for row in books.read(table).collect()
    }
    assert bag(books.read(DATES)) == bag((day,) for day in dates)


def contents(spark, path):
    books = Books(spark, path)
    written_tables = filter(books.holds, (*STORED_TABLES, DATES, budgets.JOURNAL))
    return {table.name: bag(books.read(table)) for table in written_tables}


def test_load_database_leaves_no_orphans_and_loses_no_rows(spark, sample_dir, tmp_path):
    queries.load_database(spark, sample_dir, target=str(tmp_path))
    books = Books(spark, str(tmp_path))
    source = open_tables(spark, sample_dir)
    assert rules.orphan_rows(spark, books.folder).isEmpty()
    for table in STORED_TABLES:
        loaded_df, rejected_df = (
            books.read(output).select(*table.columns)
            for output in (table, loading.get_quarantine_table(table))
        )
        assert bag(loaded_df) + bag(rejected_df) == bag(source[table])
    assert_dates_table_complete(books)


def test_rejections_cascade_and_record_violated_constraints(spark, tmp_path):
    source = write_source(
        tmp_path / "source",
        theater_hall=[(1, "Twin", 10_000), (2, "Twin", 5)],
        theater_company=[(2, "Owls", 5)],
        shows=[(1, "Dusk", 2)],
        tickets=[(1, None, 25, 1, 2, 9, "normal"), (2, None, 25, 1, 2, 9, None)],
    )
    queries.load_database(spark, source, target=str(tmp_path / "books"))
    books = Books(spark, str(tmp_path / "books"))
    quarantine_dfs = [
        books.read(loading.get_quarantine_table(table)) for table in STORED_TABLES
    ]
    assert [
        row.violations for df in quarantine_dfs for row in sorted(df.collect())
    ] == [
        "size:hall_capacity,unique:label_theater",
        "unique:label_theater",
        "parent:theater_hall",
        "parent:theater_company",
        "parent:shows,parent:theater_customer",
        "parent:shows",
    ]


def test_append_rejects_duplicate_keys_and_labels(spark, tmp_path):
    books = Books(
        spark,
        str(tmp_path / "books"),
        write_source(tmp_path / "source", donators=[(1, "One")]),
    )
    batch_df = spark.createDataFrame(
        [(1, "Again"), (2, "One"), (None, "Nobody"), (3, None), (3, None)],
        DONATORS.schema,
    )
    assert bag(appending.append_validated(books, DONATORS, batch_df)) == bag(
        [(3, None)]
    )
    assert bag(books.read(DONATORS)) == bag([(1, "One"), (3, None)])
    violations_df = books.read(loading.get_quarantine_table(DONATORS)).select(
        "id_donator", "violations"
    )
    assert bag(violations_df) == bag(
        [(1, "unique:key"), (2, "unique:label_donator"), (None, "required:id_donator")]
    )


def test_append_applies_table_validation_rules(spark, tmp_path):
    reference_data = {
        "theater_hall": [(1, "Mill", 9), (2, "Barn", 9)],
        "shows": [(1, "Dusk", 1), (2, "Dawn", 1)],
    }
    existing_data = {
        "representation": [("2022-06-01", 1, 1, 1, 9)],
        "theater_customer": [(1, None, 30, "normal")],
    }
    books = Books(
        spark,
        str(tmp_path / "books"),
        write_source(tmp_path / "source", **reference_data, **existing_data),
    )
    batch_dir = write_source(
        tmp_path / "batch",
        representation=[
            ("2022-06-01", 1, 1, 1, 8, 1, 2, 3, 4),
            ("2022-06-01", 2, 1, 2, 9, 10, 20, -30, 40),
        ],
        tickets=[
            (1, None, 1, 1, 1, 1, "normal"),
            (2, None, 25, 1, 1, 1, "normal"),
            (3, None, 25, 9, 1, 9, None),
        ],
    )
    for table in (REPRESENTATION, TICKETS):
        appending.append_validated(
            books, table, open_tables(spark, batch_dir)[table], paid_on=date(2022, 5, 5)
        )
    log_dfs = [
        books.read(appending.VALIDATION_SPECS[table].logs[1])
        for table in (REPRESENTATION, TICKETS)
    ]
    assert sorted(
        (row.violations, row.error_codes) for df in log_dfs for row in df.collect()
    ) == [
        ("hall_taken,show_taken,wrong_capacity", "-20001,-20002"),
        ("unknown_customer,unknown_show", "-20000"),
        ("wrong_fare", "-20007"),
    ]
    appended_df = books.read(REPRESENTATION).where("id_show = 2")
    assert bag(appended_df) == bag(
        [("2022-06-01", 2, 1, 2, 9, -10, -20, 30, -40, None)]
    )
    assert appending.append_validated(
        books, TICKETS, open_tables(spark, batch_dir).tickets
    ).isEmpty()
    assert bag(books.tables.payment_date) == bag([("2022-05-05", 2, 25, 1, 1)])
    assert_dates_table_complete(books)


def test_primary_key_audit_counts_and_writes_violating_rows(spark, tmp_path):
    source = write_source(
        tmp_path / "source",
        donation=[(1, 1, 5), (1, 1, 5), (2, 1, 5), (None, 1, 5)],
        donation_feed=[
            (1, None, 2, 1, None),
            (2, None, 3, None, 5),
            (3, None, 4, 1, 5),
        ],
    )
    audit_df = queries.primary_key_audit(spark, source, target=str(tmp_path / "audit"))
    assert bag(audit_df.where("n_rows > 0")) == bag(
        [("stored", "donation", 4, 1, 2, 1, 0), ("appended", "donation", 7, 2, 3, 2, 1)]
    )
    written_df = spark.read.parquet(str(tmp_path / "audit/donation")).select(
        "stage", "id_donator"
    )
    expected = {"stored": [1, 1, None], "appended": [1, 1, None, 2, 2, 3]}
    assert bag(written_df) == bag(
        (stage, donor) for stage, donors in expected.items() for donor in donors
    )


def test_accepted_bookings_are_appended_with_normalized_signs_and_no_conflicts(
    spark, messy_dir, tmp_path
):
    verdicts_df = queries.booking_intake(spark, messy_dir, target=str(tmp_path))
    books = Books(spark, str(tmp_path))
    schedule_df = books.read(REPRESENTATION)
    existing_df = open_tables(spark, messy_dir).representation
    assert (
        schedule_df.count()
        == existing_df.count() + verdicts_df.where("verdict = 'accepted'").count()
        > existing_df.count()
    )
    assert bag(rules.schedule_audit(spark, books.folder)) == bag(
        rules.schedule_audit(spark, messy_dir)
    )
    after_df, before_df = (
        rules.normalize_cost_signs(spark, path) for path in (books.folder, messy_dir)
    )
    assert bag(after_df.where("changed")) == bag(before_df.where("changed"))
    assert bag(books.read(DATES)) == bag(schedule_df.select("dat").distinct())


def test_stale_correction_does_not_overwrite_newer_one(spark, tmp_path):
    def apply_correction(seq, fees):
        correction = (seq, None, "01-06-2022", 1, 1, 1, 9, 0, fees, 0, 0)
        schedule = [("2022-06-01", 1, 1, 1, 9)]
        source = write_source(
            tmp_path / str(seq), representation=schedule, booking_feed=[correction]
        )
        return queries.amend_performance_costs(
            spark, source, target=str(tmp_path / "books")
        ).first()

    assert [
        apply_correction(seq, fees).com_fees_per_rep
        for seq, fees in [(5, -50), (4, -40), (6, -60)]
    ] == [-50, -50, -60]
    assert_dates_table_complete(Books(spark, str(tmp_path / "books")))


@pytest.mark.parametrize("data", ["sample_dir", "messy_dir"])
def test_accepted_sale_creates_ticket_payment_and_priced_seat(
    spark, request, tmp_path, data
):
    source_dir = request.getfixturevalue(data)
    queries.ticket_sale_intake(spark, source_dir, target=str(tmp_path))
    books = Books(spark, str(tmp_path))
    source = open_tables(spark, source_dir)
    sales_df = books.read(intake.ACCEPTED_SALES).withColumn(
        "id_theater", F.col("id_theater_company")
    )
    seats_df = books.read(TICKET_SHOW)
    payments_df = books.tables.payment_date
    assert bag(books.read(TICKETS)) == bag(source.tickets) + bag(
        sales_df.select(*TICKETS.columns)
    )
    assert bag(payments_df) == bag(source.payment_date) | bag(
        sales_df.select("paid_on", *TICKETS.key)
    )
    assert bag(seats_df.select(*SEAT_KEY)) == bag(source.ticket_show) | bag(
        sales_df.select(*SEAT_KEY)
    )
    prices_df = rules.dynamic_price(spark, books.folder).select(*seats_df.columns)
    affected_df = prices_df.join(sales_df, list(PERFORMANCE_KEY), "left_semi").select(
        *seats_df.columns
    )
    assert bag(prices_df) >= bag(seats_df.dropna()) >= bag(affected_df) != bag([])
    assert bag(books.read(DATES)) == bag(
        seats_df.select("dat").union(payments_df.select("dat")).distinct()
    )


def test_rejected_donations_are_stored_with_reason(spark, tmp_path):
    source = write_source(
        tmp_path / "source",
        theater_company=[(1, "Owls", 5, 100)],
        donators=[(1,), (2,)],
        donation=[(1, 1, -30), (9, 1, 5), (1, 9, 5), (2, 1, None)],
    )
    assert bag(
        queries.donation_budget_update(spark, source, target=str(tmp_path / "books"))
    ) == bag([(1, 1, -30, 70)])
    rejected_df = (
        Books(spark, str(tmp_path / "books"))
        .read(budgets.REJECTED_GIFTS)
        .select("id_donator", "reason")
    )
    assert bag(rejected_df) == bag(
        [(9, "unknown_donor"), (1, "unknown_company"), (2, "missing_amount")]
    )


def test_instalments_are_due_monthly_and_first_is_not_paid_twice(spark, tmp_path):
    source = write_source(
        tmp_path / "source",
        theater_company=[(1, "Owls", 5, 100, "2021-12-31")],
        donators=[(1,), (2,)],
        donation=[(1, 1, 10, 4)],
        donation_feed=[
            (1, "2022-02-28 09:00", 2, 1, 7, None),
            (2, "2022-01-01 09:00", 1, 1, 99, 1),
        ],
    )
    target = str(tmp_path / "books")
    queries.donation_budget_update(spark, source, target=target)
    for day, expected in [
        (27, (1, 2, 20, 27, 120, "2022-01-31")),
        (28, (1, 4, 37, 10, 137, "2022-02-28")),
    ]:
        paid_df = queries.gift_instalment_run(
            spark, source, target=target, run_dates=[date(2022, 2, day)]
        )
        assert bag(paid_df) == bag([expected])


def test_month_end_close_is_idempotent_and_late_seats_are_credited_separately(
    spark, tmp_path
):
    seats = [("2021-01-31", 1, 25, 1, 2, 1, 5), ("2021-02-01", 2, 20, 1, 2, 1, 5)]
    source = write_source(
        tmp_path / "source", theater_company=[(1, "Owls", 5, 100)], ticket_show=seats
    )
    target = str(tmp_path / "books")

    def run_close(*run_dates):
        return bag(
            queries.month_end_close(spark, source, target=target, run_dates=run_dates)
        )

    assert run_close(date(2021, 2, 15)) == bag([(1, 1, 25, 125, "2021-02-01")])
    write_rows(
        tmp_path / "source/ticket_show.parquet/late.parquet",
        TICKET_SHOW,
        [("2021-01-05", 3, 10, 1, 2, 1, 5)],
    )
    assert run_close(date(2021, 3, 1), date(2021, 2, 1), date(2021, 3, 2)) == bag(
        [(1, 2, 45, 145, "2021-03-01")]
    )
    for _ in range(2):
        assert bag(queries.credit_late_seats(spark, source, target=target)) == bag(
            [(1, "2021-01-01", 25, 1, 10, 155)]
        )
    assert run_close(date(2021, 4, 1)) == bag([(1, 2, 45, 155, "2021-03-01")])


@pytest.mark.parametrize("text_format", ["csv", "json"])
def test_tables_round_trip_through_text_files(spark, messy_dir, tmp_path, text_format):
    export_dir = str(tmp_path / "files")
    target = str(tmp_path / "books")
    export_result_df = queries.export_text_files(
        spark, messy_dir, target=export_dir, text_format=text_format
    )
    assert bag(
        queries.load_text_files(
            spark, export_dir, target=target, text_format=text_format
        )
    ) == bag(export_result_df)
    loaded = open_tables(spark, target)
    source = open_tables(spark, messy_dir)
    for table in STORED_TABLES:
        assert bag(loaded[table].select(*table.columns)) == bag(source[table])


# Synthetic malformed records, keyed by position in a file of 1,000 otherwise valid records.
MALFORMED_DONOR_CASES = [
    ("csv", {1: '-1,"open quote', 700: ",no id"}),
    ("csv", {1: '-1,"open quote', 500: '-2,"and another'}),
    (
        "json",
        {
            1: "{}",
            2: '{"idDonator":1,"name":"x"}',
            3: '{"id_donator":-1,"name":"x"}',
            4: "[]",
            5: "null",
        },
    ),
]


@pytest.mark.parametrize(("text_format", "damaged"), MALFORMED_DONOR_CASES)
def test_import_quarantines_malformed_records_and_loads_valid_ones(
    spark, tmp_path, text_format, damaged
):
    valid_template = (
        '{0},"Donor {0}"'
        if text_format == "csv"
        else '{{"id_donator":{0},"label_donator":"Donor {0}"}}'
    )
    header = ["id_donator,label_donator"] if text_format == "csv" else []
    for table in STORED_TABLES:
        (tmp_path / table.name).mkdir()
    (tmp_path / "donators/file").write_text(
        "\n".join(
            header + [damaged.get(n, valid_template.format(n)) for n in range(1000)]
        )
    )
    queries.load_text_files(
        spark, str(tmp_path), target=str(tmp_path / "books"), text_format=text_format
    )
    books = Books(spark, str(tmp_path / "books"))
    assert bag(books.read(DONATORS)) == bag(
        (n, f"Donor {n}") for n in range(1000) if n not in damaged
    )
    corrupt_records = books.read(exchange.get_corrupt_records_table(DONATORS)).collect()
    assert sorted(row.unreadable_record for row in corrupt_records) == sorted(
        damaged.values()
    )


def test_monthly_export_preserves_rows_and_overwrites_previous_export(
    spark, messy_dir, tmp_path
):
    previous_source = write_source(
        tmp_path / "earlier", ticket_show=[("1999-09-09", 1, 25, 1, 1, 1, 5)]
    )
    for source in (previous_source, messy_dir):
        queries.export_monthly_tables(spark, source, target=str(tmp_path / "export"))
    exported_df = spark.read.parquet(str(tmp_path / "export/ticket_show"))
    seats_df = open_tables(spark, messy_dir).ticket_show
    assert exported_df.drop("month").dtypes == seats_df.dtypes
    assert bag(exported_df) == bag(
        seats_df.withColumn("month", F.trunc("dat", "month"))
    )


def test_report_run_accepts_report_names_and_parameters(spark, messy_dir, tmp_path):
    options = {
        "target": str(tmp_path),
        "reports": ["ticket_prices_on", "top_shows_by_capacity"],
    }
    queries.report_run(spark, messy_dir, **options)
    rerun_df = queries.report_run(
        spark, messy_dir, day=date(1900, 1, 1), k=2, **options
    )
    assert bag(rerun_df) == bag([("ticket_prices_on", 0), ("top_shows_by_capacity", 2)])
    with pytest.raises(ValueError, match="horoscope"):
        queries.report_run(spark, messy_dir, reports=["horoscope"])
