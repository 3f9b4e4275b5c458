"""Test the command-line interface."""

from datetime import date
from decimal import Decimal

import pytest

from stagebook import Books
from stagebook.cli import build_parser, main
from stagebook.plans import budgets
from stagebook.reports.queries import top_shows_by_capacity
from tests.support import bag, write_source


def parse_query_options(*arguments):
    parsed = vars(build_parser().parse_args(arguments))
    return {
        name: value
        for name, value in parsed.items()
        if name not in ("command", "data_dir", "output")
    }


def test_options_are_parsed_as_query_parameter_types():
    assert parse_query_options("sold_out_home", "data") == {}
    assert parse_query_options(
        "sold_out_home", "data", "--day", "2020-01-02", "--price", "19.99"
    ) == {
        "day": date(2020, 1, 2),
        "price": Decimal("19.99"),
    }
    assert parse_query_options("budget_ledger", "data", "--no-box-office") == {
        "box_office": False
    }
    assert parse_query_options("stream_budget", "data", "--files-per-batch", "3") == {
        "files_per_batch": 3
    }


@pytest.mark.parametrize(
    "arguments",
    [["sold_out_home", "data", "--price", "free"], ["sql", "data"], ["horoscope"]],
)
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit):
        build_parser().parse_args(arguments)


def test_output_option_writes_full_result(spark, messy_dir, tmp_path):
    main(
        [
            "top_shows_by_capacity",
            messy_dir,
            "--k",
            "2",
            "--output",
            str(tmp_path / "top"),
        ]
    )
    assert bag(spark.read.parquet(str(tmp_path / "top"))) == bag(
        top_shows_by_capacity(spark, messy_dir, k=2)
    )


def test_append_enforces_foreign_keys(spark, tmp_path):
    target_dir = str(tmp_path / "books")
    data_dir = write_source(
        tmp_path / "new",
        theater_company=[(1, "Owls")],
        shows=[(1, "Dusk", 1), (2, "Dawn", 9)],
    )
    for table in ("theater_company", "shows"):
        main(["append", data_dir, "--table", table, "--target", target_dir])
    assert bag(Books(spark, target_dir).tables.shows) == bag([(1, "Dusk", 1)])


def test_books_can_be_closed_compacted_and_queried(spark, messy_dir, tmp_path, capsys):
    target_dir = str(tmp_path)
    main(
        [
            "month_end_close",
            messy_dir,
            "--target",
            target_dir,
            "--run-dates",
            "2019-01-01",
            "2020-01-01",
            "2021-01-01",
        ]
    )
    journal = bag(Books(spark, target_dir).read(budgets.JOURNAL))
    main(["compact", target_dir])
    assert bag(Books(spark, target_dir).read(budgets.JOURNAL)) == journal
    assert "/journal/" in capsys.readouterr().out
    main(
        [
            "sql",
            target_dir,
            "--statement",
            "SELECT 'companies: ' || count(*) FROM theater_company",
        ]
    )
    assert "companies: 9" in capsys.readouterr().out
