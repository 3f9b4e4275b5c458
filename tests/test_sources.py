"""Tests for the Books table store, directory publishing, scratch storage and text file I/O."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stagebook import Books, open_tables
from stagebook.session import run_concurrently, temporary_settings
from stagebook.sources.folders import (
    Location,
    materialize,
    publishing,
    create_scratch_folder,
    short_lived_scratch,
)
from stagebook.sources.schemas import (
    DONATORS,
    PAYMENT_DATE,
    THEATER_COMPANY,
    THEATER_HALL,
    Table,
)
from stagebook.sources.text_files import (
    CORRUPT_RECORD_COLUMN,
    publish_lines,
    read_text_table,
    write_text_table,
)
from tests.support import bag, write_source

NUMBERS = Table("numbers", {"id": "bigint"})
ODD_NUMBERS = NUMBERS.extended("odd_ones")


def test_changes_are_visible_to_other_readers_only_after_commit(spark, tmp_path):
    books = Books(spark, str(tmp_path))
    books.append(NUMBERS, spark.range(3))
    books.notes["stage"] = "first"
    assert books.read(NUMBERS).count() == 3
    assert Books(spark, str(tmp_path)).read(NUMBERS).isEmpty()
    books.commit()
    reopened = Books(spark, str(tmp_path))
    assert (reopened.read(NUMBERS).count(), reopened.notes) == (3, {"stage": "first"})


def test_books_and_scratch_tables_use_zstd_compression(spark, tmp_path):
    books = Books(spark, str(tmp_path))
    df = spark.range(0, 100, 1, 1)
    books.append(NUMBERS, df)
    books.append_split(df, F.col("id") % 2 == 0, NUMBERS, ODD_NUMBERS)
    books.prepare(NUMBERS, df.withColumn("step", F.lit(0)), "step")
    files = [
        *tmp_path.rglob("*.parquet"),
        *(file.removeprefix("file://") for file in materialize(df).inputFiles()),
    ]
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression for file in files
    } == {"ZSTD"}


def test_second_concurrent_writer_fails_to_commit(spark, tmp_path):
    first_writer = Books(spark, str(tmp_path))
    second_writer = Books(spark, str(tmp_path))
    first_writer.append(NUMBERS, spark.range(1))
    first_writer.commit()
    with pytest.raises(FileExistsError):
        second_writer.commit()
    assert Books(spark, str(tmp_path)).read(NUMBERS).count() == 1


def test_books_reference_source_table_until_copied_in(spark, tmp_path):
    source = write_source(tmp_path / "source", donators=[(1, "One")])
    target = str(tmp_path / "books")
    books = Books(spark, target, source)
    books.append(DONATORS, spark.sql("SELECT 2 AS id_donator, 'Two' AS label_donator"))
    books.commit()
    assert bag(open_tables(spark, target).donators) == bag([(1, "One"), (2, "Two")])
    assert len(books.copy_in(DONATORS)) == 1 and not books.copy_in(DONATORS)
    books.commit()
    write_source(tmp_path / "source", donators=[(3, "Three")])
    assert bag(open_tables(spark, target).donators) == bag([(1, "One"), (2, "Two")])


def test_read_applies_latest_updates_until_table_is_replaced(spark, tmp_path):
    source = write_source(
        tmp_path / "source", donators=[(1, "One"), (2, "Two"), (3, "Three")]
    )
    books = Books(spark, str(tmp_path / "books"), source)
    for updates in ([(1, "Uno"), (2, "Dos")], [(1, None)], [(9, "Nine")]):
        books.update(DONATORS, spark.createDataFrame(updates, DONATORS.schema))
    books.compact()
    assert bag(books.read(DONATORS)) == bag([(1, None), (2, "Dos"), (3, "Three")])
    assert not any(
        "revised" in file
        for file in books.read(DONATORS).select("id_donator").inputFiles()
    )
    books.replace(DONATORS, spark.createDataFrame([(2, "Deux")], DONATORS.schema))
    assert bag(books.read(DONATORS)) == bag([(2, "Deux")])


def test_compaction_preserves_rows_and_reports_unused_folders(spark, tmp_path):
    books = Books(spark, str(tmp_path))
    for start in (0, 4, 8):
        books.append_split(
            spark.range(start, start + 4), F.col("id") % 2 == 0, NUMBERS, ODD_NUMBERS
        )
    assert books.unused_folders() == []
    assert books.compact() == ["numbers", "odd_ones"]
    assert [Path(folder).parent.name for folder in books.unused_folders()] == [
        "numbers"
    ] * 2 + ["odd_ones"] * 2
    assert bag(books.read(NUMBERS)) == bag(spark.range(0, 12, 2))
    assert bag(books.read(ODD_NUMBERS)) == bag(spark.range(1, 12, 2))


def test_publishing_replaces_output_only_after_successful_write(spark, tmp_path):
    output_dir = str(tmp_path / "report")
    publish_lines(spark.sql("SELECT 'first'"), output_dir)
    with pytest.raises(RuntimeError), publishing(spark, output_dir) as staging_dir:
        spark.sql("SELECT 'half'").write.text(staging_dir)
        raise RuntimeError("stopped")
    assert bag(spark.read.text(output_dir)) == bag([("first",)])
    assert bag(publish_lines(spark.sql("SELECT 'second'"), output_dir)) == bag(
        [("second",)]
    )
    assert [file.read_text() for file in tmp_path.glob("_earlier/*/*.txt")] == [
        "first\n"
    ]


def test_short_lived_scratch_deletes_only_files_created_in_its_scope(spark):
    outer_df = materialize(spark.range(3))
    with short_lived_scratch(spark):
        (scoped_df,) = run_concurrently(spark, materialize, [spark.range(2)])
        files = [Location(spark, file) for file in scoped_df.inputFiles()]
        assert all(file.exists() for file in files)
    assert files and not any(file.exists() for file in files)
    assert outer_df.count() == 3


def test_scratch_folder_requires_shared_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(sparkContext=context, conf={}))


# Synthetic edge cases for text serialization.
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    '"',
    '""',
    "\\",
    '\\"',
    "\\N",
    "null",
    "#x",
    "\r",
    "a\r\nb",
    '"\n"',
    "\n\0",
    "\ufeff",
    "é🎭",
]


@pytest.mark.parametrize("text_format", ["csv", "json"])
@settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(texts=st.lists(st.text(" \t\r\n\",\\'#\0aé") | st.text(), min_size=60))
def test_text_round_trip_preserves_arbitrary_strings(
    spark, tmp_path_factory, text_format, texts
):
    base_dir = tmp_path_factory.mktemp("text")
    values = [*EDGE_CASE_STRINGS, *texts]
    halls = [
        (n, label, n, city)
        for n, (label, city) in enumerate(zip(values, reversed(values)))
    ]
    halls_df = open_tables(
        spark, write_source(base_dir, theater_hall=halls)
    ).theater_hall
    write_text_table(halls_df, THEATER_HALL, str(base_dir / "text"), text_format)
    round_trip_df = read_text_table(
        spark, THEATER_HALL, str(base_dir / "text"), text_format
    )
    assert bag(round_trip_df) == bag((*hall, None) for hall in halls)


# Synthetic malformed records: an invalid date, a non-numeric value in a numeric column, and a truncated line.
MALFORMED_LINES = {
    "csv": [
        "id_theater,label_theater,hall_capacity,budget,budget_month",
        "1,Mill,9,10.50,03-02-2012",
        "2,Barn,9,10.50,30-02-2012",
        "3,Shed,many,10.50,03-02-2012",
        "4,Hut",
    ],
    "json": [
        '{"id_theater":1,"label_theater":"Mill","hall_capacity":9,"budget":10.50,"budget_month":"03-02-2012"}',
        '{"id_theater":2,"budget_month":"30-02-2012"}',
        '{"id_theater":3,"hall_capacity":"many"}',
        '{"id_theater":4,"label_th',
    ],
}


@pytest.mark.parametrize("text_format", MALFORMED_LINES)
def test_malformed_records_are_preserved_in_corrupt_record_column(
    spark, tmp_path: Path, text_format
):
    (tmp_path / "records").write_text("\n".join(MALFORMED_LINES[text_format]) + "\n")
    rows = read_text_table(spark, THEATER_COMPANY, str(tmp_path), text_format).collect()
    assert bag(row[:-1] for row in rows if row[CORRUPT_RECORD_COLUMN] is None) == bag(
        [(1, "Mill", 9, 10.5, "2012-02-03")]
    )
    assert [
        row[CORRUPT_RECORD_COLUMN] for row in rows if row[CORRUPT_RECORD_COLUMN]
    ] == MALFORMED_LINES[text_format][-3:]


def test_csv_is_split_across_partitions_unless_it_has_multiline_values(spark, tmp_path):
    lines = ["id_donator,label_donator", *(f'{n},"Donor, {n}"' for n in range(5000))]
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "10k"}):
        for name, last_record, should_split in [
            ("flat", "-1,x", True),
            ("spanning", '-1,"two\nlines"', False),
        ]:
            (tmp_path / name).write_text("\n".join([*lines, last_record]))
            df = read_text_table(spark, DONATORS, str(tmp_path / name), "csv")
            partition_ids = [
                row[-1]
                for row in df.select("*", F.spark_partition_id()).collect()
                if row[CORRUPT_RECORD_COLUMN] is None
            ]
            assert (
                len(partition_ids) == 5001
                and (len(set(partition_ids)) > 1) == should_split
            )


def test_rejects_csv_header_that_does_not_match_schema(spark, tmp_path):
    (tmp_path / "records").write_text(
        "dat,id_show,price_ticket,id_ticket,id_theater\n01-01-2020,1,2,3,4\n"
    )
    with pytest.raises(Exception, match="header"):
        read_text_table(spark, PAYMENT_DATE, str(tmp_path), "csv").collect()
