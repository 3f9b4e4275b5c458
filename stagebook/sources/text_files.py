"""Lossless reading and writing of tables as CSV with a header or as JSON Lines, using day-first dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stagebook.functions.conditions import any_null
from stagebook.functions.dates import DAY_FIRST_FORMAT
from stagebook.sources.folders import publishing, unique_name
from stagebook.sources.schemas import Table

CORRUPT_RECORD_COLUMN = "unreadable_record"

# CSV follows RFC 4180: quotes are escaped by doubling and whitespace is significant.
# Null is written as an empty field, and the empty string as "".
FORMAT_OPTIONS = {
    "csv": {
        "dateFormat": DAY_FIRST_FORMAT,
        "header": True,
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
    "json": {"dateFormat": DAY_FIRST_FORMAT},
}
_READ_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
    "enableDateTimeParsingFallback": False,
}

# Compressed files and multiline CSV files aren't splittable across tasks, so keep files small.
ROWS_PER_FILE = 1_000_000
COMPRESSION = "gzip"

_QUOTED_TEXT_PATTERN = '(?:[^"]++|"")*+'
_FIELD_PATTERN = f'(?:"{_QUOTED_TEXT_PATTERN}"|[^",]*+)'
_OPENS_VALUE = rf'^(?:{_FIELD_PATTERN},)*+"{_QUOTED_TEXT_PATTERN}\z'
_CLOSES_VALUE = rf'^{_QUOTED_TEXT_PATTERN}"(?:,{_FIELD_PATTERN})*+\z'
_FILE_PATH_COLUMN = "_metadata.file_path"


def write_text_table(
    df: DataFrame,
    table: Table,
    output_dir: str,
    file_format: str,
    compression: str = COMPRESSION,
) -> None:
    """Publish a table as a directory of ``csv`` or ``json`` files, uncompressed if ``compression`` is ``none``."""
    writer = (
        df.select(*table.columns)
        .write.format(file_format)
        .option("compression", compression)
    )
    with publishing(df.sparkSession, output_dir) as staging_path:
        writer.options(
            **FORMAT_OPTIONS[file_format], maxRecordsPerFile=ROWS_PER_FILE
        ).save(staging_path)


def read_text_table(
    spark: SparkSession, table: Table, path: str, file_format: str
) -> DataFrame:
    """Read ``csv`` or ``json`` files, optionally compressed, with a table's declared schema.

    Malformed records are preserved in full in the extra column ``unreadable_record``, which is null for valid
    ones. A record is malformed if it has a type mismatch, a missing key, an unknown field or an unclosed quote.
    A CSV header that doesn't match the schema raises an error.
    """
    return {"csv": _read_csv, "json": _read_json}[file_format](spark, table, path)


def publish_lines(lines: DataFrame, output_dir: str) -> DataFrame:
    """Publish a single string column as UTF-8 text files, one line per row, and read the result back."""
    spark = lines.sparkSession
    with publishing(spark, output_dir) as staging_path:
        lines.write.text(staging_path, lineSep="\n")
    return spark.read.text(output_dir, lineSep="\n").toDF("line")


def _read_json(spark: SparkSession, table: Table, path: str) -> DataFrame:
    record = F.from_json(
        "value",
        _schema_with_corrupt_column(table),
        FORMAT_OPTIONS["json"] | _READ_OPTIONS,
    )
    df = (
        spark.read.text(path)
        .where(F.trim("value") != "")
        .select("value", F.inline(F.array(record)))
    )
    # Every field has a colon, so only reparse lines with more colons than non-null values to check their field names.
    has_extra_colons = _count_occurrences(":") > sum(
        F.isnotnull(column).cast("int") for column in table.columns
    )
    has_unknown_fields = (
        F.size(F.array_except(F.json_object_keys("value"), F.lit(list(table.columns))))
        > 0
    )
    return _mark_corrupt_records(
        df,
        table,
        F.when(has_extra_colons, has_unknown_fields) | any_null(table.key),
        F.col("value"),
    )


def _read_csv(spark: SparkSession, table: Table, path: str) -> DataFrame:
    """Read CSV files, splitting them across tasks unless they contain multiline values.

    Files with unbalanced quotes are parsed line by line, so an unclosed quote can't consume subsequent records.
    """
    # Spark reads "" as null by default, so read it as a sentinel and restore it afterwards.
    empty_sentinel = unique_name()
    options = (
        FORMAT_OPTIONS["csv"]
        | _READ_OPTIONS
        | {"enforceSchema": False, "emptyValue": empty_sentinel}
    )
    string_columns = [
        column for column, dtype in table.columns.items() if dtype == "string"
    ]
    multiline_files, malformed_files = (
        _find_files_with_open_quotes(spark.read.text(path), table)
        if string_columns
        else ([], [])
    )

    def read_files(multi_line: bool) -> DataFrame:
        return (
            spark.read.schema(_schema_with_corrupt_column(table))
            .options(**options, multiLine=multi_line)
            .csv(path)
        )

    df = read_files(False).where(
        ~F.col(_FILE_PATH_COLUMN).isin(multiline_files + malformed_files)
    )
    if multiline_files:
        df = df.union(
            read_files(True).where(F.col(_FILE_PATH_COLUMN).isin(multiline_files))
        )
    if malformed_files:
        lines = spark.read.text(path).where(
            F.col(_FILE_PATH_COLUMN).isin(malformed_files)
            & ~_is_header(table)
            & (F.col("value") != "")
        )
        parsed = lines.select(
            "value",
            F.inline(
                F.array(
                    F.from_csv("value", _schema_with_corrupt_column(table), options)
                )
            ),
        )
        df = df.union(
            _mark_corrupt_records(parsed, table, _has_odd_quotes(), F.col("value"))
        )
    df = df.withColumns(
        {
            column: F.when(F.col(column) == empty_sentinel, "").otherwise(F.col(column))
            for column in string_columns
        }
    )
    record_text = F.to_csv(F.struct(*table.columns), FORMAT_OPTIONS["csv"])
    return _mark_corrupt_records(df, table, any_null(table.key), record_text)


def _find_files_with_open_quotes(
    lines: DataFrame, table: Table
) -> tuple[list[str], list[str]]:
    """Return files in which a line ends inside a quote, split into multiline (balanced quotes) and malformed."""
    has_odd_quotes = _has_odd_quotes()
    line = F.col("value")
    file_stats = lines.groupBy(F.col(_FILE_PATH_COLUMN).alias("file")).agg(
        F.count_if(has_odd_quotes).alias("odd"),
        F.count_if(has_odd_quotes & ~line.rlike(_OPENS_VALUE)).alias("cannot_open"),
        F.count_if(has_odd_quotes & ~line.rlike(_CLOSES_VALUE)).alias("cannot_close"),
        F.bool_or(_is_header(table)).alias("has_header"),
    )
    multiline_files, malformed_files = [], []
    for stats in file_stats.where(F.col("odd") > 0).collect():
        if not stats.has_header:
            raise ValueError(f"{stats.file} doesn't have the header of {table.name}")
        is_balanced = (
            stats.odd % 2 == 0
            and 2 * max(stats.cannot_open, stats.cannot_close) <= stats.odd
        )
        (multiline_files if is_balanced else malformed_files).append(stats.file)
    return multiline_files, malformed_files


def _has_odd_quotes() -> Column:
    return F.col("value").contains('"') & (_count_occurrences('"') % 2 == 1)


def _count_occurrences(char: str) -> Column:
    """Count the occurrences of an ASCII character in each line."""
    return F.octet_length("value") - F.octet_length(F.replace("value", F.lit(char)))


def _is_header(table: Table) -> Column:
    return F.col("value").rlike('(?i)^"?' + '"?,"?'.join(table.columns) + '"?$')


def _schema_with_corrupt_column(table: Table) -> str:
    return f"{table.schema}, {CORRUPT_RECORD_COLUMN} string"


def _mark_corrupt_records(
    df: DataFrame, table: Table, is_corrupt: Column, record_text: Column
) -> DataFrame:
    return df.select(
        *table.columns,
        F.coalesce(CORRUPT_RECORD_COLUMN, F.when(is_corrupt, record_text)).alias(
            CORRUPT_RECORD_COLUMN
        ),
    )
