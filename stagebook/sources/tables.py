"""The collection of input DataFrames used by reports and rules."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stagebook.sources.schemas import SOURCE_TABLES, Table


def table_path(source_dir: str, table: Table) -> str:
    """Return a table's path in a source directory: a single Parquet file or a directory of them."""
    return f"{source_dir}/{table.name}.parquet"


def read_table(spark: SparkSession, source_dir: str, table: Table) -> DataFrame:
    """Read a table from a source directory with its declared schema."""
    return spark.read.schema(table.schema).parquet(table_path(source_dir, table))


class Tables:
    """The ten stored tables and three feeds, each loaded lazily on first access.

    ``loader`` supplies each DataFrame, so the same jobs can run on files, on a catalog
    (``Tables(lambda table: spark.table(table.name))``) or on existing DataFrames (``Tables.of``).
    """

    theater_hall: DataFrame
    theater_company: DataFrame
    shows: DataFrame
    theater_customer: DataFrame
    donators: DataFrame
    donation: DataFrame
    representation: DataFrame
    tickets: DataFrame
    payment_date: DataFrame
    ticket_show: DataFrame
    booking_feed: DataFrame
    ticket_feed: DataFrame
    donation_feed: DataFrame

    def __init__(self, loader: Callable[[Table], DataFrame]):
        self._open_table = loader

    @classmethod
    def of(cls, **dataframes: DataFrame) -> Tables:
        """Create an instance from DataFrames keyed by table name. Only the tables a job reads are required."""
        return cls(lambda table: dataframes[table.name])

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SOURCE_TABLES:
            raise AttributeError(f"no table named {name}")
        df = self._open_table(SOURCE_TABLES[name])
        setattr(self, name, df)
        return df

    def __getitem__(self, table: Table) -> DataFrame:
        return getattr(self, table.name)

    def create_views(self) -> None:
        """Register each table as a temporary view of the same name, for ad hoc SQL."""
        for name, table in SOURCE_TABLES.items():
            self[table].createOrReplaceTempView(name)
