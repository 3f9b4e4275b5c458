"""``Books``: a transactional store of the Parquet tables maintained by the ingestion, budget and streaming jobs.

One sale changes three tables, and one posting changes the journal and a budget. To keep them
consistent, every write goes to a new folder, and a job commits by saving a small JSON manifest that
lists each table's folders. Readers use the latest manifest. A job that fails before committing
leaves no visible changes and can safely be rerun.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stagebook.session import run_concurrently
from stagebook.sources.folders import (
    Location,
    compact_writer,
    create_scratch_folder,
    unique_name,
)
from stagebook.sources.schemas import (
    DONATION,
    ID,
    MONEY,
    REPRESENTATION,
    SOURCE_TABLES,
    THEATER_COMPANY,
    TICKET_SHOW,
    TOTAL,
    Table,
)
from stagebook.sources.tables import Tables, read_table
from stagebook.sources.warehouse import CATALOG_PREFIX, load_catalog_tables

# Columns the store adds to the source schemas: for a company, the total posted to its budget and its
# budget_month before posting; for a performance, the seq of the request that last amended it; for a seat,
# its discounted price; and for a donation from the feed, its date.
EXTENDED_TABLES = {
    DONATION: DONATION.extended(DONATION.name, given_on="date"),
    THEATER_COMPANY: THEATER_COMPANY.extended(
        THEATER_COMPANY.name, budget=TOTAL, posted=TOTAL, opened_on="date"
    ),
    REPRESENTATION: REPRESENTATION.extended(REPRESENTATION.name, amended_by=ID),
    TICKET_SHOW: TICKET_SHOW.extended(TICKET_SHOW.name, price_paid=MONEY),
}

_PARTITION_COLUMN = "bucket"


def get_revisions_table(table: Table) -> Table:
    """Return the table that stores row updates for ``table``. The highest revision of each key is current."""
    return EXTENDED_TABLES.get(table, table).extended(
        f"revised_{table.name}", revision="bigint"
    )


def collect_partitions(table: Table, df: DataFrame) -> set[str]:
    """Collect the table's distinct partition values for the rows in ``df``. Triggers one small Spark job."""
    return {
        str(value) for (value,) in df.selectExpr(table.partition).distinct().collect()
    }


class Books:
    """A versioned table store in ``folder``, layered over the read-only ``source`` folder.

    A table that hasn't been replaced consists of the source rows plus any appended rows.
    The source path is persisted, so it only needs to be passed once. Without a folder, the store uses
    scratch space that lasts until the application ends, which is useful for dry runs.

    Changes are visible to this instance immediately and to other readers after ``commit``. Only one
    writer is supported at a time: a commit fails if another writer has committed since the store was opened.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, source: str | None = None
    ):
        self.spark = spark
        self.folder = Location(
            spark, folder or create_scratch_folder(spark)
        ).qualified()
        latest_commit = Location(spark, f"{self.folder}/_commits/*.json").last_match()
        manifest = (
            json.loads(Location(spark, latest_commit).read_text())
            if latest_commit
            else {}
        )
        self.source = (
            Location(spark, source).qualified() if source else manifest.get("source")
        )
        self.notes: dict[str, str] = manifest.get("notes", {})
        self.generation: int = manifest.get("generation", 0)
        self._version: int = manifest.get("version", 0)
        self._revisions: int = manifest.get("revisions", 0)
        self._parts: dict[str, list[str]] = manifest.get("parts", {})
        self._replaced: set[str] = set(manifest.get("replaced", ()))

    @property
    def tables(self) -> Tables:
        """The theater network's tables, read from this store."""
        return Tables(self.read)

    def holds(self, table: Table) -> bool:
        """Return whether the store has any data folders for the table."""
        return bool(self._parts.get(table.name))

    def read(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the table, or the given partitions of it. The result is empty if the table was never written."""
        parts = self._parts_in(table, partitions)
        if not self._extends_source(table):
            return self._revised(table, self._read_parts(table, parts))
        source_df = _align_to_schema(read_table(self.spark, self.source, table), table)
        return self._revised(
            table,
            (
                source_df.unionByName(self._read_parts(table, parts))
                if parts
                else source_df
            ),
        )

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append rows to the table and return them as written."""
        if table.partition:
            parts = list(
                self.prepare(
                    table,
                    df.withColumn(_PARTITION_COLUMN, F.expr(table.partition)),
                    _PARTITION_COLUMN,
                ).values()
            )
        else:
            parts = [f"{table.name}/{unique_name()}"]
            compact_writer(_align_to_schema(df, table)).parquet(*self._paths(parts))
        self.include(table, *parts)
        return self._read_parts(table, parts)

    def prepare(
        self, table: Table, df: DataFrame, partition_col: str
    ) -> dict[str, str]:
        """Stage rows in one folder per value of ``partition_col``, and return the folders for ``include``."""
        root = f"{table.name}/{unique_name()}"
        sorted_df = (
            _align_to_schema(df, table, partition_col)
            .hint("rebalance", partition_col)
            .sortWithinPartitions(partition_col, *table.key[:1])
        )
        compact_writer(sorted_df).partitionBy(partition_col).parquet(
            f"{self.folder}/{root}"
        )
        values = (
            folder.rpartition("=")[2]
            for folder in self._locate(f"{root}/{partition_col}=*").matches()
        )
        return {value: f"{root}/{partition_col}={value}" for value in values}

    def include(self, table: Table, *parts: str) -> None:
        """Register already written folders as part of the table."""
        self._parts.setdefault(table.name, []).extend(parts)

    def append_all(
        self, dfs_by_table: Mapping[Table, DataFrame]
    ) -> dict[Table, DataFrame]:
        """Append rows to several tables concurrently, and return them as written."""
        written_dfs = run_concurrently(
            self.spark,
            lambda table: self.append(table, dfs_by_table[table]),
            dfs_by_table,
        )
        return dict(zip(dfs_by_table, written_dfs))

    def append_split(
        self,
        df: DataFrame,
        is_valid: Column,
        table: Table,
        quarantine: Table,
        order: Sequence[str] = (),
    ) -> DataFrame:
        """Append valid rows to ``table`` and the rest to ``quarantine``, and return the valid rows.

        The rows are computed and written once, using the quarantine schema. Each file is
        sorted by ``order``, so that later range filters on those columns can skip most of the file.
        """
        part_name = unique_name()
        flagged_df = _align_to_schema(df, quarantine).withColumn(
            "passed", F.coalesce(is_valid, F.lit(False))
        )
        writer = compact_writer(
            flagged_df.sortWithinPartitions("passed", *order) if order else flagged_df
        )
        writer.partitionBy("passed").parquet(f"{self.folder}/{table.name}/{part_name}")
        invalid_location = self._locate(f"{table.name}/{part_name}/passed=false")
        if invalid_location.exists():
            invalid_location.move_to(self._locate(f"{quarantine.name}/{part_name}"))
            self.include(quarantine, f"{quarantine.name}/{part_name}")
        valid_part = f"{table.name}/{part_name}/passed=true"
        new_parts = [valid_part] if self._locate(valid_part).exists() else []
        self.include(table, *new_parts)
        return self._read_parts(table, new_parts)

    def clear(self, *tables: Table) -> None:
        """Truncate the tables. Their files aren't deleted, so DataFrames read earlier remain valid."""
        for table in tables:
            self._parts[table.name] = []
            self._parts.pop(get_revisions_table(table).name, None)
            self._replaced.add(table.name)

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        self.clear(table)
        return self.append(table, df)

    def replace_partitions(
        self, table: Table, partitions: Collection[str], df: DataFrame
    ) -> None:
        """Overwrite the given partitions with ``df``, leaving the others unchanged."""
        replaced_parts = self._parts_in(table, partitions)
        self._parts[table.name] = [
            part
            for part in self._parts.get(table.name, [])
            if part not in replaced_parts
        ]
        self.append(table, df)

    def update(self, table: Table, df: DataFrame) -> None:
        """Update stored rows by key with the values in ``df``. Only the updates are written."""
        self.append(
            get_revisions_table(table),
            df.withColumn("revision", F.lit(self.take_revisions())),
        )

    def take_revisions(self, count: int = 1) -> int:
        """Allocate the next ``count`` revision numbers and return the first."""
        self._revisions += count
        return self._revisions - count

    def copy_in(self, *tables: Table) -> dict[Table, DataFrame]:
        """Copy any of the tables that still depend on the source into the store, and return the new copies."""
        dfs_to_copy = {
            table: self.read(table) for table in tables if self._extends_source(table)
        }
        self.clear(*dfs_to_copy)
        return self.append_all(dfs_to_copy)

    def start_over(self) -> None:
        """Reset all tables and notes, and begin a new ``generation``, in which streams restart from scratch."""
        self.generation += 1
        self.notes, self._parts, self._replaced = {}, {}, set()

    def commit(self) -> None:
        """Atomically publish all pending changes to other readers."""
        version = self._version + 1
        manifest = {
            "version": version,
            "generation": self.generation,
            "revisions": self._revisions,
            "source": self.source,
            "parts": self._parts,
            "replaced": sorted(self._replaced),
            "notes": self.notes,
        }
        temp_file = self._locate(f"_commits/{unique_name()}.draft")
        temp_file.write_text(json.dumps(manifest, indent=1))
        temp_file.move_to(self._locate(_commit_file_path(version)))
        self._version = version

    def compact(self) -> list[str]:
        """Merge each table's appended folders into one, and return the names of the compacted tables.

        A table's first folder, which usually holds its full history, isn't rewritten. Partitioned tables are skipped.
        """
        unpartitioned = {
            name: parts
            for name, parts in self._parts.items()
            if f"/{_PARTITION_COLUMN}=" not in "".join(parts)
        }
        fragmented_tables = sorted(
            name for name, parts in unpartitioned.items() if len(parts) > 2
        )
        for name in fragmented_tables:
            base_part, *appended_parts = self._parts[name]
            df = self.spark.read.options(
                mergeSchema=True, recursiveFileLookup=True
            ).parquet(*self._paths(appended_parts))
            merged_part = f"{name}/{unique_name()}"
            compact_writer(df.hint("rebalance")).parquet(f"{self.folder}/{merged_part}")
            self._parts[name] = [base_part, merged_part]
        return fragmented_tables

    def unused_folders(self) -> list[str]:
        """List unreferenced folders: those of replaced tables and of uncommitted jobs, failed or still running."""
        parts = [part for table_parts in self._parts.values() for part in table_parts]
        referenced_folders = set(
            self._paths(["/".join(part.split("/")[:2]) for part in parts])
        )
        all_folders = self._locate("[!_]*/" + "[0-9a-f]" * len(unique_name())).matches()
        return [folder for folder in all_folders if folder not in referenced_folders]

    def _extends_source(self, table: Table) -> bool:
        return (
            self.source is not None
            and table.name in SOURCE_TABLES
            and table.name not in self._replaced
        )

    def _parts_in(self, table: Table, partitions: Collection[str] | None) -> list[str]:
        parts = self._parts.get(table.name, [])
        return [
            part
            for part in parts
            if partitions is None or part.rpartition("=")[2] in partitions
        ]

    def _revised(self, table: Table, df: DataFrame) -> DataFrame:
        """Apply the latest update to each row. Spark eliminates the join if a query reads only key columns."""
        if not self.holds(get_revisions_table(table)):
            return df
        value_cols = [column for column in df.columns if column not in table.key]
        latest = F.max_by(F.struct(*value_cols), "revision").alias("latest")
        joined_df = df.join(
            self.read(get_revisions_table(table)).groupBy(*table.key).agg(latest),
            list(table.key),
            "left",
        )
        current = F.coalesce("latest", F.struct(*value_cols))
        return joined_df.select(
            *(
                current[name].alias(name) if name in value_cols else name
                for name in df.columns
            )
        )

    def _locate(self, path: str) -> Location:
        return Location(self.spark, f"{self.folder}/{path}")

    def _paths(self, parts: list[str]) -> list[str]:
        return [f"{self.folder}/{part}" for part in parts]

    def _read_parts(self, table: Table, parts: list[str]) -> DataFrame:
        stored_table = EXTENDED_TABLES.get(table, table)
        if not parts:
            null_exprs = [
                f"CAST(NULL AS {dtype}) AS {column}"
                for column, dtype in stored_table.columns.items()
            ]
            return self.spark.range(1).selectExpr(*null_exprs).limit(0)
        return (
            self.spark.read.schema(stored_table.schema)
            .option("recursiveFileLookup", True)
            .parquet(*self._paths(parts))
        )


def _commit_file_path(version: int) -> str:
    return f"_commits/{version:012d}.json"


def _has_initial_commit(spark: SparkSession, folder: str) -> bool:
    """Check whether the folder has a first commit, using a DataFrameReader so reports need only the public API."""
    # Given a single path, Spark would also look for a streaming metadata log there, and warn if the path is missing.
    try:
        spark.read.text(2 * [f"{folder}/{_commit_file_path(1)}"]).schema
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True


def _align_to_schema(df: DataFrame, table: Table, *extra_cols: str) -> DataFrame:
    """Cast ``df`` to the table's stored schema, keeping ``extra_cols``. Missing store-only columns become null."""
    input_cols = {*table.columns, *df.columns}
    column_types = EXTENDED_TABLES.get(table, table).columns
    return df.selectExpr(
        *(
            f"CAST({column if column in input_cols else 'NULL'} AS {dtype}) AS {column}"
            for column, dtype in column_types.items()
        ),
        *extra_cols,
    )


def open_tables(spark: SparkSession, folder: str) -> Tables:
    """Open the tables in a source folder (``<table>.parquet``), a ``Books`` store or ``catalog:<database>``."""
    if str(folder).startswith(CATALOG_PREFIX):
        return load_catalog_tables(spark, folder.removeprefix(CATALOG_PREFIX))
    if _has_initial_commit(spark, folder):
        return Books(spark, folder).tables
    return Tables(lambda table: read_table(spark, folder, table))
