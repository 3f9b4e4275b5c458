"""Shared streaming infrastructure: file sources, checkpoints, triggers and commits to the ``Books`` store."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import TypedDict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stagebook.session import temporary_settings
from stagebook.sources.books import Books
from stagebook.sources.folders import materialize, short_lived_scratch
from stagebook.sources.schemas import Table

BatchHandler = Callable[[Books, DataFrame], object]


class StreamOptions(TypedDict, total=False):
    """Options that every streaming query forwards to ``StreamJob``."""

    target: str
    files_per_batch: int
    every: str


class StreamJob:
    """A named job that streams tables from a source directory and writes its results to a ``Books`` store.

    New Parquet files in ``<source>/<table>.parquet/`` are processed oldest first, up to
    ``files_per_batch`` per micro-batch. The job stops after processing all available data,
    unless ``every`` sets a processing-time trigger interval such as ``"1 minute"``.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        source: str,
        target: str | None = None,
        files_per_batch: int | None = None,
        every: str | None = None,
    ):
        self._spark = spark
        self._source = source
        books = Books(spark, target)
        self._target = books.folder
        self._checkpoint = f"{books.folder}/_checkpoints/{name}-{books.generation}"
        self._progress = f"last_batch_of_{name}"
        # By default Spark skips files that are a week older than the newest one it has seen.
        self._read_options: dict[str, str | int] = {"maxFileAge": "36500d"}
        if files_per_batch:
            self._read_options["maxFilesPerTrigger"] = files_per_batch
        self._trigger = {"processingTime": every} if every else {"availableNow": True}

    def books(self) -> Books:
        """Open the ``Books`` store at its latest commit."""
        return Books(self._spark, self._target, self._source)

    def follow(self, table: Table) -> DataFrame:
        """Read a table as a stream with its declared schema."""
        # Using a glob lets the path refer to either a single file or a directory.
        pattern = f"{self._source}/{{{table.name}.parquet}}"
        return (
            self._spark.readStream.schema(table.schema)
            .options(**self._read_options)
            .parquet(pattern)
        )

    def start(
        self, stream_df: DataFrame, handler: BatchHandler, output_mode: str = "append"
    ) -> StreamingQuery:
        """Start a query that calls ``handler`` on each micro-batch and commits its writes.

        Spark may replay the last batch after a failure. The batch id is committed together with
        the data, so each batch is applied exactly once.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Handlers read the batch several times. Materializing it executes the streaming plan only
            # once, and lets the handler's joins run in a session with adaptive query execution.
            with short_lived_scratch(self._spark):
                self._apply_once(handler, materialize(batch_df, self._spark), batch_id)

        writer = stream_df.writeStream.outputMode(output_mode).option(
            "checkpointLocation", self._checkpoint
        )
        return writer.trigger(**self._trigger).foreachBatch(process_batch).start()

    def run(
        self,
        stream_df: DataFrame,
        handler: BatchHandler,
        output_mode: str = "append",
        settings: Mapping[str, str] | None = None,
    ) -> Books:
        """Run the query with extra session ``settings`` until it terminates, and return the ``Books`` store."""
        with temporary_settings(self._spark, settings or {}):
            query = self.start(stream_df, handler, output_mode)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.books()

    def _apply_once(
        self, handler: BatchHandler, batch_df: DataFrame, batch_id: int
    ) -> None:
        books = self.books()
        last_batch_id = int(books.notes.get(self._progress, -1))
        if batch_id == last_batch_id:
            return
        if batch_id != last_batch_id + 1:
            raise RuntimeError(
                f"{self._checkpoint} is at batch {batch_id}, but the books are at {last_batch_id}"
            )
        handler(books, batch_df)
        books.notes[self._progress] = str(batch_id)
        books.commit()
