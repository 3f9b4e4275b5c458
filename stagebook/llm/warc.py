"""Read and write web pages as gzipped WARC archives. Each archive is streamed by a single task."""

from __future__ import annotations

import base64
import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stagebook.llm.arrays import SLICE_BYTES, slice_batches
from stagebook.llm.files import can_stream, resolve_new_output_dir, open_input, writing
from stagebook.llm.rows import join_findings, row_key, store, sanitize_text
from stagebook.llm.warc_format import member, records
from stagebook.operators.joins import join_aggregate
from stagebook.sources.folders import Location

UNKNOWN_TIME = datetime(1970, 1, 1, tzinfo=UTC)

_PAGE_ID_HEADER = "X-Page-ID"
_IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_OVERHEAD = 1024
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 0,
    fetched: datetime = UNKNOWN_TIME,
) -> None:
    """Write one WARC record per row to a new directory, with the UTF-8 encoded ``html`` as its payload.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the lowest ``page_id`` is written as a response
    record and the rest as revisit records with no body. A null ``html`` is treated as empty, and a null ``url``
    becomes ``about:blank``. A row with a null id is written as a revisit where possible. Duplicate rows are
    all written. Empty input writes no archives.
    """
    folder, date = resolve_new_output_dir(
        pages.sparkSession, folder
    ), fetched.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    key = row_key("page_id", "html").alias("key")
    payload = sanitize_text("html").cast("binary").alias("payload")
    # The archive identifies payloads by SHA-1, but it has known collisions, so deduplicate on SHA-256.
    eligible_pages = pages.where(F.length(payload) >= min_revisit_bytes)
    digests = store(
        eligible_pages.select(key, F.unhex(F.sha2(payload, 256)).alias("digest"))
    )
    digest_groups = digests.groupBy("digest").agg(
        F.min("key.id").alias("original"), F.count("*").alias("copies")
    )
    duplicates = join_aggregate(
        digests, digest_groups.where(F.col("copies") > 1), ["digest"]
    )
    revisits = (
        duplicates.where(~F.col("key.id").eqNullSafe(F.col("original")))
        .select("key", "original")
        .distinct()
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            batch.to_pylist() for batch in slice_batches(batches, "payload")
        )
        if (first_row := next(rows, None)) is not None:
            filename = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
            n_records = 0
            with writing(f"{folder}/{filename}") as archive:
                for n_records, row in enumerate(chain([first_row], rows), 1):
                    archive.write(_build_page_record(date=date, **row))
            yield pa.record_batch({"file": [filename], "n_records": [n_records]})

    marked = join_findings(pages, store(revisits), key).select(
        "key.id", "row.url", "row.html", "original"
    )
    page_records = marked.select(
        F.col("id").alias("page_id"),
        sanitize_text("url").alias("url"),
        payload,
        "original",
    )
    page_records.mapInArrow(
        write_partition, "file string, n_records bigint"
    ).write.parquet(f"{folder}/_manifest/files")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read all ``*.warc.gz`` files under a directory, including those from other tools, as one row per record.

    The columns are ``archive``, ``offset``, ``headers``, ``payload`` and ``error``, plus ``record_type``,
    ``record_id``, ``refers_to_record``, ``url``, ``page_id`` and ``payload_digest`` from the headers. ``error``
    is null unless there is a digest mismatch or a framing error, in which case other columns may be null.

    Files are streamed, except on filesystems that Arrow doesn't support, where Spark loads each file in full.
    """
    files = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter="*.warc.gz", recursiveFileLookup=True)
        .load(folder)
    )
    is_streamable = can_stream(Location(spark, folder).qualified())

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in chain.from_iterable(batch.to_pylist() for batch in batches):
            with (
                open_input(file["path"])
                if is_streamable
                else io.BytesIO(file["content"])
            ) as stream:
                rows, buffered_bytes = [], 0
                for record in records(stream):
                    rows.append({"archive": file["path"], **record._asdict()})
                    buffered_bytes += _RECORD_OVERHEAD + len(record.payload or b"")
                    if buffered_bytes >= SLICE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                        rows, buffered_bytes = [], 0
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    headers = F.col("headers")
    parsed = files.select(
        ["path"] if is_streamable else ["path", "content"]
    ).mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))
    return parsed.withColumns(
        {
            "record_type": headers["warc-type"],
            "record_id": headers["warc-record-id"],
            "refers_to_record": headers["warc-refers-to"],
            "url": headers["warc-target-uri"],
            "page_id": headers[_PAGE_ID_HEADER.lower()].try_cast("bigint"),
            "payload_digest": F.substring_index(
                headers["warc-payload-digest"], ":", -1
            ),
        }
    )


def index_captures(archive_records: DataFrame) -> DataFrame:
    """Index the output of ``read_archives``, dropping headers and payloads and joining each revisit to its response.

    ``payload_bytes`` is the size of the full payload, and ``refers_to`` is the response's ``page_id``. Both are
    null for a revisit whose response is missing. The archives are read once, and payloads are never shuffled.
    """
    with_sizes = archive_records.withColumn(
        "payload_bytes", F.length("payload").cast("bigint")
    )
    index = store(with_sizes.drop("headers", "payload"))
    responses = index.where(F.col("record_type") == "response").groupBy(
        F.col("record_id").alias("refers_to_record")
    )
    responses = responses.agg(
        F.min("page_id").alias("refers_to"),
        F.max("payload_bytes").alias("payload_bytes"),
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = join_aggregate(
        index.where(is_revisit).drop("payload_bytes"),
        responses,
        ["refers_to_record"],
        "left",
    )
    return index.where(~is_revisit).unionByName(revisits, allowMissingColumns=True)


def _build_page_record(
    page_id: int | None, url: str, payload: bytes, original: int | None, date: str
) -> bytes:
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    is_revisit = original is not None
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    warc_headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7F]", lambda match: quote(match[0]), url
        )
        or "about:blank",
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": _IDENTICAL_PAYLOAD if is_revisit else None,
        "WARC-Refers-To": _record_id(original, digest) if is_revisit else None,
        _PAGE_ID_HEADER: page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    return member(warc_headers, http_headers if is_revisit else http_headers + payload)


def _record_id(page_id: int | None, digest: str) -> str:
    """Return a deterministic record id, so a revisit can derive its response's id and task retries reproduce it."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}').urn}>"
