"""Remove boilerplate: lines that appear on too large a fraction of a site's pages. Uses only Spark built-ins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagebook.llm.html_text import trimmed
from stagebook.llm.rows import let, store, unpack_row
from stagebook.operators.joins import join_aggregate

# 10% of a site's pages is the usual threshold for template detection (Gibson, Punera and Tomkins, WWW 2005).
BOILERPLATE_RATIO = 0.1
MIN_PAGES = 3


def boilerplate_lines(
    pages: DataFrame,
    *,
    host: str = "host",
    ratio: float = BOILERPLATE_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Find the lines that appear on more than ``ratio`` of a host's pages.

    Returns ``host``, ``line_hash``, ``n_pages`` and ``host_pages``. A line must also appear on at least
    ``min_pages`` pages; otherwise small sites would lose all their text. Lines are trimmed before comparison
    and counted once per page. Blank lines are ignored.
    """
    pages_with_host = pages.select(F.col(host).alias("host"), "text").where(
        F.isnotnull("host")
    )
    hashes = F.array_distinct(
        F.array_compact(F.transform(_split_lines(F.col("text")), _line_hash))
    )
    counts = (
        pages_with_host.select("host", F.explode(hashes).alias("line_hash"))
        .groupBy("host", "line_hash")
        .count()
    )
    repeated = counts.where(F.col("count") >= min_pages).withColumnRenamed(
        "count", "n_pages"
    )
    host_totals = pages_with_host.groupBy("host").agg(F.count("*").alias("host_pages"))
    return join_aggregate(repeated, host_totals, ["host"]).where(
        F.col("n_pages") / F.col("host_pages") > ratio
    )


def drop_boilerplate(
    pages: DataFrame,
    *,
    host: str = "host",
    ratio: float = BOILERPLATE_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Remove each host's ``boilerplate_lines`` from ``text`` and add ``n_lines`` and ``n_dropped``, keeping all rows.

    The remaining lines keep their order and spacing. Null text stays null and has no lines, but counts toward
    its host's page total. Rows without a host keep all their lines. Duplicate rows count as separate pages.

    Regardless of page count, a host has fewer boilerplate lines than 1 / ``ratio`` times its average lines per
    page, so they fit in one row. Spark broadcasts those rows if their materialized size allows, and otherwise
    splits the pages of a large host across multiple tasks.
    """
    if not 0 < ratio <= 1:
        raise ValueError("ratio must be above 0 and at most 1")
    boilerplate = boilerplate_lines(pages, host=host, ratio=ratio, min_pages=min_pages)
    hashes_by_host = boilerplate.groupBy("host").agg(
        F.collect_list("line_hash").alias("hashes")
    )
    hash_tables = store(
        hashes_by_host.select(
            "host", _build_hash_table(F.col("hashes")).alias("boilerplate")
        )
    )

    joined = join_aggregate(
        pages.select(F.struct("*").alias("row"), F.col(host).alias("host")),
        hash_tables,
        ["host"],
        "left",
    )
    with_lines = joined.select(
        "row", "boilerplate", _split_lines(F.col("row.text")).alias("lines")
    )
    content_lines = F.filter(
        "lines",
        lambda line: ~_hash_table_contains(F.col("boilerplate"), _line_hash(line)),
    )
    n_lines, n_kept = (
        F.coalesce(F.array_size(name), F.lit(0)).cast("bigint")
        for name in ("lines", "kept")
    )
    cleaned = with_lines.withColumn("kept", content_lines)
    return unpack_row(
        cleaned,
        text=F.array_join("kept", "\n"),
        n_lines=n_lines,
        n_dropped=n_lines - n_kept,
    )


def _split_lines(text: Column) -> Column:
    return F.when(text == "", F.array()).otherwise(F.split(text, "\n"))


def _line_hash(line: Column) -> Column:
    return let(
        trimmed(line), lambda content: F.when(content != "", F.xxhash64(content))
    )


def _build_hash_table(hashes: Column) -> Column:
    """Group n hashes into about sqrt(n) buckets to avoid scanning the full list for every line of a long page."""
    n_buckets = F.ceil(F.sqrt(F.size(hashes)))
    bucket_ids = F.sequence(F.lit(0), n_buckets - 1)
    return F.transform(
        bucket_ids,
        lambda bucket: F.filter(
            hashes, lambda value: F.pmod(value, n_buckets) == bucket
        ),
    )


def _hash_table_contains(table: Column, line_hash: Column) -> Column:
    def bucket_contains(value: Column) -> Column:
        return F.array_contains(
            F.get(table, F.pmod(value, F.array_size(table)).cast("int")), value
        )

    return F.coalesce(let(line_hash, bucket_contains), F.lit(False))
