"""Small test corpora and shared helpers. All text is synthetic."""

from __future__ import annotations

import re
from collections.abc import Iterable
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import bag

Document = tuple[int | None, str | None]

# Column names the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = "row key group digest fingerprint component leaks found verdict lines kept matches source_id a.b"


def generate_text(seed: int, num_words: int) -> str:
    """Generate random words. Texts from different seeds share no word 5-grams."""
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstué", k=rng.randint(2, 11)))
        for _ in range(num_words)
    )


LONG_TEXT = generate_text(0, 120_000)

# Covers null, empty and very long texts, a duplicate row, a duplicate ID and a null ID.
EDGE_CASE_DOCUMENTS: list[Document] = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, LONG_TEXT),
    (5, generate_text(1, 70)),
    (5, generate_text(1, 70)),
    (6, generate_text(2, 70)),
    (6, generate_text(3, 70)),
    (None, generate_text(2, 70)),
    (-(2**63), "Ünï 🎭 çödé\x00 İ ΣΑΣ\u00a0x\u2028y"),
    (2**63 - 1, "x" * 70_000),
]


def create_documents_df(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(rows, "doc_id"))


def to_arrow_table(rows: Iterable[Document], id_column: str) -> pa.Table:
    schema = pa.schema({id_column: pa.int64(), "text": pa.string()})
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES.split())
    )


def assert_conflicting_columns_preserved(rows: Iterable) -> None:
    assert all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES.split()
    )


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def read_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def write_corpus(
    data_dir: Path, docs: Iterable[Document], benchmark: Iterable[Document] = ()
) -> str:
    """Write the documents, the benchmark and an empty labels table as Parquet, and return the directory."""
    data_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow_table(docs, "doc_id"), data_dir / "documents.parquet")
    pq.write_table(to_arrow_table(benchmark, "item_id"), data_dir / "benchmark.parquet")
    pq.write_table(
        pa.schema({"doc_id": pa.int64(), "quality": pa.int32()}).empty_table(),
        data_dir / "labels.parquet",
    )
    return str(data_dir)


def assert_matches_corpus_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        expected = connection.sql(sql)
        assert result_df.columns == expected.columns
        assert bag(result_df) == bag(expected.fetchall())
