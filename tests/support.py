"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import inspect
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from itertools import count
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from stagebook import Books
from stagebook.sources.schemas import MONEY, SOURCE_TABLES, Table

Row = Sequence[object] | Mapping[str, object]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    MONEY: pa.decimal128(15, 2),
}
_STRING_PARSERS = {
    "date": date.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
    MONEY: Decimal,
}


def write_rows(path: Path, table: Table, rows: Iterable[Row]) -> None:
    """Write tuples or dicts to a Parquet file. Dates may be ISO strings, and missing values are written as null."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(table.columns, row))
        for row in rows
    ]

    def build_column(name: str, data_type: str) -> pa.Array:
        values = [row.get(name) for row in records]
        if data_type in _STRING_PARSERS:
            values = [
                None if value is None else _STRING_PARSERS[data_type](str(value))
                for value in values
            ]
        return pa.array(values, _ARROW_TYPES[data_type])

    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.table(
            {
                name: build_column(name, data_type)
                for name, data_type in table.columns.items()
            }
        ),
        path,
    )


def write_source(data_dir: Path, **rows: Iterable[Row]) -> str:
    """Write all thirteen source tables to a directory and return its path. Unspecified tables are empty."""
    assert set(rows) <= set(SOURCE_TABLES)
    for name, table in SOURCE_TABLES.items():
        write_rows(
            data_dir / f"{name}.parquet" / "part-0.parquet", table, rows.get(name, ())
        )
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the source tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SOURCE_TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def get_reference_sql(query: Callable, name: str | None = None) -> str | None:
    """Return a query's reference SQL, or None if the file is missing. ``name`` overrides the default file stem."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{name or query.__name__}.sql"
    return path.read_text(encoding="utf-8") if path.exists() else None


def exact_pagerank(
    edges: Sequence[tuple[int, int, int]], damping: float = 0.85
) -> dict[int, float]:
    """Compute PageRank scores for (source, target, weight) edges by solving a dense linear system."""
    nodes = sorted({node for edge in edges for node in edge[:2]})
    transitions = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        transitions[nodes.index(target), nodes.index(source)] += weight
    transitions[:, transitions.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - damping * transitions / transitions.sum(axis=0)
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                coefficients, np.full(len(nodes), (1 - damping) / len(nodes))
            ),
        )
    )


def bag(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Return rows as a multiset, with floats rounded to 11 significant digits and dates as ISO strings."""

    def normalize(value: object) -> object:
        if isinstance(value, float):
            return float(f"{value:.11g}")
        return value.isoformat() if isinstance(value, date) else value

    return Counter(
        tuple(map(normalize, row))
        for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    columns, rows = run_sql(data_dir, sql)
    assert result_df.columns == columns
    assert bag(result_df) == bag(rows)


@contextmanager
def stopping_at_commit(number: int, after: bool = False) -> Iterator[None]:
    """Inject a failure into the enclosed job just before commit ``number`` (1-based), or just ``after`` it."""
    original_commit = Books.commit
    call_counter = count(1)

    def commit_with_failure(books: Books) -> None:
        should_fail = next(call_counter) == number
        if after or not should_fail:
            original_commit(books)
        if should_fail:
            raise RuntimeError("stopped for the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(Books, "commit", commit_with_failure)
        yield
