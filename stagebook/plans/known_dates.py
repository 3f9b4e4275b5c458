"""Maintenance of the dates table, which holds every date of a stored performance, seat or payment."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stagebook.operators.joins import union_all
from stagebook.sources.books import Books
from stagebook.sources.schemas import DATES


def find_new_dates(books: Books, *dfs: DataFrame) -> DataFrame:
    """Return the distinct dates in ``dfs`` not yet in the dates table, skipping inputs without a ``dat`` column."""
    existing_dates = books.read(DATES)
    date_dfs = [df.select("dat") for df in dfs if "dat" in df.columns]
    return (
        union_all([existing_dates.limit(0), *date_dfs])
        .distinct()
        .join(existing_dates, "dat", "left_anti")
    )
