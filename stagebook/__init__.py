"""Scheduling, ticketing, accounting and touring analytics for a network of theatres, on Spark."""

from stagebook.session import build_session
from stagebook.sources.books import Books, open_tables
from stagebook.sources.tables import Tables

__all__ = ["Books", "Tables", "build_session", "open_tables"]
