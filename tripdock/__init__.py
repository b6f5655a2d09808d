"""Spark jobs that load monthly CSV trip feeds into tables, a Parquet lake and a warehouse."""

from tripdock.feeds import FHV, GREEN, YELLOW, Feed
from tripdock.sinks.catalog import CatalogDatabase
from tripdock.sinks.jdbc import JdbcDatabase
from tripdock.sinks.lake import Lake
from tripdock.sinks.rejects import RejectStore
from tripdock.sinks.warehouse import DayTable

__all__ = [
    "FHV",
    "GREEN",
    "YELLOW",
    "CatalogDatabase",
    "DayTable",
    "Feed",
    "JdbcDatabase",
    "Lake",
    "RejectStore",
]
