"""Exceptions raised when a load is aborted. All of them leave the tables unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame


class LoadError(Exception):
    """Base class for errors that abort a load."""


class MissingSourceError(LoadError):
    """A source table does not exist."""


class MissingTableError(LoadError):
    """A warehouse table has never been loaded."""


class ConcurrentLoadError(LoadError):
    """A concurrent load modified the same table first."""


class CheckpointMismatchError(LoadError):
    """A stream runs under another checkpoint than the one with which it loaded the warehouse."""


class ReconciliationError(LoadError):
    """The loaded data does not reconcile with the source data."""


class RejectedValuesError(LoadError):
    """A strict staging load encountered values that could not be cast."""


class NotNullError(LoadError):
    """A required column contains nulls. ``null_rows`` maps each offending column to its null count."""

    def __init__(self, table: str, null_rows: dict[str, int]):
        columns = ", ".join(
            f"{column} ({count} rows)" for column, count in null_rows.items()
        )
        super().__init__(f"{table} has nulls in required columns: {columns}")
        self.null_rows = null_rows


class DuplicateKeyError(LoadError):
    """A unique key has duplicates. ``repeats`` lists all duplicate keys; the message includes one example."""

    def __init__(self, table: str, example: dict, duplicates: DataFrame):
        super().__init__(f"{table} repeats a unique key, for example {example}")
        self.repeats = duplicates
