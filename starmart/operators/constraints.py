"""NOT NULL and UNIQUE constraints, which Parquet does not enforce. A violation raises, so the load is not published."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.errors import NotNullError, DuplicateKeyError
from starmart.functions.text import quoted
from starmart.sources.warehouse import Load


def replace_with_null_check(
    load: Load, name: str, rows: DataFrame, required_columns: Sequence[str]
) -> int:
    """Replace a table and return its row count, or raise if any of ``required_columns`` contains a null.

    Nulls are counted during the write, so the source is read once and the error covers every column.
    """
    null_count_exprs = {
        f"nulls in {column}": F.count_if(quoted(column).isNull())
        for column in required_columns
    }
    metrics = load.replace_table(name, rows, **null_count_exprs)
    if null_counts := {
        column: metrics[label]
        for column, label in zip(required_columns, null_count_exprs)
        if metrics[label]
    }:
        raise NotNullError(name, null_counts)
    return metrics["rows"]


def find_duplicate_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the duplicate values of ``key`` with their ``row_count``. Keys containing a null are ignored."""
    return (
        rows.dropna(subset=list(key))
        .groupBy(*key)
        .agg(F.count("*").alias("row_count"))
        .filter("row_count > 1")
    )


def count_duplicate_key_variants(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Like ``find_duplicate_keys``, but also count the distinct rows per key as ``variants``.

    One variant means harmless exact duplicates; more than one means conflicting rows.
    """
    return (
        rows.dropna(subset=list(key))
        .groupBy(rows.columns)
        .agg(F.count("*").alias("_copies"))
        .groupBy(*key)
        .agg(F.sum("_copies").alias("row_count"), F.count("*").alias("variants"))
        .filter("row_count > 1")
    )


def raise_on_duplicate_keys(name: str, duplicate_keys: DataFrame) -> None:
    """Raise ``DuplicateKeyError`` for table ``name`` if ``duplicate_keys`` is not empty."""
    # An aggregate scans all partitions in one job; first() alone would scan an empty result a few partitions at a time.
    example = duplicate_keys.agg(F.min(F.struct(*duplicate_keys.columns))).first()[0]
    if example is not None:
        raise DuplicateKeyError(name, example.asDict(), duplicate_keys)


def require_unique(name: str, rows: DataFrame, key: Sequence[str]) -> None:
    """Raise ``DuplicateKeyError`` for table ``name`` if ``rows`` contains a duplicate non-null ``key``."""
    raise_on_duplicate_keys(name, find_duplicate_keys(rows, key))
