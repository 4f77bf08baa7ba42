"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from starmart.expected import read_expected_sql
from starmart.sources.extracts import COLUMNS, NEXT_DAY_TABLES

TABLES = (*COLUMNS, *[f"{name}_next" for name in NEXT_DAY_TABLES])
EXTRACT_KINDS = ("typical", "awkward", "empty")

# Simulate large inputs: disable broadcast joins and partition coalescing, and run hot-key detection on every input.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.files.openCostInBytes": "64",
    "spark.sql.files.minPartitionNum": "1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(10,3)": pa.decimal128(10, 3),
    "decimal(12,3)": pa.decimal128(12, 3),
}


def get_data_folder(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def parse_instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp into a UTC datetime, assuming UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def write_table(
    path: Path, table_name: str, rows: Iterable[Sequence | Mapping]
) -> None:
    """Write source table rows to Parquet, filling missing trailing tuple fields and mapping keys with nulls."""
    column_types = {
        name: _ARROW_TYPES[data_type]
        for name, data_type in map(str.split, COLUMNS[table_name].split(", "))
    }
    if "book_date" in column_types:
        column_types["book_date"] = pa.timestamp("us")
    records = [
        row if isinstance(row, Mapping) else dict(zip(column_types, row))
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, pa.schema(column_types)), path)


def write_extracts(folder: Path, **tables: Iterable[Sequence | Mapping]) -> str:
    """Write an extract folder and return its path. Omitted tables are written with no rows."""
    for name in TABLES:
        write_table(
            folder / f"{name}.parquet", name.removesuffix("_next"), tables.get(name, ())
        )
    return str(folder)


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run a DuckDB statement over the tables of an extract folder."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls first and with timestamps normalized to UTC."""
    table = _to_normalized_arrow(result)
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and small floating-point differences."""
    actual = _to_normalized_arrow(actual)
    expected = _to_normalized_arrow(expected)
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), (actual_row, expected_row)


def assert_matches_sql(result: DataFrame, query: Callable, folder: str) -> None:
    assert_same_rows(result, run_sql(folder, read_expected_sql(query)))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _to_normalized_arrow(result: DataFrame | pa.Table) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    column_types = [
        _ARROW_TYPES["timestamp"] if pa.types.is_timestamp(data_type) else data_type
        for data_type in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, column_types)))


def _sort_key(row: tuple) -> list:
    rounded_values = [
        round(value, 6) if isinstance(value, float) else value for value in row
    ]
    return [(False,) if value is None else (True, value) for value in rounded_values]


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
