"""Write strategies for declared tables: append, truncate and reload, insert-if-absent, and upsert."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from starmart.errors import NotNullError
from starmart.operators.keys import assign_surrogate_keys
from starmart.sources.warehouse import Load, Snapshot, Table

LOAD_TIMESTAMP_COLUMN = "load_timestamp"


def conform_to_schema(
    rows: DataFrame, schema: StructType, defaults: Mapping[str, Column]
) -> DataFrame:
    """Select and cast exactly the columns of ``schema``. Missing columns get their default, or null."""
    column_exprs = {**defaults, **{column: F.col(column) for column in rows.columns}}
    return rows.select(
        [
            column_exprs.get(field.name, F.lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in schema
        ]
    )


def get_identity_high_water_mark(snapshot: Snapshot, table: Table) -> int:
    """Return the highest value ever written to the table's identity column, initially 0."""
    return snapshot.notes.get(f"identity/{table.name}", 0)


def conform_insert(
    load: Load, table: Table, rows: DataFrame, **count_conditions: Column
) -> dict[str, int]:
    """Insert into a declared table, creating it if absent.

    ``load_timestamp`` defaults to the run time, and missing identity values are generated. Returns the number of
    ``rows`` inserted and the number matching each of ``count_conditions``.
    """
    return _write_rows(load, table, rows, load.append, count_conditions)


def upsert_rows(load: Load, table: Table, rows: DataFrame, key: Sequence[str]) -> int:
    """Upsert ``rows``, which must be unique on ``key``, and return the number written.

    The cost scales with the batch size rather than the table size, which suits streaming micro-batches.
    """
    return _write_rows(load, table, rows, partial(load.revise, key=key), {})["rows"]


def _write_rows(
    load: Load,
    table: Table,
    rows: DataFrame,
    write_fn: Callable,
    count_conditions: Mapping[str, Column],
) -> dict[str, int]:
    load.create_if_absent(table)
    schema = load.schema(table.name)
    metric_exprs = {}
    if table.identity:
        allows_gaps = schema[table.identity].dataType == LongType()
        order_by = (
            None
            if allows_gaps
            else [column for column in schema.names if column in rows.columns]
        )
        rows = assign_surrogate_keys(
            rows, table.identity, get_identity_high_water_mark(load, table), order_by
        )
        metric_exprs["identity"] = F.max(table.identity)
    observation = Observation()
    if count_conditions:
        rows = rows.observe(
            observation,
            *[
                F.count_if(condition).alias(label)
                for label, condition in count_conditions.items()
            ],
        )

    metrics = write_fn(
        table,
        conform_to_schema(rows, schema, {LOAD_TIMESTAMP_COLUMN: F.lit(load.run_time)}),
        **metric_exprs,
    )
    if table.identity:
        load.notes[f"identity/{table.name}"] = max(
            get_identity_high_water_mark(load, table), metrics["identity"] or 0
        )
    return {"rows": metrics["rows"], **(observation.get if count_conditions else {})}


def truncate_and_reload(
    load: Load, table: Table, rows: DataFrame, **count_conditions: Column
) -> dict[str, int]:
    """Replace all rows of a declared table, preserving its definition and identity counter."""
    load.create_if_absent(table)
    load.truncate(table)
    return conform_insert(load, table, rows, **count_conditions)


def insert_new_rows(load: Load, table: Table, rows: DataFrame, key: str) -> int:
    """Insert one row for each ``key`` not yet in the table and return the count. Existing rows are never updated.

    A null key fails the load. Only existing keys within the incoming key range are read; when keys increase over time,
    Parquet statistics let the scan skip nearly all historical data.
    """
    load.create_if_absent(table)
    new_rows = rows.dropDuplicates([key])
    if load.folders(table.name):
        min_key, max_key = rows.agg(F.min(key), F.max(key)).first()
        new_rows = new_rows.join(
            load.read(table.name)
            .filter(F.col(key).between(min_key, max_key))
            .select(key),
            key,
            "left_anti",
        )
    insert_counts = conform_insert(load, table, new_rows, keyless=F.isnull(key))
    if insert_counts["keyless"]:
        raise NotNullError(table.name, {key: rows.filter(F.isnull(key)).count()})
    return insert_counts["rows"]


def replace_rows_by_key(
    load: Load, table: Table, delete_keys: DataFrame, rows: DataFrame
) -> int:
    """Delete the existing rows that match ``delete_keys``, insert ``rows``, and return the number inserted.

    Only ``delete_keys`` and ``rows`` are written; existing rows are not read.
    """
    load.create_if_absent(table)
    load.retire(table, delete_keys)
    return conform_insert(load, table, rows)["rows"]
