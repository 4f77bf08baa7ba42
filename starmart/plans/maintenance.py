"""Warehouse maintenance: row counts, small-file compaction, and finding unreferenced files."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.frames import local_frame, union_all
from starmart.sources.warehouse import LAYERS, Load, Table, Warehouse


def count_stored_rows(warehouse: Warehouse) -> DataFrame:
    """Return ``layer``, ``table_name`` and ``row_count`` for each raw, staging and mart table, counted from its files."""
    snapshot = warehouse.snapshot()
    count_dfs = [
        snapshot.read(f"{layer}.{table}").agg(
            F.lit(layer).alias("layer"),
            F.lit(table).alias("table_name"),
            F.count("*").alias("row_count"),
        )
        for layer, table in (name.split(".", 1) for name in snapshot.tables)
        if layer in LAYERS
    ]
    return union_all(
        [
            local_frame(
                warehouse.spark, [], "layer string, table_name string, row_count bigint"
            ),
            *count_dfs,
        ]
    )


def compact_table(load: Load, table: Table) -> int:
    """Rewrite a table into evenly sized files in its sort order, purging deleted rows. Readers see the same data."""
    compacted_df = table.in_even_files(load.read(table.name))
    load.truncate(table)
    return load.append(table, compacted_df)["rows"]


def find_unreferenced_folders(
    warehouse: Warehouse, tables: Collection[str] | None = None
) -> list[str]:
    """Return the folders of ``tables`` (default: all) that the latest manifest does not reference.

    These come from superseded versions and failed loads. They can be expired once no load is running and no reader
    holds an older snapshot.
    """
    snapshot, unreferenced = warehouse.snapshot(), []
    for name in snapshot.tables if tables is None else tables:
        table_dir = name.replace(".", "/", 1)
        referenced_folders = snapshot.folders(name) + [
            deletion["folder"] for deletion in snapshot.retirements(name)
        ]
        referenced_entries = {
            folder.removeprefix(f"{table_dir}/").split("/")[0]
            for folder in referenced_folders
        }
        unreferenced += [
            f"{table_dir}/{entry}"
            for entry in warehouse.folder.entries(table_dir)
            if entry not in referenced_entries
        ]
    return [warehouse.folder.path(folder) for folder in unreferenced]
