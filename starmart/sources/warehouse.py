"""Warehouse storage: Parquet tables in one folder, updated by atomic loads.

Overwriting Parquet in place deletes the old rows before the new ones exist, and cannot update two tables atomically.
Instead, a load only writes new folders, then commits by adding a manifest that lists the folders of each table.
Until then readers see the previous manifest, so a failed load has no visible effect.

Row-level changes are merge-on-read. A load writes tombstones (``retirements``) for the affected keys, and readers
filter out rows from an earlier generation than a tombstone for their key. Compaction applies the deletes physically.

A warehouse supports one writer process at a time. Within it, loads of different tables may run concurrently.
"""

from __future__ import annotations

import json
import logging
import threading
import uuid
from collections import ChainMap, defaultdict
from collections.abc import Collection, Iterator, MutableMapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from starmart.errors import ConcurrentLoadError, MissingTableError
from starmart.frames import LazyTables, empty_frame
from starmart.scratch import new_scratch_path
from starmart.sources.folders import Folder

log = logging.getLogger(__name__)

LAYERS = ("raw", "staging", "mart")

_MANIFEST_DIR = "_manifests"
_PARTITION_COLUMN = "partition"
_GENERATION_COLUMN = "_generation"


@dataclass(frozen=True)
class Table:
    """A table definition with a declared schema.

    ``name`` is ``layer.table``. ``identity`` is a column whose values are generated on insert and never reused.
    ``partition_by`` is a low-cardinality SQL expression, such as a month, used to partition the table.
    ``sorted_by`` is the lookup column; sorting by it lets a lookup skip most pages of a file.
    """

    name: str
    columns: str
    identity: str | None = None
    partition_by: str | None = None
    sorted_by: str | None = None

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    @property
    def short_name(self) -> str:
        return self.name.split(".")[1]

    def partition(self) -> Column:
        """Return an expression for each row's partition value."""
        return F.coalesce(F.expr(self.partition_by).cast("string"), F.lit("none"))

    def in_even_files(self, rows: DataFrame) -> DataFrame:
        """Repartition rows so that each task writes few table partitions and large ones are split across tasks."""
        if self.sorted_by:
            return rows.repartitionByRange(self.sorted_by, F.xxhash64(*rows.columns))
        if not self.partition_by:
            return rows.hint("rebalance")
        return (
            rows.withColumn(_PARTITION_COLUMN, self.partition())
            .hint("rebalance", _PARTITION_COLUMN)
            .drop(_PARTITION_COLUMN)
        )


class Snapshot:
    """The tables as of one manifest, with its metadata (``notes``): ID counters, completed steps and stream positions."""

    def __init__(
        self,
        warehouse: Warehouse,
        tables: MutableMapping[str, dict],
        notes: MutableMapping,
    ):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.tables = tables
        self.notes = notes

    def schema(self, name: str) -> StructType:
        if name not in self.tables:
            raise MissingTableError(
                f"{name} has not been loaded into {self.warehouse.folder.location}"
            )
        return StructType.fromJson(self.tables[name]["schema"])

    def folders(
        self, name: str, partitions: Collection[str] | None = None
    ) -> list[str]:
        """Return the data folders of a table or the given partitions, relative to the warehouse root."""
        folders = self.tables[name]["folders"]
        return (
            folders
            if partitions is None
            else [path for path in folders if path.rpartition("=")[2] in partitions]
        )

    def retirements(self, name: str) -> list[dict]:
        """Return a table's tombstone entries, oldest first, each with its ``key`` columns and ``folder``."""
        return self.tables[name].get("retirements", [])

    def read(self, name: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a table as of this snapshot. Later loads do not affect the returned DataFrame."""
        schema = self.schema(name)
        folders = self.folders(name, partitions)
        if not self.retirements(name):
            return self._scan(folders, schema)
        folders_by_key = defaultdict(list)
        for entry in self.retirements(name):
            folders_by_key[tuple(entry["key"])].append(entry["folder"])
        storage_schema = StructType(
            [*schema, StructField(_GENERATION_COLUMN, IntegerType())]
        )
        df = self._scan(folders, storage_schema).fillna(0, _GENERATION_COLUMN)
        for key, tombstone_folders in folders_by_key.items():
            tombstones = self._scan(tombstone_folders, storage_schema)
            key_conditions = [df[column] == tombstones[column] for column in key]
            df = df.join(
                tombstones,
                [
                    *key_conditions,
                    df[_GENERATION_COLUMN] < tombstones[_GENERATION_COLUMN],
                ],
                "left_anti",
            )
        return df.drop(_GENERATION_COLUMN)

    def layer(self, layer: str) -> LazyTables:
        """Return the tables of one layer, keyed by short name."""
        return LazyTables(lambda name: self.read(f"{layer}.{name}"))

    def register_views(self) -> None:
        """Register every table as a Spark SQL temporary view named ``<layer>_<table>``."""
        for name in self.tables:
            self.read(name).createOrReplaceTempView(name.replace(".", "_"))

    def _scan(self, folders: list[str], schema: StructType) -> DataFrame:
        if not folders:
            return empty_frame(self.spark, schema)
        paths = [self.warehouse.folder.path(folder) for folder in folders]
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)


class Load(Snapshot):
    """A transaction whose changes are committed atomically. Reads through it include its uncommitted changes."""

    def __init__(self, base: Snapshot, run_time: datetime):
        super().__init__(
            base.warehouse, ChainMap({}, base.tables), ChainMap({}, base.notes)
        )
        self.run_time = (
            run_time.astimezone(UTC)
            if run_time.tzinfo
            else run_time.replace(tzinfo=UTC)
        )

    def create_if_absent(self, table: Table) -> None:
        """Create an empty table if it does not exist. An existing table is left unchanged."""
        if table.name not in self.tables:
            self.tables[table.name] = {
                "schema": table.schema.jsonValue(),
                "folders": [],
            }

    def replace_table(self, name: str, rows: DataFrame, **metric_exprs: Column) -> dict:
        """Overwrite a table's schema and data. Return the row count as ``rows``, plus the ``metric_exprs`` results."""
        folders, metrics = self._write(name, rows, None, metric_exprs)
        self.tables[name] = {"schema": rows.schema.jsonValue(), "folders": folders}
        return metrics

    def hide_column(self, name: str, column: str) -> None:
        """Drop a column from a table's schema without rewriting its files."""
        remaining_fields = [
            field for field in self.schema(name) if field.name != column
        ]
        self._update(name, schema=StructType(remaining_fields).jsonValue())

    def add_columns(self, name: str, columns: str) -> None:
        """Add any of ``columns`` that are missing from a table's schema. They are null in existing rows."""
        schema = self.schema(name)
        new_fields = [
            field
            for field in StructType.fromDDL(columns)
            if field.name not in schema.names
        ]
        self._update(name, schema=StructType([*schema, *new_fields]).jsonValue())

    def append(self, table: Table, rows: DataFrame, **metric_exprs: Column) -> dict:
        """Append rows matching the table's schema. Return the row count as ``rows``, plus the ``metric_exprs`` results."""
        return self._append(
            table, rows, len(self.retirements(table.name)), metric_exprs
        )[1]

    def retire(self, table: Table, keys: DataFrame) -> None:
        """Delete existing rows that match a row of ``keys`` on all its columns. Only tombstones are written."""
        generation = len(self.retirements(table.name)) + 1
        folders, _ = self._write(
            table.name,
            keys.withColumn(_GENERATION_COLUMN, F.lit(generation)),
            None,
            {},
            is_lookup=True,
        )
        self._list_retirement(table, keys.columns, folders)

    def revise(
        self, table: Table, rows: DataFrame, key: Sequence[str], **metric_exprs: Column
    ) -> dict:
        """Upsert ``rows`` by ``key`` in one write that also serves as the tombstones. The table must not be partitioned."""
        if table.partition_by:
            raise ValueError(
                f"{table.name} is partitioned; retire its keys and then append"
            )
        folders, metrics = self._append(
            table, rows, len(self.retirements(table.name)) + 1, metric_exprs
        )
        self._list_retirement(table, key, folders)
        return metrics

    def truncate(self, table: Table, partitions: Collection[str] | None = None) -> None:
        """Truncate a table or the given partitions. The files are retained for readers of earlier snapshots."""
        truncated_folders = set(self.folders(table.name, partitions))
        if remaining_folders := [
            folder
            for folder in self.folders(table.name)
            if folder not in truncated_folders
        ]:
            self._update(table.name, folders=remaining_folders)
        else:
            self.tables[table.name] = {
                "schema": self.tables[table.name]["schema"],
                "folders": [],
            }

    def _append(
        self, table: Table, rows: DataFrame, generation: int, metric_exprs: dict
    ) -> tuple[list[str], dict]:
        if table.sorted_by:
            rows = rows.sortWithinPartitions(table.sorted_by)
        if generation:
            rows = rows.withColumn(_GENERATION_COLUMN, F.lit(generation))
        partition = table.partition() if table.partition_by else None
        folders, metrics = self._write(
            table.name, rows, partition, metric_exprs, is_lookup=bool(table.sorted_by)
        )
        self._update(table.name, folders=self.folders(table.name) + folders)
        return folders, metrics

    def _list_retirement(
        self, table: Table, key: Sequence[str], folders: list[str]
    ) -> None:
        for folder in folders:
            self._update(
                table.name,
                retirements=[
                    *self.retirements(table.name),
                    {"key": list(key), "folder": folder},
                ],
            )

    def _update(self, name: str, **changes: list | dict) -> None:
        self.tables[name] = {**self.tables[name], **changes}

    def _write(
        self,
        name: str,
        rows: DataFrame,
        partition: Column | None,
        metric_exprs: dict,
        is_lookup: bool = False,
    ) -> tuple[list[str], dict]:
        # Parquet v2 delta-encodes IDs and codes. Sorted lookup keys would compress so well that Spark, which estimates
        # table size from file size, would broadcast far too much data.
        options = {
            "compression": "zstd",
            "parquet.writer.version": "v1" if is_lookup else "v2",
        }
        root = self.warehouse.folder
        folder = self.warehouse.new_folder(name)
        observation = Observation()
        aggregates = [
            expr.alias(label)
            for label, expr in {"rows": F.count("*"), **metric_exprs}.items()
        ]
        rows = rows.observe(observation, *aggregates)
        if partition is None:
            rows.write.options(**options).parquet(root.path(folder))
            folders = [folder]
        else:
            rows = rows.withColumn(_PARTITION_COLUMN, partition)
            rows.write.options(**options).partitionBy(_PARTITION_COLUMN).parquet(
                root.path(folder)
            )
            folders = [
                f"{folder}/{entry}"
                for entry in root.entries(folder)
                if entry.startswith(_PARTITION_COLUMN)
            ]
        metrics = dict(observation.get)
        log.info("Wrote %d rows for %s", metrics["rows"], name)
        return (folders if metrics["rows"] else []), metrics


class Warehouse:
    """A warehouse rooted at ``location``, which need not exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.folder = Folder(spark, location)
        self._lock = threading.RLock()
        self._own_folders: dict[str, str] = {}
        self._version = 0
        self._snapshot = Snapshot(self, {}, {})
        if manifests := self.folder.entries(_MANIFEST_DIR):
            self._open(int(manifests[-1].removesuffix(".json")))

    def create_layers(self) -> None:
        """Create the raw, staging and mart layer folders if they do not exist."""
        for layer in LAYERS:
            self.folder.make(layer)

    def new_folder(self, table_name: str) -> str:
        """Generate a unique data folder name for a table."""
        name = f"{table_name.replace('.', '/', 1)}/{uuid.uuid4().hex}"
        self._own_folders[self.folder.path(name)] = name
        return name

    def delete_own_folders(self, paths: Collection[str]) -> list[str]:
        """Delete the ``paths`` that this instance allocated with ``new_folder``, and return the rest."""
        unowned_paths = [path for path in paths if path not in self._own_folders]
        for path in set(paths).difference(unowned_paths):
            self.folder.delete(self._own_folders.pop(path))
        return unowned_paths

    def snapshot(self) -> Snapshot:
        """Return the latest committed snapshot. Read related tables through one snapshot for a consistent view."""
        with self._lock:
            while self.folder.exists(_manifest_name(self._version + 1)):
                self._open(self._version + 1)
            return self._snapshot

    def read(self, name: str) -> DataFrame:
        """Read the latest committed version of a table."""
        return self.snapshot().read(name)

    @contextmanager
    def load(self, run_time: datetime | None = None) -> Iterator[Load]:
        """Yield a load and commit it if the block exits without an error. A naive ``run_time`` is treated as UTC."""
        load = Load(self.snapshot(), run_time or datetime.now(UTC))
        yield load
        self.publish(load)

    def publish(self, load: Load) -> None:
        """Commit all of a load's changes atomically."""
        with self._lock:
            latest = self.snapshot()
            tables = _apply_changes(load.tables, latest.tables)
            notes = _apply_changes(load.notes, latest.notes)
            if (tables, notes) != (latest.tables, latest.notes):
                manifest = json.dumps({"tables": tables, "notes": notes})
                self.folder.create_text(_manifest_name(self._version + 1), manifest)
                self._version, self._snapshot = self._version + 1, Snapshot(
                    self, tables, notes
                )

    def _open(self, version: int) -> None:
        manifest = json.loads(self.folder.read_text(_manifest_name(version)))
        self._version, self._snapshot = version, Snapshot(
            self, manifest["tables"], manifest["notes"]
        )


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the shared scratch folder."""
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))


def _manifest_name(version: int) -> str:
    return f"{_MANIFEST_DIR}/{version:012d}.json"


def _apply_changes(pending: ChainMap, latest: MutableMapping) -> dict:
    changes, base = pending.maps
    if conflicts := [name for name in changes if latest.get(name) != base.get(name)]:
        raise ConcurrentLoadError(f"Another load has changed {', '.join(conflicts)}")
    return {**latest, **changes}
