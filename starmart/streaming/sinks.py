"""File stream source and an exactly-once micro-batch sink for the warehouse."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starmart.errors import CheckpointMismatchError
from starmart.session import session_settings
from starmart.sources.extracts import COLUMNS
from starmart.sources.warehouse import Load, Warehouse

log = logging.getLogger(__name__)


def read_file_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files from ``folder`` and its subfolders using the declared schema of ``table``."""
    options = {"maxFilesPerTrigger": files_per_batch, "recursiveFileLookup": True}
    return spark.readStream.schema(COLUMNS[table]).options(**options).parquet(folder)


@dataclass(frozen=True)
class StreamLoad:
    """A streaming sink that writes each micro-batch in one warehouse load. ``load_batch`` returns the rows written.

    The batch ID is committed together with the data, so a batch that Spark replays after a restart is not written
    twice. Batch IDs are only meaningful within one checkpoint, so the checkpoint's query ID is committed too. If the
    checkpoint is lost or reset, the stream fails instead of skipping new rows or duplicating old ones.
    """

    name: str
    stream: DataFrame
    warehouse: Warehouse
    load_batch: Callable[[Load, DataFrame], int]
    output_mode: str = "append"

    def start(
        self, partitions: int | None = None, **trigger: str | bool
    ) -> StreamingQuery:
        """Start or resume the stream, with an optional Spark trigger such as ``processingTime="1 minute"``.

        ``partitions`` is the number of state store partitions and defaults to the session's shuffle partitions. Each
        partition adds a commit per batch, and the count cannot change after the first start.
        """
        settings = (
            {"spark.sql.shuffle.partitions": str(partitions)} if partitions else {}
        )
        writer = self.stream.writeStream.outputMode(self.output_mode).foreachBatch(
            self._load_once
        )
        if trigger:
            writer = writer.trigger(**trigger)
        # A streaming query copies the session config when it starts.
        with session_settings(self.stream.sparkSession, settings):
            return writer.start(
                checkpointLocation=self.warehouse.folder.path(f"_streams/{self.name}")
            )

    def drain(self, partitions: int | None = None) -> None:
        """Load all data that has arrived since the last run, then stop."""
        self.start(partitions, availableNow=True).awaitTermination()

    def _load_once(self, batch_df: DataFrame, batch_id: int) -> None:
        progress_key = f"stream/{self.name}"
        query_id = json.loads(
            self.warehouse.folder.read_text(f"_streams/{self.name}/metadata")
        )["id"]
        with self.warehouse.load() as load:
            last_commit = load.notes.get(progress_key, {"query": query_id, "batch": -1})
            if last_commit["query"] != query_id:
                raise CheckpointMismatchError(
                    f"Stream {self.name} loaded this warehouse under another checkpoint. Restore _streams/{self.name}, "
                    "or start a stream of a new name on the files that have not been loaded."
                )
            if batch_id <= last_commit["batch"]:
                # A replayed batch must still be computed for Spark's state store to advance.
                batch_df.write.format("noop").mode("append").save()
                return
            row_count = self.load_batch(load, batch_df)
            load.notes[progress_key] = {
                "query": query_id,
                "batch": batch_id,
                "rows": row_count,
            }
        log.info("Stream %s loaded %d rows in batch %d", self.name, row_count, batch_id)
