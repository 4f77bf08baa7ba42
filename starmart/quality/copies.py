"""Reconciliation of the raw layer against its source tables."""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.concurrency import run_concurrently
from starmart.frames import local_frame, union_all
from starmart.functions.text import quoted
from starmart.plans.raw import normalize_types, sync_tables
from starmart.sources.extracts import get_extract_sources
from starmart.sources.tables import SourceTable
from starmart.sources.warehouse import Warehouse, create_scratch_warehouse


def compare_contents(source: DataFrame, target: DataFrame) -> DataFrame:
    """Compare two DataFrames by checksum, returning one row with ``source_rows``, ``stored_rows`` and ``same_content``.

    The comparison ignores row order but counts duplicates. Source row hashes are added and target row hashes are
    subtracted, so each side is scanned once and no input rows are shuffled.
    """

    def compute_signed_hashes(df: DataFrame, sign: int) -> DataFrame:
        return df.select(
            F.lit(sign).alias("sign"), _row_hash(source.columns).alias("hash")
        )

    return (
        compute_signed_hashes(source, 1)
        .union(compute_signed_hashes(target, -1))
        .agg(
            F.count_if(F.col("sign") > 0).alias("source_rows"),
            F.count_if(F.col("sign") < 0).alias("stored_rows"),
            (F.coalesce(F.sum(F.col("sign") * F.col("hash")), F.lit(0)) == 0).alias(
                "same_content"
            ),
        )
    )


def _row_hash(columns: list[str]) -> Column:
    # xxhash64 skips nulls, so without the null flags a value could shift into an adjacent null column undetected.
    values = [quoted(column) for column in columns]
    return F.xxhash64(*values, *[value.isNull() for value in values]).cast(
        "decimal(19,0)"
    )


def verify_copies(warehouse: Warehouse, sources: Collection[SourceTable]) -> DataFrame:
    """Run ``compare_contents`` on each source and its raw copy, returning one row per ``table_name``."""

    def compare(source: SourceTable) -> DataFrame:
        result = compare_contents(
            normalize_types(source.scan(warehouse.spark)),
            warehouse.read(f"raw.{source.name}"),
        )
        return result.select(F.lit(source.name).alias("table_name"), "*")

    return union_all(
        run_concurrently(
            warehouse.spark, [partial(compare, source) for source in sources]
        )
    )


def verify_raw_layer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sync the eight source tables, and reconcile each reported row count and raw copy against its source."""
    warehouse = create_scratch_warehouse(spark)
    sources = get_extract_sources(source_dir).values()
    reported = local_frame(
        spark,
        sync_tables(warehouse, sources).items(),
        "table_name string, reported_rows bigint",
    )
    return reported.join(verify_copies(warehouse, sources), "table_name")
