"""SCD Type 1 dimensions: the latest attributes for each natural key, with a stable surrogate key."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.concurrency import run_concurrently
from starmart.operators.constraints import require_unique
from starmart.operators.inserts import (
    LOAD_TIMESTAMP_COLUMN,
    conform_to_schema,
    truncate_and_reload,
)
from starmart.operators.ordered import get_latest_per_key
from starmart.sources.warehouse import Load, Table


@dataclass(frozen=True, kw_only=True)
class Dimension(Table):
    """A dimension table with a unique natural key and an identity column as its surrogate key."""

    natural_key: str


class UpsertCounts(NamedTuple):
    """Row counts for an upsert: inserted, overwritten, kept (not matched by the source), and their total."""

    inserted: int
    overwritten: int
    kept: int
    rows: int


def scd1_upsert(
    load: Load,
    dimension: Dimension,
    source_df: DataFrame,
    order: Sequence[str] = (),
    derive_attributes: Callable[[DataFrame], DataFrame] | None = None,
) -> UpsertCounts:
    """Upsert source rows into a dimension, creating the table if it does not exist.

    Matched rows have their attributes overwritten, even with nulls, and their load timestamp set to the run time. New
    natural keys get a new surrogate key. No rows are deleted. Null keys never match, so those rows are always inserted.

    Source rows are deduplicated by key, keeping the greatest by ``order``. Without it, duplicate keys fail the load.
    ``derive_attributes`` adds attributes that are expensive to compute, so it runs after deduplication.
    """
    load.create_if_absent(dimension)
    natural_key = dimension.natural_key
    surrogate_key = dimension.identity
    target_df = load.read(dimension.name)
    has_key = F.col(natural_key).isNotNull()
    attributes = F.struct(
        *[
            column
            for column in target_df.columns
            if column not in (natural_key, surrogate_key)
        ]
    )

    def prepare_source(df: DataFrame) -> DataFrame:
        df = derive_attributes(df) if derive_attributes else df
        conformed_df = conform_to_schema(
            df.drop(LOAD_TIMESTAMP_COLUMN),
            target_df.schema,
            {LOAD_TIMESTAMP_COLUMN: F.lit(load.run_time)},
        )
        return conformed_df.select(natural_key, attributes.alias("_new"))

    keyed_df = source_df.filter(has_key)
    if order:
        keyed_df = get_latest_per_key(keyed_df, [natural_key], order)
    else:
        require_unique(dimension.name, keyed_df, [natural_key])

    # Null-key rows bypass the join to avoid skew: they would all be shuffled to one partition.
    existing_df = target_df.select(natural_key, surrogate_key, attributes.alias("_old"))
    merged_df = (
        prepare_source(keyed_df)
        .join(existing_df.filter(has_key), natural_key, "full")
        .unionByName(
            prepare_source(source_df.filter(~has_key)), allowMissingColumns=True
        )
        .unionByName(existing_df.filter(~has_key), allowMissingColumns=True)
        .withColumn("_current", F.coalesce("_new", "_old"))
        .select("*", "_current.*")
    )
    in_target = F.col("_old").isNotNull()
    in_source = F.col("_new").isNotNull()
    counts = truncate_and_reload(
        load,
        dimension,
        merged_df,
        inserted=~in_target,
        overwritten=in_target & in_source,
        kept=~in_source,
    )
    written_df = load.read(dimension.name)
    run_concurrently(
        load.spark,
        [
            partial(require_unique, dimension.name, written_df, [key])
            for key in (surrogate_key, natural_key)
        ],
    )
    return UpsertCounts(**counts)
