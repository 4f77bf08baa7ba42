"""Helpers for constructing DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


class LazyTables(dict[str, DataFrame]):
    """Mapping of table names to DataFrames, loaded on first access so that a job only opens the tables it reads."""

    def __init__(self, open_table: Callable[[str], DataFrame]):
        super().__init__()
        self._open_table = open_table

    def __missing__(self, name: str) -> DataFrame:
        self[name] = self._open_table(name)
        return self[name]


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty, so it can prune the joins and unions that use it."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name, metadata=field.metadata)
        for field in schema
    ]
    return spark.range(0).select(null_columns).limit(0)


def local_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from Python rows, such as load counts. Uses Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    if not records:
        return empty_frame(spark, schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)
