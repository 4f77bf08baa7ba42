"""File-based source tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from starmart.errors import MissingSourceError
from starmart.sources.tables import SourceTable, mark_columns


@dataclass(frozen=True, kw_only=True)
class FileTable(SourceTable):
    """A source table backed by a file or folder in any format that Spark supports.

    Formats that are not self-describing, such as CSV and JSON Lines, require a ``schema``. A schema mismatch fails
    ingestion instead of producing nulls. That includes CSV headers with different column names or order, and
    undeclared JSON keys. JSON is read as UTF-8, and timestamps without an offset as UTC.
    """

    path: str
    format: str = "parquet"
    schema: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def scan(self, spark: SparkSession) -> DataFrame:
        options = {
            "mode": "FAILFAST",
            "timeZone": "UTC",
            "enforceSchema": "false",
            **self.options,
        }
        try:
            if self.format.lower() == "json" and self.schema:
                df = _read_json_strict(
                    spark, self.path, StructType.fromDDL(self.schema), options
                )
            else:
                df = spark.read.load(self.path, self.format, self.schema, **options)
        except AnalysisException as error:
            if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise MissingSourceError(
                    f"Source table {self.name} does not exist at {self.path}"
                ) from error
            raise
        return mark_columns(df, self.name, self.required, self.json_columns)


def _read_json_strict(
    spark: SparkSession, path: str, schema: StructType, options: Mapping[str, str]
) -> DataFrame:
    """Parse JSON from raw text and fail on undeclared keys, which Spark's JSON reader would silently ignore."""
    is_multiline = any(
        name.lower() == "multiline" and str(value).lower() == "true"
        for name, value in options.items()
    )
    raw_df = spark.read.options(**options).text(path, wholetext=is_multiline)
    text = F.col("value")
    json_array = F.when(text.rlike(r"\A\s*\["), text).otherwise(
        F.concat(F.lit("["), text, F.lit("]"))
    )
    keys = F.flatten(
        F.transform(
            F.from_json(json_array, "array<map<string, string>>", options), F.map_keys
        )
    )
    undeclared_key = F.get(F.array_except(keys, F.lit(schema.names)), 0)
    schema_error = F.raise_error(
        F.concat(F.lit(f"A record in {path} has the undeclared key "), undeclared_key)
    )
    records = F.when(
        undeclared_key.isNull(), F.from_json(json_array, ArrayType(schema), options)
    ).otherwise(schema_error)
    return raw_df.filter(text.rlike(r"\S")).select(F.inline(records))
