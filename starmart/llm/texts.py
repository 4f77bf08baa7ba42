"""Document helpers shared by the operators: UTF-8 conversion, join keys and Arrow UDFs over text."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.arrays import SLICE_BYTES, slice_by_bytes

DOCUMENT_KEY = ["doc_key", "text_key"]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batches sent to Python at a few megabytes, unless the session already sets a limit.

    Spark's default is 64 MB, and the JVM and each worker hold several off-heap copies of a batch.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.set(config_key, spark.conf.get(config_key, str(SLICE_BYTES)))


def document_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def text_bytes(column: str = "text") -> Column:
    """Return the full text as UTF-8 bytes, treating null as empty."""
    return (
        F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary").alias("text")
    )


def document_key() -> list[Column]:
    """Return the ``DOCUMENT_KEY`` columns used to join results back to documents.

    The keys are never null and distinguish different texts even if millions share an id or have a null id. They use
    64 hash bits within an id, and 128 when the id is null.
    """
    text_key = F.xxhash64(F.lit(DOCUMENT_KEY[1]), text_bytes())
    return [
        F.coalesce(document_id(), F.xxhash64(text_bytes())).alias(DOCUMENT_KEY[0]),
        text_key.alias(DOCUMENT_KEY[1]),
    ]


def wrap_rows_with_key(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Add ``DOCUMENT_KEY`` and nest the input columns in a ``row`` struct to avoid collisions with operator columns."""
    return docs.select(*document_key(), *extra_columns, F.struct("*").alias("row"))


def map_text_batches(
    func: Callable[[pa.Array], pa.Array], return_type: str, column: str = "text"
) -> Column:
    """Return a ``return_type`` column computed by applying ``func`` to whole texts, a few megabytes at a time."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[rows]) for rows in slice_by_bytes(texts)])

    return F.arrow_udf(apply_in_slices, return_type)(text_bytes(column))


def decode_texts(texts: pa.Array) -> Iterator[str]:
    """Decode a binary column as UTF-8, substituting replacement characters for invalid bytes."""
    return (text.decode("utf-8", "replace") for text in texts.to_pylist())


def word_shingles(text: bytes, length: int) -> Iterator[bytes]:
    """Return space-joined, ASCII-lowercased shingles of ``length`` words, or all words as one if there are fewer."""
    words = text.lower().split()
    return map(
        b" ".join, zip(*(words[offset:] for offset in range(min(length, len(words)))))
    )


class LazyTranslationTable(dict):
    """A ``str.translate`` table that calls ``translate_char`` on a character's first lookup and caches the result."""

    def __init__(self, translate_char: Callable[[str], str]):
        super().__init__()
        self._rule = translate_char

    def __missing__(self, code_point: int) -> str:
        self[code_point] = self._rule(chr(code_point))
        return self[code_point]
