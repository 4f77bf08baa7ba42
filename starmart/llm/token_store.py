"""Binary storage for a tokenized corpus, with random access to any token without decoding its neighbours.

A store is a directory containing ``shards/*.dac`` and a Parquet ``manifest`` that lists the shards and their offsets
in the corpus. Each shard holds whole documents::

    "TOKDAC01" | u64 document count | u64 leading null id count | i64 ids | i64 token offsets | addressable codes

Tasks write shards directly, using unique file names for each attempt. The manifest is written last and lists only files
from attempts that Spark committed, so executor failures can leave orphaned files but cannot corrupt the store.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.addressable_codes import AddressableCodes, ReadAt, encode_ids
from starmart.llm.arrays import (
    SLICE_BYTES,
    to_binary_array,
    split_batches_by_bytes,
    sizes_to_offsets,
)
from starmart.llm.texts import document_id, text_bytes
from starmart.llm.tokenizing import DocumentEncoder, broadcast_encoder
from starmart.operators.ordered import Ordering, with_running_totals
from starmart.operators.skew import skew_join
from starmart.scratch import materialize
from starmart.sources.folders import Folder

MAGIC = b"TOKDAC01"
HEADER_BYTES = 24
MANIFEST_COLUMNS = "file string, start long, n_tokens long, n_documents long"
# Write tasks per chunk in the running total of shard sizes, and positions per join key when joining requests to shards.
TASKS_PER_CHUNK = 1 << 12
POSITIONS_PER_PAGE = 1 << 22


class Shard:
    """Reader for a single shard file. ``tokens`` provides random access to its token ids."""

    def __init__(self, read_at: ReadAt):
        header = read_at(HEADER_BYTES, 0)
        if not header.startswith(MAGIC):
            raise ValueError("Not a token shard")
        self._read_at = read_at
        self._documents, self._unnamed = np.frombuffer(
            header, "<u8", offset=len(MAGIC)
        ).tolist()
        self._index_bytes = 8 * (2 * self._documents + 1)
        self.tokens = AddressableCodes(read_at, HEADER_BYTES + self._index_bytes)

    def documents(self) -> tuple[pa.Array, np.ndarray]:
        """Return the document ids and their offsets into ``tokens``."""
        index = np.frombuffer(self._read_at(self._index_bytes, HEADER_BYTES), "<i8")
        doc_ids, offsets = np.split(index, [self._documents])
        return (
            pa.array(doc_ids, mask=np.arange(self._documents) < self._unnamed),
            offsets,
        )


@contextmanager
def open_shard(uri: str) -> Iterator[Shard]:
    """Open a shard by path or URI. No Spark session is required, so this can be called from a training loop."""
    filesystem, path = _resolve_filesystem(uri)
    with filesystem.open_input_file(path) as source:
        yield Shard(source.read_at)


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_id: int,
    shard_tokens: int = 1 << 22,
) -> None:
    """Tokenize each text in full, append ``eos_id``, and write the token ids in ascending ``doc_id`` order.

    A shard is closed once it reaches ``shard_tokens`` tokens. ``folder`` must be writable by all executors and must
    not already contain a store.

    A null or empty text is stored as just ``eos_id``. Rows with a null id come first. Rows with duplicate ids are all
    stored, in an order that depends only on their texts. Empty input produces a store with no shards.
    """
    store = Folder(docs.sparkSession, folder)
    if store.exists("manifest"):
        raise FileExistsError(f"{folder} already holds a token store")
    store.make("shards")
    uri = store.uri()
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path, eos_id)

    def write_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, token_ids, doc_lengths in _build_shards(
            batches, get_encoder(), shard_tokens
        ):
            shard_path = f"shards/{uuid.uuid4().hex}.dac"
            _write_shard(f"{uri}/{shard_path}", doc_ids, token_ids, doc_lengths)
            yield pa.record_batch(
                {
                    "file": [shard_path],
                    "n_tokens": [len(token_ids)],
                    "n_documents": [len(doc_lengths)],
                }
            )

    sort_keys = ["doc_id", F.hash("text")]
    sorted_docs = (
        docs.select(document_id(), text_bytes())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys, "text")
    )
    shard_stats = sorted_docs.mapInArrow(
        write_shards, "file string, n_tokens long, n_documents long"
    )
    shards = materialize(
        shard_stats.withColumns(
            {"task": F.spark_partition_id(), "turn": F.monotonically_increasing_id()}
        )
    )
    corpus_order = Ordering([], ["turn"], F.floor(F.col("task") / TASKS_PER_CHUNK))
    with_offsets = with_running_totals(
        shards, corpus_order, {"stop": F.col("n_tokens")}
    )
    manifest = with_offsets.selectExpr(
        "file", "stop - n_tokens AS start", "n_tokens", "n_documents"
    )
    manifest.write.parquet(store.path("manifest"))


def read_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per stored document: ``doc_id``, ``start`` (corpus offset), ``n_tokens`` and ``token_ids``.

    ``token_ids`` is a binary column of little-endian unsigned 32-bit integers.
    """
    store = Folder(spark, folder)
    uri = store.uri()

    def read_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with open_shard(f"{uri}/{entry['file']}") as shard:
                doc_ids, offsets = shard.documents()
                token_ids = to_binary_array(
                    shard.tokens.between(0, len(shard.tokens)), offsets
                )
            starts = entry["start"] + offsets[:-1]
            doc_lengths = np.diff(offsets)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "start": starts,
                    "n_tokens": doc_lengths,
                    "token_ids": token_ids,
                }
            )

    # Manifest rows are tiny, so set the partition count explicitly to get enough parallelism.
    shards = _read_manifest(spark, store).repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return shards.mapInArrow(
        read_shards, "doc_id long, start long, n_tokens long, token_ids binary"
    )


def lookup_tokens(requests: DataFrame, folder: str) -> DataFrame:
    """Return ``position`` and ``token_id`` for each requested corpus ``position``, using random access.

    Null and out-of-range positions are dropped. Duplicate positions each return a row.
    """
    store = Folder(requests.sparkSession, folder)
    uri = store.uri()

    def read_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in (
                pa.table(batch)
                .group_by(["file", "start"])
                .aggregate([("position", "list")])
                .to_pylist()
            ):
                with open_shard(f"{uri}/{entry['file']}") as shard:
                    token_ids = [
                        shard.tokens[position - entry["start"]]
                        for position in entry["position_list"]
                    ]
                yield pa.record_batch(
                    {"position": entry["position_list"], "token_id": token_ids}
                )

    pages = F.expr(
        f"sequence(start div {POSITIONS_PER_PAGE}, (start + n_tokens - 1) div {POSITIONS_PER_PAGE})"
    )
    shards = _read_manifest(requests.sparkSession, store).withColumn(
        "page", F.explode(pages)
    )
    positions = requests.select(F.col("position").cast("long"))
    joined = skew_join(
        positions.withColumn("page", F.expr(f"position div {POSITIONS_PER_PAGE}")),
        shards,
        "page",
    )
    matched = joined.filter("position >= start AND position < start + n_tokens").select(
        "file", "start", "position"
    )
    return matched.sortWithinPartitions("position").mapInArrow(
        read_tokens, "position long, token_id long"
    )


def _read_manifest(spark: SparkSession, store: Folder) -> DataFrame:
    return spark.read.schema(MANIFEST_COLUMNS).parquet(store.path("manifest"))


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _build_shards(
    batches: Iterable[pa.RecordBatch], encoder: DocumentEncoder, shard_tokens: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield the document ids, token ids and document lengths for each shard."""
    pending: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []

    def flush() -> tuple[pa.Array, np.ndarray, np.ndarray]:
        doc_ids, token_ids, doc_lengths = zip(*pending)
        pending.clear()
        return (
            pa.concat_arrays(doc_ids),
            np.concatenate(token_ids),
            np.concatenate(doc_lengths),
        )

    for batch in split_batches_by_bytes(batches, min(SLICE_BYTES, shard_tokens)):
        token_ids, offsets = encoder.encode(batch["text"])
        pending.append((batch["doc_id"], token_ids, np.diff(offsets)))
        if sum(len(token_ids) for _, token_ids, _ in pending) >= shard_tokens:
            yield flush()
    if pending:
        yield flush()


def _write_shard(
    uri: str, doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray
) -> None:
    index = np.concatenate(
        [
            [len(doc_ids), doc_ids.null_count],
            doc_ids.fill_null(0).to_numpy(),
            sizes_to_offsets(doc_lengths),
        ]
    )
    filesystem, path = _resolve_filesystem(uri)
    with filesystem.open_output_stream(path) as sink:
        sink.write(MAGIC + index.astype("<i8").tobytes())
        sink.write(encode_ids(token_ids))
