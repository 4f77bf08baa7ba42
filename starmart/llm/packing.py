"""Pack tokenized documents into training sequences using shortest-pack-first (Krell et al., 2021).

The packing plan uses only the histogram of chunk lengths, which has at most ``max_length`` rows regardless of corpus
size. It specifies how many sequences use each pattern of lengths. The n-th chunk of a given length is assigned to the
n-th slot of that length, so placement is a join and planning does not shuffle token data.

Some histograms pack poorly, for example when every chunk fills just over half a sequence. In that case chunks are
split further, only as much as needed.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.frames import local_frame
from starmart.llm.arrays import to_binary_array, split_batches_by_bytes, expand_ranges
from starmart.llm.texts import document_id, text_bytes
from starmart.llm.tokenizing import broadcast_encoder
from starmart.operators.skew import broadcast_if_small
from starmart.scratch import materialize

PIECE_COLUMNS = (
    "doc_id long, start long, length long, doc_tokens long, token_ids binary"
)
PART_COLUMNS = "piece_length long, skip long, length long, ranks_before long"
SLOT_COLUMNS = "length long, first_rank long, stop_rank long, per_sequence long, first_sequence long, first_offset long"
PLACEMENT_COLUMNS = ("sequence_id", "offset")

Pattern = tuple[int, ...]


def chunk_documents(
    docs: DataFrame, tokenizer_path: str, eos_id: int, max_length: int
) -> DataFrame:
    """Tokenize each full text, append ``eos_id``, and split the ids into chunks of ``max_length`` plus a remainder.

    Each chunk has ``doc_id``, its ``start`` offset in the document, ``length``, ``doc_tokens`` and binary ``token_ids``
    (little-endian unsigned 32-bit integers). Every row is a separate document, even if its id is null or duplicated.
    A null or empty text produces one chunk containing only the EOS token.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path, eos_id)

    def chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            ids, offsets = get_encoder().encode(batch["text"])
            token_counts = np.diff(offsets)
            chunk_counts = -(-token_counts // max_length)
            doc_idx = np.repeat(np.arange(len(token_counts)), chunk_counts)
            starts = (
                expand_ranges(np.zeros_like(chunk_counts), chunk_counts) * max_length
            )
            bounds = np.append(offsets[doc_idx] + starts, len(ids))
            columns = [
                batch["doc_id"].take(doc_idx),
                starts,
                np.diff(bounds),
                token_counts[doc_idx],
                to_binary_array(ids, bounds),
            ]
            yield pa.record_batch(
                columns, ["doc_id", "start", "length", "doc_tokens", "token_ids"]
            )

    return docs.select(document_id(), text_bytes()).mapInArrow(
        chunk_batches, PIECE_COLUMNS
    )


def pack_pieces(
    chunks: DataFrame, max_length: int, max_padding: float = 0.02
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the output of ``chunk_documents``, overwriting those columns if present.

    Sequences are numbered consecutively from 0 and filled contiguously from offset 0. Chunks are split only if packing
    them whole needs more sequences than their tokens plus a ``max_padding`` fraction would fill. Chunks of equal
    length are assigned to slots in input partition and row order.

    Raises ``ValueError`` if a length is null or outside 1 to ``max_length``. Empty input returns no rows.
    """
    # Chunks of equal length are numbered consecutively within each partition, so ranking does not shuffle them.
    numbered = materialize(
        chunks.drop(*PLACEMENT_COLUMNS)
        .select(F.col("length").cast("long"), F.struct("*").alias("piece"))
        .sortWithinPartitions("length")
        .withColumns(
            {"task": F.spark_partition_id(), "number": F.monotonically_increasing_id()}
        )
    )
    runs = materialize(
        numbered.groupBy("length", "task").agg(
            F.min("number").alias("first"), F.count("*").alias("n")
        )
    )
    histogram = dict(runs.groupBy("length").agg(F.sum("n")).take(max_length + 1))
    splits, patterns = _plan_packing(histogram, max_length, max_padding)

    preceding_count = F.sum("n").over(
        Window.partitionBy("length").orderBy("task")
    ) - F.col("n")
    rank_offsets = runs.select(
        "length", "task", (preceding_count - F.col("first")).alias("shift")
    )
    # ``max_length`` bounds the broadcast split and slot tables: each length has a few splits and at most three patterns.
    assigned = (
        numbered.join(broadcast_if_small(rank_offsets), ["length", "task"])
        .withColumnRenamed("length", "piece_length")
        .join(
            F.broadcast(local_frame(chunks.sparkSession, splits, PART_COLUMNS)),
            "piece_length",
        )
        .withColumn("rank", F.expr("number + shift + ranks_before"))
        .join(
            F.broadcast(
                local_frame(
                    chunks.sparkSession, _generate_slots(patterns), SLOT_COLUMNS
                )
            ),
            "length",
        )
        .filter("rank >= first_rank AND rank < stop_rank")
    )
    sliced_chunk = (
        F.col("piece")
        .withField("start", F.expr("piece.start + skip"))
        .withField("length", F.col("length"))
        .withField(
            "token_ids",
            F.expr("substring(piece.token_ids, int(4 * skip + 1), int(4 * length))"),
        )
    )
    return assigned.withColumn("piece", sliced_chunk).selectExpr(
        "piece.*",
        "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def assemble_sequences(packed: DataFrame, max_length: int, pad_id: int) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, its chunks' ordered ``doc_ids`` and ``lengths``, and ``token_ids``.

    Token ids are padded to ``max_length`` with ``pad_id``, unless the token count is already a power of two.
    """
    chunk = F.struct("offset", "doc_id", "length", "token_ids")
    sequences = packed.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(chunk)).alias("pieces"),
        F.sum("length").cast("int").alias("used"),
    )
    token_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_length = F.when(F.bit_count("used") == 1, F.col("used")).otherwise(
        max_length
    )
    return sequences.select(
        "sequence_id",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
        F.rpad(token_ids, 4 * padded_length, F.lit(pad_id.to_bytes(4, "little"))).alias(
            "token_ids"
        ),
    )


def shortest_pack_first(
    histogram: Mapping[int, int], max_length: int
) -> dict[Pattern, int]:
    """Return the number of sequences for each packing pattern, given a histogram of chunk lengths.

    Lengths are processed in descending order and added to the currently shortest packs, one whole pattern at a time.
    New packs are created only for chunks that fit in no existing pack, and hold as many of those chunks as fit.
    """
    packs: list[tuple[int, Pattern, int]] = []

    def push_packs(pattern: Pattern, count: int) -> None:
        if pattern and count:
            heapq.heappush(packs, (sum(pattern), pattern, count))

    for length in sorted(histogram, reverse=True):
        remaining = histogram[length]
        while remaining and packs and packs[0][0] + length <= max_length:
            _, pattern, count = heapq.heappop(packs)
            num_placed = min(count, remaining)
            push_packs((*pattern, length), num_placed)
            push_packs(pattern, count - num_placed)
            remaining -= num_placed
        per_pack = max_length // length
        push_packs((length,) * per_pack, remaining // per_pack)
        push_packs((length,) * (remaining % per_pack), 1)

    patterns: Counter[Pattern] = Counter()
    for _, pattern, count in sorted(packs, reverse=True):
        patterns[pattern] += count
    return dict(patterns)


def _plan_packing(
    histogram: Mapping[int, int], max_length: int, max_padding: float
) -> tuple[list[tuple[int, ...]], dict[Pattern, int]]:
    """Return the splits of each chunk length, as ``PART_COLUMNS`` rows, and the packing patterns for them.

    Tries whole chunks first, then splits off half a sequence from chunks long enough, then also a quarter, and so on.
    """
    if not all(
        length is not None and 1 <= length <= max_length for length in histogram
    ):
        raise ValueError(f"Every piece needs a length from 1 to {max_length}")
    max_sequences = math.ceil(
        (1 + max_padding)
        * sum(length * count for length, count in histogram.items())
        / max_length
    )
    for halvings in range(max_length.bit_length()):
        splits, counts = [], Counter()
        for chunk_length, count in sorted(histogram.items()):
            offset = 0
            for length in _split_length(
                chunk_length, [max_length >> step for step in range(halvings + 1)]
            ):
                splits.append((chunk_length, offset, length, counts[length]))
                counts[length] += count
                offset += length
        patterns = shortest_pack_first(counts, max_length)
        if sum(patterns.values()) <= max_sequences:
            break
    return splits, patterns


def _split_length(length: int, sizes: Iterable[int]) -> Iterator[int]:
    """Split ``length`` greedily, yielding each of ``sizes`` that still fits and then any remainder."""
    for size in sizes:
        if size <= length:
            yield size
            length -= size
    if length:
        yield length


def _generate_slots(patterns: Mapping[Pattern, int]) -> Iterator[tuple[int, ...]]:
    """Yield a ``SLOT_COLUMNS`` row for each length in each pattern, with the range of chunk ranks assigned to it."""
    ranks: Counter[int] = Counter()
    first_sequence = 0
    for pattern, num_sequences in patterns.items():
        offset = 0
        for length, run in groupby(pattern):
            per_sequence = len(list(run))
            first_rank = ranks[length]
            ranks[length] += per_sequence * num_sequences
            yield length, first_rank, ranks[
                length
            ], per_sequence, first_sequence, offset
            offset += per_sequence * length
        first_sequence += num_sequences
