"""Exact substring deduplication using a range-partitioned suffix sort (based on Lee et al., 2022).

See ``suffix_sorting`` for the definitions of windows, anchors and runs. The job has four steps:

1. Shuffle and count only the hashes of the anchor prefixes. A suffix whose anchor is unique in the corpus cannot be a
   duplicate and is filtered out before sorting. Hash collisions only add candidates.
2. Range-partition the candidates into buckets by anchor prefix, using splitters sampled from all suffixes. Ties are
   broken by the rest of the window and then by its position, so a heavily repeated passage is spread over many buckets.
3. Sort each bucket with multikey quicksort, and compare its suffixes with their neighbours and with its two boundary
   splitters. All comparisons use the raw bytes. If more suffixes share a prefix than fit in one sort batch, the
   distinct windows of each batch are compared across batches in an additional shuffle.
4. Group the repeated spans by document and remove them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.arrays import to_binary_array, split_batches_by_bytes, expand_ranges
from starmart.llm.suffix_sorting import (
    BLOCK_WINDOWS,
    Runs,
    TextBuffer,
    WindowShape,
    find_repeated_windows,
)
from starmart.llm.texts import DOCUMENT_KEY, document_id, document_key, text_bytes

SAMPLES_PER_BUCKET = 16
# Caps the size of the sample and the broadcast splitters. Past this limit, buckets grow but are still sorted in batches.
MAX_BUCKETS = 1 << 16
# Target number of runs per sort batch.
SORT_ROWS = 40_000

# A span with null ``text`` is a confirmed duplicate. A span with ``text`` still needs to be compared.
SPAN_COLUMNS = "doc_key long, text_key long, start int, stop int, text binary"
RUN_COLUMNS = f"{SPAN_COLUMNS}, bucket int, lead short"
DEDUP_RESULT_TYPE = pa.struct(
    {
        "spans": pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()})),
        "kept": pa.binary(),
    }
)


def find_repeated_spans(
    docs: DataFrame, min_bytes: int = 200, bucket_bytes: int = 32 << 20
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, removed ``spans`` and remaining bytes (``kept``).

    A byte is removed if it lies in a substring of ``min_bytes`` UTF-8 bytes that also occurs at another position, in
    the same text or a different one. All occurrences are removed. ``spans`` lists the maximal removed ranges
    ``[start, stop)`` in order. ``bucket_bytes`` is the target text size per bucket and does not affect the result.

    Null texts are treated as empty, and texts shorter than ``min_bytes`` are unchanged. Each row is a separate document
    even if its id is null or duplicated, so duplicate rows count as repeats. Empty input returns no rows.
    """
    deduped = _deduplicate_substrings(
        docs.select(document_id(), "text"),
        min_bytes,
        bucket_bytes,
        whole_characters=False,
    )
    return deduped.select(
        "others.doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        "cut.spans",
        "cut.kept",
    )


def remove_repeated_spans(
    docs: DataFrame, min_bytes: int = 200, bucket_bytes: int = 32 << 20
) -> DataFrame:
    """Remove the spans reported by ``find_repeated_spans`` from ``text``, preserving all other columns.

    Spans are extended to character boundaries so that texts remain valid UTF-8. Rows whose entire text is removed are
    dropped. Rows without repeats are unchanged, including those with null or empty text.
    """
    deduped = _deduplicate_substrings(
        docs, min_bytes, bucket_bytes, whole_characters=True
    )
    text = F.when(F.col("others.text"), F.col("cut.kept").cast("string"))
    retained = deduped.filter("octet_length(cut.kept) > 0 OR size(cut.spans) = 0")
    return retained.select(F.col("others").withField("text", text).alias("row")).select(
        "row.*"
    )


def _deduplicate_substrings(
    docs: DataFrame, min_bytes: int, bucket_bytes: int, whole_characters: bool
) -> DataFrame:
    """Return ``text``, the result ``cut`` and the input row ``others``, whose ``text`` field becomes a not-null flag."""
    shape = WindowShape(min_bytes)
    passthrough = (
        F.struct("*").withField("text", F.col("text").isNotNull()).alias("others")
    )
    # Both joins below read exactly these columns, so Spark reuses a single shuffle of the texts.
    texts = docs.select(*document_key(), text_bytes(), passthrough)
    splitters = _sample_splitters(texts.drop("others"), shape, bucket_bytes)
    broadcast_splitters = docs.sparkSession.sparkContext.broadcast(splitters)

    def assign_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            yield from _partition_runs(batch, shape, broadcast_splitters.value)

    def sort_and_compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, split_prefixes in _rebatch_by_prefix(batches):
            yield part.filter(part["text"].is_null()).select(
                [*DOCUMENT_KEY, "start", "stop", "text"]
            )
            runs = part.filter(part["text"].is_valid())
            yield from _compare_suffixes(runs, shape, broadcast_splitters.value)
            yield from _distinct_windows(
                runs.filter(np.isin(runs["head"].to_numpy(), split_prefixes)), shape
            )

    # Sort deterministically so that a retried task assigns the same runs to the same buckets.
    annotated = texts.join(
        _find_unique_anchors(texts.drop("others"), shape), DOCUMENT_KEY, "left"
    ).sortWithinPartitions(*DOCUMENT_KEY)
    buckets = annotated.mapInArrow(assign_buckets, RUN_COLUMNS).repartitionById(
        len(splitters) + 1, "bucket"
    )
    prefix_hash = F.when(
        F.isnotnull("text"),
        F.xxhash64(F.substring("text", F.col("lead") + 1, shape.head)),
    )
    grouped = buckets.withColumn(
        "head", prefix_hash.otherwise(F.xxhash64(*DOCUMENT_KEY, "start"))
    ).sortWithinPartitions("head")
    by_text = Window.partitionBy(
        "text", F.when(F.isnull("text"), F.hash(*DOCUMENT_KEY))
    )
    compared = grouped.mapInArrow(sort_and_compare, SPAN_COLUMNS).withColumn(
        "copies", F.count("*").over(by_text)
    )
    spans = compared.filter("text IS NULL OR copies > 1")
    doc_spans = spans.groupBy(*DOCUMENT_KEY).agg(
        F.collect_set(F.expr("(CAST(start AS long) << 32) + stop")).alias("spans")
    )

    def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            [
                _remove_spans(text.as_py(), packed, whole_characters)
                for text, packed in zip(texts, spans)
            ],
            DEDUP_RESULT_TYPE,
        )

    # Marked nondeterministic only to stop Spark from evaluating the UDF twice when its result is filtered.
    remove_spans_udf = F.arrow_udf(
        remove_spans, "spans array<struct<start long, stop long>>, kept binary"
    ).asNondeterministic()
    return texts.join(doc_spans, DOCUMENT_KEY, "left").withColumn(
        "cut", remove_spans_udf("text", "spans")
    )


def _sample_splitters(
    texts: DataFrame, shape: WindowShape, bucket_bytes: int
) -> np.ndarray:
    """Return sorted byte-string keys that range-partition all windows into buckets of roughly equal size."""
    texts = texts.withColumn(
        "windows", F.greatest(F.octet_length("text") - shape.length + 1, F.lit(0))
    )
    num_windows = texts.agg(F.sum("windows")).first()[0] or 0
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = min(MAX_BUCKETS, max(num_partitions, -(-num_windows // bucket_bytes)))
    stride = max(1, -(-num_windows // (num_buckets * SAMPLES_PER_BUCKET)))
    sampled_texts = texts.withColumn(
        "phase", F.pmod(F.xxhash64(*DOCUMENT_KEY), F.lit(stride))
    ).filter("phase < windows")
    sampled_keys = sampled_texts.mapInArrow(
        partial(_sample_keys, shape=shape, stride=stride), "key binary"
    )
    capped_keys = (
        sampled_keys.distinct()
        .orderBy(F.xxhash64("key"))
        .limit(2 * num_buckets * SAMPLES_PER_BUCKET)
    )
    keys = np.array(
        capped_keys.toArrow()["key"].to_pylist(), f"S{shape.key_type.itemsize}"
    )
    return np.sort(keys)[SAMPLES_PER_BUCKET::SAMPLES_PER_BUCKET].copy()


def _sample_keys(
    batches: Iterable[pa.RecordBatch], shape: WindowShape, stride: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches):
        buffer = TextBuffer(batch["text"], shape)
        sample_starts = buffer.offsets[:-1] + batch["phase"].to_numpy()
        for runs in buffer.runs():
            windows = _explode_windows(runs)
            keys = _window_keys(
                batch,
                buffer,
                windows.take(
                    (windows.first - sample_starts[windows.row]) % stride == 0
                ),
            )
            yield pa.record_batch(
                {"key": to_binary_array(keys, np.arange(len(keys) + 1))}
            )


def _find_unique_anchors(texts: DataFrame, shape: WindowShape) -> DataFrame:
    """Collect each text's anchors whose prefix is unique among all anchors in the corpus into the ``lone`` column."""

    def hash_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            buffer = TextBuffer(batch["text"], shape)
            for runs in buffer.runs():
                anchors = (runs.anchor - buffer.offsets[runs.row]).astype(np.int32)
                yield _build_keyed_batch(
                    batch,
                    runs.row,
                    anchor=anchors,
                    head=buffer.head_hashes(runs.anchor),
                )

    anchors = texts.mapInArrow(
        hash_anchors, "doc_key long, text_key long, anchor int, head long"
    )
    counts = anchors.groupBy("head").agg(
        F.count("*").alias("n"), *[F.min(c).alias(c) for c in [*DOCUMENT_KEY, "anchor"]]
    )
    return (
        counts.filter("n = 1")
        .repartition(*DOCUMENT_KEY)
        .groupBy(*DOCUMENT_KEY)
        .agg(F.collect_list("anchor").alias("lone"))
    )


def _partition_runs(
    batch: pa.RecordBatch, shape: WindowShape, splitters: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Assign candidate runs to buckets. Identical runs in a block are emitted once and all flagged as duplicates."""
    buffer = TextBuffer(batch["text"], shape)
    raw_bytes = buffer.data.tobytes()
    is_unique = np.zeros(len(buffer.data), bool)
    unique_counts = batch["lone"].value_lengths().fill_null(0).to_numpy()
    is_unique[
        np.repeat(buffer.offsets[:-1], unique_counts)
        + batch["lone"].flatten().to_numpy()
    ] = True
    splitter_prefixes = np.ascontiguousarray(splitters.view(shape.key_type)["head"])

    def to_run_batch(runs: Runs, buckets: np.ndarray, text: pa.Array) -> pa.RecordBatch:
        bounds = _span_columns(runs, buffer.offsets[runs.row], shape)
        lead = (runs.anchor - runs.first).astype(np.int16)
        return _build_keyed_batch(
            batch,
            runs.row,
            **bounds,
            text=text,
            bucket=buckets.astype(np.int32),
            lead=lead,
        )

    for block in buffer.runs():
        runs, buckets = _split_at_buckets(
            batch,
            buffer,
            block.take(~is_unique[block.anchor]),
            splitters,
            splitter_prefixes,
        )
        ranges = zip(runs.first.tolist(), (runs.last + shape.length).tolist())
        encoded = pa.array(
            [raw_bytes[start:stop] for start, stop in ranges], pa.binary()
        ).dictionary_encode()
        codes = encoded.indices.to_numpy()
        _, first_indices, counts = np.unique(
            codes, return_index=True, return_counts=True
        )
        yield to_run_batch(
            runs.take(first_indices), buckets[first_indices], encoded.dictionary
        )
        if len(first_indices) < len(codes):
            duplicates = _merge_overlapping(runs.take(counts[codes] > 1), shape)
            yield to_run_batch(
                duplicates,
                duplicates.first % (len(splitters) + 1),
                pa.nulls(len(duplicates.row), pa.binary()),
            )


def _split_at_buckets(
    batch: pa.RecordBatch,
    buffer: TextBuffer,
    runs: Runs,
    splitters: np.ndarray,
    splitter_prefixes: np.ndarray,
) -> tuple[Runs, np.ndarray]:
    """Return runs and their bucket ids. Only runs that share a prefix with a splitter are assigned per window."""
    prefixes = buffer.strings_at(runs.anchor, buffer.shape.head)
    buckets = np.searchsorted(splitter_prefixes, prefixes)
    is_tied = buckets != np.searchsorted(splitter_prefixes, prefixes, "right")
    if not is_tied.any():
        return runs, buckets
    windows = _explode_windows(runs.take(is_tied))
    window_buckets = np.searchsorted(splitters, _window_keys(batch, buffer, windows))
    starts = np.flatnonzero(
        np.diff(window_buckets, prepend=-1) | np.diff(windows.anchor, prepend=-1)
    )
    split_runs = windows.take(starts)._replace(
        last=np.maximum.reduceat(windows.last, starts)
    )
    return Runs(
        *map(np.concatenate, zip(runs.take(~is_tied), split_runs))
    ), np.concatenate([buckets[~is_tied], window_buckets[starts]])


def _rebatch_by_prefix(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[int]]]:
    """Yield batches of about ``SORT_ROWS`` rows, each with the prefix hashes that are split across batches.

    The input must be sorted by ``head``. A prefix is split only if it fills an entire batch.
    """
    pending: list[pa.RecordBatch] = []
    split_prefixes: list[int] = []
    for batch in batches:
        pending.append(batch)
        if sum(map(len, pending)) >= SORT_ROWS:
            rows = pa.concat_batches(pending)
            prefix_hashes = rows["head"].to_numpy()
            end = int(np.searchsorted(prefix_hashes, prefix_hashes[-1]))
            if end == 0:
                end = len(rows)
                split_prefixes = [int(prefix_hashes[0])]
            yield rows[:end], split_prefixes
            pending = [rows[end:]]
    if pending:
        yield pa.concat_batches(pending), split_prefixes


def _distinct_windows(
    part: pa.RecordBatch, shape: WindowShape
) -> Iterator[pa.RecordBatch]:
    """Yield a span with its text for each distinct window in the runs. Duplicates may remain across batches."""
    for batch in split_batches_by_bytes([_deduplicate_by_text(part)], BLOCK_WINDOWS):
        buffer, runs, doc_offsets = _deserialize_runs(batch, shape)
        windows = _explode_windows(runs)
        texts = to_binary_array(
            buffer.strings_at(windows.first, shape.length),
            np.arange(len(windows.row) + 1),
        )
        bounds = _span_columns(windows, doc_offsets[windows.row], shape)
        yield _deduplicate_by_text(
            _build_keyed_batch(batch, windows.row, **bounds, text=texts)
        )


def _deduplicate_by_text(rows: pa.RecordBatch) -> pa.RecordBatch:
    return rows.take(
        np.unique(
            rows["text"].dictionary_encode().indices.to_numpy(), return_index=True
        )[1]
    )


def _deserialize_runs(
    rows: pa.RecordBatch, shape: WindowShape
) -> tuple[TextBuffer, Runs, np.ndarray]:
    """Convert ``RUN_COLUMNS`` rows to a buffer, its runs and the buffer offsets where their documents would start."""
    buffer = TextBuffer(rows["text"], shape)
    starts = buffer.offsets[:-1]
    runs = Runs(
        np.arange(len(rows)),
        starts,
        buffer.offsets[1:] - shape.length,
        starts + rows["lead"].to_numpy(),
    )
    return buffer, runs, starts - rows["start"].to_numpy()


def _compare_suffixes(
    part: pa.RecordBatch, shape: WindowShape, splitters: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield the spans of windows that match another window in the same bucket or one of its boundary splitters."""
    if len(part) == 0:
        return
    buffer, runs, doc_offsets = _deserialize_runs(part, shape)

    def to_span_batch(matched_runs: Runs) -> pa.RecordBatch:
        bounds = _span_columns(matched_runs, doc_offsets[matched_runs.row], shape)
        return _build_keyed_batch(
            part,
            matched_runs.row,
            **bounds,
            text=pa.nulls(len(matched_runs.row), pa.binary()),
        )

    yield to_span_batch(find_repeated_windows(buffer, runs))

    # Duplicates in different buckets match every splitter between them, and each splitter is itself a corpus window.
    bucket = part["bucket"][0].as_py()
    splitter_keys = splitters.view(shape.key_type)
    for boundary in range(max(bucket - 1, 0), min(bucket + 1, len(splitters))):
        splitter = splitter_keys[boundary]
        starts = runs.anchor - int(splitter["lead"])
        aligned = runs._replace(first=starts, last=starts).take(
            (runs.first <= starts) & (starts <= runs.last)
        )
        matches = to_span_batch(
            aligned.take(
                buffer.strings_at(aligned.first, shape.length) == splitter["window"]
            )
        )
        location = {name: int(splitter[name]) for name in [*DOCUMENT_KEY, "start"]}
        splitter_span = pa.RecordBatch.from_pylist(
            [{**location, "stop": location["start"] + shape.length}], matches.schema
        )
        num_equal_splitters = np.count_nonzero(
            splitter_keys["window"][max(boundary - 1, 0) : boundary + 2]
            == splitter["window"]
        )
        if len(matches) and (
            num_equal_splitters > 1 or not matches.equals(splitter_span)
        ):
            yield from (matches, splitter_span)


def _remove_spans(
    text: bytes, packed_spans: pa.ListScalar, whole_characters: bool
) -> dict:
    """Return the merged spans and the remaining text. Each input span is packed as ``(start << 32) + stop``."""
    if not packed_spans.is_valid:
        return {"spans": [], "kept": text}
    spans: list[dict[str, int]] = []
    for packed in np.sort(packed_spans.values.to_numpy()).tolist():
        start, stop = divmod(packed, 1 << 32)
        while whole_characters and start > 0 and _is_continuation_byte(text[start]):
            start -= 1
        while (
            whole_characters and stop < len(text) and _is_continuation_byte(text[stop])
        ):
            stop += 1
        if spans and start <= spans[-1]["stop"]:
            spans[-1]["stop"] = max(spans[-1]["stop"], stop)
        else:
            spans.append({"start": start, "stop": stop})
    gaps = zip(
        [0, *(span["stop"] for span in spans)],
        [*(span["start"] for span in spans), len(text)],
    )
    return {"spans": spans, "kept": b"".join(text[start:stop] for start, stop in gaps)}


def _is_continuation_byte(byte: int) -> bool:
    return 0x80 <= byte < 0xC0


def _explode_windows(runs: Runs) -> Runs:
    sizes = runs.last - runs.first + 1
    starts = expand_ranges(runs.first, sizes)
    return Runs(
        np.repeat(runs.row, sizes), starts, starts, np.repeat(runs.anchor, sizes)
    )


def _merge_overlapping(runs: Runs, shape: WindowShape) -> Runs:
    runs = runs.take(np.argsort(runs.first))
    group_starts = np.flatnonzero(
        np.concatenate([[True], runs.first[1:] >= runs.last[:-1] + shape.length])
    )
    return runs.take(group_starts)._replace(
        last=np.maximum.reduceat(runs.last, group_starts)
    )


def _window_keys(
    batch: pa.RecordBatch, buffer: TextBuffer, windows: Runs
) -> np.ndarray:
    """Build a byte-string sort key for each window."""
    keys = np.empty(len(windows.row), buffer.shape.key_type)
    keys["head"] = buffer.strings_at(windows.anchor, buffer.shape.head)
    keys["lead"] = windows.anchor - windows.first
    keys["window"] = buffer.strings_at(windows.first, buffer.shape.length)
    for name in DOCUMENT_KEY:
        keys[name] = batch[name].to_numpy()[windows.row]
    keys["start"] = windows.first - buffer.offsets[windows.row]
    return keys.view(f"S{keys.itemsize}")


def _span_columns(
    runs: Runs, doc_offsets: np.ndarray, shape: WindowShape
) -> dict[str, np.ndarray]:
    """Return each run's byte range relative to the start of its document, given by ``doc_offsets``."""
    start = runs.first - doc_offsets
    stop = runs.last + shape.length - doc_offsets
    return {"start": start.astype(np.int32), "stop": stop.astype(np.int32)}


def _build_keyed_batch(
    batch: pa.RecordBatch, rows: np.ndarray, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    return pa.record_batch(
        {**{name: batch[name].take(rows) for name in DOCUMENT_KEY}, **columns}
    )
