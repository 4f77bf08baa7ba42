"""Document scoring by cross-entropy difference between two n-gram models (Moore and Lewis, 2010).

The target model is trained on in-domain text and the background model on the documents being scored. Both use the same
vocabulary, order and smoothing, and counts from the larger corpus are scaled down to the size of the smaller one.
Background scoring is leave-one-out: a document's own n-grams are subtracted from the counts before it is scored.

Counts are exact, cover both corpora in full, and are never collected to the driver. Each block of documents
pre-aggregates its n-gram counts, shuffles them to their shards, and receives the global totals. A frequent n-gram thus
costs one entry per block, however often it occurs. The vocabulary also grows with the target corpus, so only the most
frequent tokens are broadcast, and each block resolves its remaining distinct tokens with a join.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.frames import local_frame
from starmart.llm.arrays import (
    SLICE_BYTES,
    to_binary_array,
    split_batches_by_bytes,
    flatten_binary,
    sizes_to_offsets,
)
from starmart.llm.texts import document_id, text_bytes
from starmart.llm.varints import pack_lists, unpack_lists
from starmart.operators.keys import assign_sequential_keys
from starmart.scratch import materialize

# Special token ids, which precede the vocabulary ids. END also pads the context at the start of a document.
END, UNKNOWN, RESERVED_IDS = 0, 1, 2
# Longer tokens are replaced by their hash to bound the broadcast size.
MAX_TOKEN_BYTES = 64
# Fibonacci hashing multiplier: 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

SPACE, WORD, SYMBOL = range(3)
# Character class of each byte. All non-ASCII bytes are treated as letters.
BYTE_KINDS = np.array(
    [
        SPACE if byte.isspace() else WORD if byte.isalnum() else SYMBOL
        for byte in map(int.to_bytes, range(128))
    ]
    + [WORD] * 128,
    np.uint8,
)

BLOCK_COLUMNS = (
    "doc_ids array<long>, n_tokens long, tokens binary, unresolved array<binary>"
)
NGRAM_COUNT_COLUMNS = (
    "shard long, block long, is_target boolean, keys binary, counts binary"
)
SCORE_COLUMNS = "doc_id long, n_tokens long, target_bits double, background_bits double"


@dataclass(frozen=True)
class _CorpusStats:
    """Document and token counts for a corpus, including one end token per document."""

    documents: int = 0
    tokens: int = 0


@dataclass(frozen=True)
class _Vocabulary:
    """The ``common`` tokens in id order, and a (``token``, ``id``) lookup table for the ``rare`` ones."""

    common: pa.Array
    rare: DataFrame
    ids: int


@dataclass(frozen=True)
class _Models:
    """Shared parameters and corpus sizes of the target and background models."""

    order: int
    ids: int
    first_rare: int
    prior: float
    shards: int
    target: _CorpusStats
    background: _CorpusStats

    def token_ids(self, block: pa.Table | pa.RecordBatch) -> np.ndarray:
        """Decode a block's ``tokens``, mapping unresolved ones to their ids in ``found`` or else to ``UNKNOWN``."""
        ids = unpack_lists(block["tokens"])[0]
        rare_matches = block["found"][0]
        id_map = np.arange(ids.max() + 1)
        id_map[self.first_rare :] = UNKNOWN
        if rare_matches.is_valid:
            id_map[self.first_rare + rare_matches.values.field("place").to_numpy()] = (
                rare_matches.values.field("id").to_numpy()
            )
        return id_map[ids]

    def ngram_keys(self, tokens: np.ndarray) -> list[np.ndarray]:
        """Return the key of the n-gram ending at each token, for each order. Keys never collide across orders."""
        keys = [tokens + 1]
        is_doc_start = np.roll(tokens, 1) == END
        padding_key = 0
        for _ in range(1, self.order):
            padding_key = padding_key * self.ids + END + 1
            keys.append(
                np.where(is_doc_start, padding_key, np.roll(keys[-1], 1)) * self.ids
                + keys[0]
            )
        return keys

    def shard_of(self, keys: np.ndarray) -> np.ndarray:
        """Assign keys to shards so that ``key // shards`` uniquely identifies a key within its shard."""
        rotations = ((keys // self.shards).view(np.uint64) * HASH_MULTIPLIER) >> 32
        return ((keys.view(np.uint64) + rotations) % self.shards).astype(
            np.min_scalar_type(self.shards)
        )

    def bits(
        self,
        corpus: _CorpusStats,
        counts: list[np.ndarray],
        is_doc_start: np.ndarray,
        n_held_out: np.ndarray | int,
    ) -> np.ndarray:
        """Return per-token loss in bits from n-gram counts in ``corpus`` minus one document's ``n_held_out`` tokens.

        Unigrams use add-one smoothing. Each higher order uses a Dirichlet prior centred on the next lower order.
        """
        scale = max(1, min(self.target.tokens, self.background.tokens)) / max(
            1, corpus.tokens
        )
        probability = (scale * counts[0] + 1) / (
            scale * (corpus.tokens - n_held_out) + self.ids
        )
        for lower_order_count, count in pairwise(counts):
            context_count = np.where(
                is_doc_start,
                corpus.documents - np.sign(n_held_out),
                np.roll(lower_order_count, 1),
            )
            probability = (scale * count + self.prior * probability) / (
                scale * context_count + self.prior
            )
        return -np.log2(probability)


def cross_entropy_difference(
    docs: DataFrame,
    target: DataFrame,
    order: int = 2,
    min_count: int = 2,
    prior: float = 500.0,
    block_bytes: int = SLICE_BYTES // 2,
    broadcast_tokens: int = 1 << 19,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, the mean losses ``target_bits`` and ``background_bits``, and ``score`` per row.

    The score is ``target_bits - background_bits``, so lower means closer to ``target``, which needs only ``text``.

    Tokens are alphanumeric runs, runs of other non-whitespace characters, and an end-of-document marker. The vocabulary
    contains every token that occurs at least ``min_count`` times in the target; both models map all others to a single
    unknown token. ``prior`` is the pseudocount weight of the next lower order. ``block_bytes`` and ``broadcast_tokens``
    control per-task work and memory and do not affect the result. N-gram keys must fit in 63 bits, so an ``order`` too
    high for the vocabulary raises ``ValueError``: order 2 supports 3 billion tokens and order 3 supports 2 million.

    Null or empty text is scored on its end token alone. Each row is a separate document, even if its id is null or
    duplicated. With an empty target, all tokens are unknown and scores stay finite. Empty ``docs`` returns no rows.
    """
    target = target.select(F.lit(None).cast("long").alias("doc_id"), text_bytes())
    vocabulary = _build_vocabulary(target, min_count, broadcast_tokens)
    if order < 1 or (vocabulary.ids + 1) ** order >= 1 << 63:
        raise ValueError(
            f"{order}-grams over {vocabulary.ids} tokens cannot be numbered in 63 bits"
        )
    blocks = _encode_corpora(
        docs.select(document_id(), text_bytes()), target, vocabulary, block_bytes
    )
    totals = (
        blocks.groupBy("is_target")
        .agg(F.sum(F.size("doc_ids")), F.sum("n_tokens"))
        .collect()
    )
    stats = {True: _CorpusStats(), False: _CorpusStats()} | {
        is_target: _CorpusStats(*counts) for is_target, *counts in totals
    }
    n_shards = 1 + order * (stats[True].tokens + stats[False].tokens) // block_bytes
    first_rare_id = RESERVED_IDS + len(vocabulary.common)
    models = _Models(
        order, vocabulary.ids, first_rare_id, prior, n_shards, stats[True], stats[False]
    )

    # Counting and scoring read exactly the same rows and columns, so Spark reuses one shuffle of the blocks for both.
    resolved = _with_rare_ids(blocks, vocabulary.rare)
    partial_counts = resolved.mapInArrow(
        partial(_count_ngrams, models=models), NGRAM_COUNT_COLUMNS
    )
    ngram_totals = partial_counts.groupBy("shard").applyInArrow(
        _aggregate_shard_counts, "block long, shard long, totals binary"
    )

    def score_group(block: pa.Table, block_totals: pa.Table) -> pa.Table:
        return (
            pa.table({})
            if block["is_target"][0].as_py()
            else _score_block(block, block_totals, models)
        )

    scored = (
        resolved.groupBy("block")
        .cogroup(ngram_totals.groupBy("block"))
        .applyInArrow(score_group, SCORE_COLUMNS)
    )
    return scored.withColumn("score", F.col("target_bits") - F.col("background_bits"))


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all tokens and each text's offset into it."""
    data, offsets = flatten_binary(texts)
    byte_kinds = BYTE_KINDS.take(data)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = byte_kinds[1:] != byte_kinds[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_token = byte_kinds[boundaries[:-1]] != SPACE
    tokens = _hash_long_tokens(to_binary_array(data, boundaries).filter(is_token))
    return tokens, sizes_to_offsets(is_token)[np.searchsorted(boundaries, offsets)]


def _hash_long_tokens(tokens: pa.Array) -> pa.Array:
    """Replace long tokens with their hash, prefixed with a space so it cannot collide with a real token."""
    is_long = pc.greater(pc.binary_length(tokens), MAX_TOKEN_BYTES)
    digests = [
        b" " + xxhash.xxh3_128_digest(token)
        for token in tokens.filter(is_long).to_pylist()
    ]
    return (
        pc.replace_with_mask(tokens, is_long, pa.array(digests)) if digests else tokens
    )


def _build_vocabulary(
    target: DataFrame, min_count: int, broadcast_tokens: int
) -> _Vocabulary:
    def count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            yield pa.record_batch(
                _tokenize(batch["text"])[0].value_counts().flatten(), ["token", "n"]
            )

    partial_counts = target.mapInArrow(count_tokens, "token binary, n long")
    counts = materialize(
        partial_counts.groupBy("token")
        .agg(F.sum("n").alias("n"))
        .filter(F.col("n") >= min_count)
    )
    vocab_size = counts.count()
    rare = local_frame(target.sparkSession, [], "token binary, id long")
    if vocab_size > broadcast_tokens:
        ranked = assign_sequential_keys(
            counts.withColumn("rarity", -F.col("n")),
            "id",
            RESERVED_IDS - 1,
            ["rarity", "token"],
        )
        rare = materialize(
            ranked.filter(F.col("id") >= RESERVED_IDS + broadcast_tokens).select(
                "token", "id"
            )
        )
    common = (
        counts.orderBy(F.desc("n"), "token").limit(broadcast_tokens).toArrow()["token"]
    )
    return _Vocabulary(
        common.combine_chunks().cast(pa.binary()), rare, RESERVED_IDS + vocab_size
    )


def _encode_corpora(
    docs: DataFrame, target: DataFrame, vocabulary: _Vocabulary, block_bytes: int
) -> DataFrame:
    """Encode both corpora as materialized blocks with ``block``, ``is_target`` and the ``BLOCK_COLUMNS``."""
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary.common)
    has_rare = vocabulary.ids > RESERVED_IDS + len(vocabulary.common)

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _encode_block(batch, broadcast_vocab.value, has_rare)
            for batch in split_batches_by_bytes(batches, block_bytes)
        )

    def encode_corpus(corpus: DataFrame, is_target: bool) -> DataFrame:
        return corpus.mapInArrow(encode_batches, BLOCK_COLUMNS).withColumn(
            "is_target", F.lit(is_target)
        )

    blocks = encode_corpus(docs, False).unionByName(encode_corpus(target, True))
    return materialize(blocks.withColumn("block", F.monotonically_increasing_id()))


def _with_rare_ids(blocks: DataFrame, rare_tokens: DataFrame) -> DataFrame:
    """Replace ``unresolved`` with ``found``: the position and id of each unresolved token that is in the vocabulary."""
    matches = blocks.select(
        "block", F.posexplode("unresolved").alias("place", "token")
    ).join(rare_tokens, "token")
    matches_by_block = matches.groupBy("block").agg(
        F.collect_list(F.struct("place", "id")).alias("found")
    )
    return blocks.drop("unresolved").join(
        matches_by_block.hint("merge"), "block", "left"
    )


def _encode_block(
    batch: pa.RecordBatch, common_tokens: pa.Array, has_rare: bool
) -> pa.RecordBatch:
    """Encode a batch as one ``BLOCK_COLUMNS`` row. Ids past the common tokens refer to positions in ``unresolved``."""
    tokens, offsets = _tokenize(batch["text"])
    encoded = tokens.dictionary_encode()
    # Probe with the common tokens so the hash table is built over only this block's tokens.
    positions = (
        pc.index_in(common_tokens, value_set=encoded.dictionary)
        .fill_null(-1)
        .to_numpy()
    )
    matched = np.flatnonzero(positions >= 0)
    id_map = np.full(len(encoded.dictionary), UNKNOWN)
    id_map[positions[matched]] = RESERVED_IDS + matched
    unresolved = np.flatnonzero((id_map == UNKNOWN) & has_rare)
    id_map[unresolved] = RESERVED_IDS + len(common_tokens) + np.arange(len(unresolved))
    ids = np.insert(id_map[encoded.indices.to_numpy()], offsets[1:], END)
    return pa.record_batch(
        {
            "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
            "n_tokens": [len(ids)],
            "tokens": pack_lists(ids, [0, len(ids)]),
            "unresolved": pa.ListArray.from_arrays(
                [0, len(unresolved)], encoded.dictionary.take(unresolved)
            ),
        }
    )


def _count_ngrams(
    batches: Iterable[pa.RecordBatch], models: _Models
) -> Iterator[pa.RecordBatch]:
    """Yield each block's distinct n-grams and their counts, with one row per block and shard.

    The sorted quotients ``key // shards`` are delta-encoded, so their size does not grow with the number of shards.
    """
    for block in (
        batch[row : row + 1] for batch in batches for row in range(len(batch))
    ):
        keys = np.concatenate(models.ngram_keys(models.token_ids(block)))
        keys, counts = np.unique(keys, return_counts=True)
        shard_ids = models.shard_of(keys)
        shard_order = np.argsort(shard_ids, kind="stable")
        keys, (shards, starts) = keys[shard_order] // models.shards, np.unique(
            shard_ids[shard_order], return_index=True
        )
        deltas = np.diff(keys, prepend=0)
        offsets = np.append(starts, len(keys))
        deltas[starts] = keys[starts]
        block_metadata = {
            name: pa.repeat(block[name][0], len(shards))
            for name in ("block", "is_target")
        }
        packed_columns = {
            "keys": pack_lists(deltas, offsets),
            "counts": pack_lists(counts[shard_order], offsets),
        }
        yield pa.record_batch(
            {"shard": shards.astype(np.int64), **block_metadata, **packed_columns}
        )


def _aggregate_shard_counts(partial_counts: pa.Table) -> pa.Table:
    """Return the target and background totals for each background block's n-grams, preserving its key order."""
    deltas, offsets = unpack_lists(partial_counts["keys"])
    sizes = np.diff(offsets)
    prefix_sums = sizes_to_offsets(deltas)
    ngram_ids = np.unique(
        prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], sizes),
        return_inverse=True,
    )[1]
    is_target = partial_counts["is_target"].to_numpy()
    counts = unpack_lists(partial_counts["counts"])[0]
    in_target = np.repeat(is_target, sizes)
    totals = [
        np.bincount(ngram_ids, counts * mask).astype(np.int64)[ngram_ids[~in_target]]
        for mask in (in_target, ~in_target)
    ]
    packed_totals = pack_lists(
        np.stack(totals, axis=1).ravel(), sizes_to_offsets(2 * sizes[~is_target])
    )
    return (
        partial_counts.select(["block", "shard"])
        .filter(~is_target)
        .append_column("totals", packed_totals)
    )


def _score_block(block: pa.Table, block_totals: pa.Table, models: _Models) -> pa.Table:
    tokens = models.token_ids(block)
    is_doc_start = np.roll(tokens, 1) == END
    doc_index = np.cumsum(is_doc_start) - 1
    doc_lengths = np.bincount(doc_index)

    keys, ngrams = np.unique(np.stack(models.ngram_keys(tokens)), return_inverse=True)
    ngrams = ngrams.reshape(models.order, -1)
    totals = np.empty((len(keys), 2), np.int64)
    shard_order = np.argsort(models.shard_of(keys), kind="stable")
    totals[shard_order] = unpack_lists(block_totals.sort_by("shard")["totals"])[
        0
    ].reshape(-1, 2)

    def count_in_other_docs(ngram_ids: np.ndarray) -> np.ndarray:
        _, pair_index, in_doc_counts = np.unique(
            doc_index * len(keys) + ngram_ids, return_inverse=True, return_counts=True
        )
        return totals[ngram_ids, 1] - in_doc_counts[pair_index]

    losses = {
        "target_bits": models.bits(
            models.target,
            [totals[ngram_ids, 0] for ngram_ids in ngrams],
            is_doc_start,
            0,
        ),
        "background_bits": models.bits(
            models.background,
            list(map(count_in_other_docs, ngrams)),
            is_doc_start,
            doc_lengths[doc_index],
        ),
    }
    mean_losses = {
        name: np.bincount(doc_index, bits) / doc_lengths
        for name, bits in losses.items()
    }
    return pa.table(
        {"doc_id": block["doc_ids"][0].values, "n_tokens": doc_lengths, **mean_losses}
    )
