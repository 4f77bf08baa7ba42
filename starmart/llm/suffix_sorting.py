"""Task-level suffix operations: anchor selection, sort keys for range partitioning, and sorting within a bucket.

A *window* is the first ``length`` bytes of a suffix. Its *anchor* is the position of the eight-byte substring with the
minimum hash (winnowing; Schleimer, Wilkerson and Aiken, 2003), and its *lead* is the anchor's offset in the window.
Both depend only on the window's content, so they match for identical windows. Consecutive windows usually share an
anchor and are shuffled as a single *run* of bytes rather than as separate copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from starmart.llm.arrays import expand_ranges, flatten_binary, sizes_to_offsets

WORD_BYTES = 8
# Windows per block during anchor selection, sized so that their hashes fit in the CPU cache.
BLOCK_WINDOWS = 1 << 17
# Fibonacci hashing multiplier: 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
POSITION_MASK = np.uint64((1 << 24) - 1)


@dataclass(frozen=True)
class WindowShape:
    """Sizes derived from the window length."""

    length: int

    def __post_init__(self):
        if not WORD_BYTES <= self.length < 1 << 15:
            raise ValueError(
                f"Repeats must be at least {WORD_BYTES} and under {1 << 15} bytes long"
            )

    @property
    def head(self) -> int:
        """Length of the anchor prefix: the bytes starting at an anchor that every window with that anchor contains."""
        return max(WORD_BYTES, self.length // 4)

    @property
    def leads(self) -> int:
        """Number of possible anchor offsets within a window."""
        return self.length - self.head + 1

    @property
    def key_type(self) -> np.dtype:
        """Dtype of the bytewise sort key. Identical windows sort together, with ties broken by document and offset."""
        content_fields = [
            ("head", f"S{self.head}"),
            ("lead", ">u2"),
            ("window", f"S{self.length}"),
        ]
        return np.dtype(
            [*content_fields, ("doc_key", ">i8"), ("text_key", ">i8"), ("start", ">i4")]
        )


class Runs(NamedTuple):
    """Parallel arrays of each run's row index and the buffer offsets of its first window, last window and anchor."""

    row: np.ndarray
    first: np.ndarray
    last: np.ndarray
    anchor: np.ndarray

    def take(self, indexer: np.ndarray) -> Runs:
        return self._make(column[indexer] for column in self)


class TextBuffer:
    """Concatenated values of a binary column, padded so that reads near either end need no bounds checks."""

    def __init__(self, texts: pa.Array, shape: WindowShape):
        data, offsets = flatten_binary(texts)
        padding = shape.length + WORD_BYTES
        self.shape = shape
        self.data = np.pad(data, padding)
        self.offsets = offsets + padding
        self._words = np.ndarray(
            len(self.data) - WORD_BYTES + 1, "<u8", self.data, strides=(1,)
        )

    def rows_at(self, positions: np.ndarray, width: int) -> np.ndarray:
        """Return a matrix whose rows are the ``width`` bytes starting at each position."""
        return sliding_window_view(self.data, width)[positions]

    def strings_at(self, positions: np.ndarray, width: int) -> np.ndarray:
        return self.rows_at(positions, width).view(f"S{width}").ravel()

    def runs(self) -> Iterator[Runs]:
        """Yield runs block by block, covering every window of every text exactly once."""
        last_start = self.offsets[-1] - self.shape.length
        for start in range(self.offsets[0], last_start + 1, BLOCK_WINDOWS):
            yield self._runs_between(start, min(start + BLOCK_WINDOWS, last_start + 1))

    def head_hashes(self, anchors: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(anchors), np.uint64)
        for offset in range(0, self.shape.head, WORD_BYTES):
            hashes = (
                hashes
                ^ self._words[anchors + min(offset, self.shape.head - WORD_BYTES)]
            ) * HASH_MULTIPLIER
            hashes ^= hashes >> 29
        return hashes.view(np.int64)

    def _runs_between(self, start: int, stop: int) -> Runs:
        num_leads = self.shape.leads
        # Pack the position into the low bits so that the sliding minimum picks the leftmost hash on ties.
        min_hashes = self._words[start : stop + num_leads - 1] * HASH_MULTIPLIER
        min_hashes &= ~POSITION_MASK
        min_hashes |= np.arange(len(min_hashes), dtype=np.uint64)
        width = 1
        while width < num_leads:
            step = min(width, num_leads - width)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            width += step

        text_bounds = np.concatenate(
            [self.offsets, self.offsets - self.shape.length + 1]
        ).clip(start, stop)
        run_bounds = np.union1d(
            np.flatnonzero(min_hashes[1:] != min_hashes[:-1]) + start + 1, text_bounds
        )
        first = run_bounds[:-1]
        row = np.searchsorted(self.offsets, run_bounds[:-1], "right") - 1
        anchor = (min_hashes[first - start] & POSITION_MASK).astype(np.int64) + start
        return Runs(row, first, run_bounds[1:] - 1, anchor).take(
            first + self.shape.length <= self.offsets[row + 1]
        )


def multikey_quicksort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a matrix lexicographically (Bentley and Sedgewick, 1997).

    Each segment is three-way partitioned around a pivot in one column. Only the equal partition advances to the next
    column, so common prefixes are never compared twice. Each step is vectorized across all segments.
    """
    order = np.arange(len(keys))
    rng = np.random.default_rng(0)
    starts = np.array([0])
    sizes = np.array([len(keys)])
    depths = np.array([0])
    while (unsorted := (sizes > 1) & (depths < keys.shape[1])).any():
        starts = starts[unsorted]
        sizes = sizes[unsorted]
        depths = depths[unsorted]
        offsets = sizes_to_offsets(sizes)[:-1]
        rows = order[expand_ranges(starts, sizes)]
        values = keys[rows, np.repeat(depths, sizes)]
        pivot = np.repeat(values[offsets + rng.integers(sizes)], sizes)
        masks = values < pivot, values == pivot, values > pivot
        less, equal, greater = (
            np.add.reduceat(mask, offsets, dtype=np.int64) for mask in masks
        )
        starts = np.concatenate([starts, starts + less, starts + less + equal])
        sizes = np.concatenate([less, equal, greater])
        depths = np.concatenate([depths, depths + 1, depths])
        order[expand_ranges(starts, sizes)] = np.concatenate(
            [rows[mask] for mask in masks]
        )
    return order


def find_repeated_windows(buffer: TextBuffer, runs: Runs) -> Runs:
    """Return the runs that share a window with another run, trimmed to their first and last repeated window.

    Sorts both the suffixes starting at the anchors and the reversed text preceding them. Two windows with the same lead
    are equal if and only if, in both orders, the longest common prefix (LCP) of every adjacent pair between them
    covers that side of the window.
    """
    length = buffer.shape.length
    num_runs = len(runs.row)
    width_after = _align_to_word(length)
    width_before = _align_to_word(buffer.shape.leads)
    rank_after, lcp_after = _sort_strings(buffer.rows_at(runs.anchor, width_after))
    rank_before, lcp_before = _sort_strings(
        buffer.rows_at(runs.anchor - width_before, width_before)[:, ::-1]
    )
    # A repeated window cannot extend past its anchor's longest match in either direction.
    min_lead = np.maximum(
        runs.anchor - runs.last, length - _max_neighbour_lcp(lcp_after)[rank_after]
    )
    max_lead = np.minimum(
        runs.anchor - runs.first, _max_neighbour_lcp(lcp_before)[rank_before]
    )

    first = np.full(num_runs, -1)
    last = np.full(num_runs, -1)
    for lead in range(buffer.shape.leads):
        candidates = np.flatnonzero((min_lead <= lead) & (lead <= max_lead))
        class_after = np.cumsum(lcp_after < length - lead)[rank_after[candidates]]
        class_before = np.cumsum(lcp_before < lead)[rank_before[candidates]]
        _, window_ids, counts = np.unique(
            class_after * (num_runs + 1) + class_before,
            return_inverse=True,
            return_counts=True,
        )
        repeated = candidates[counts[window_ids] > 1]
        first[repeated] = runs.anchor[repeated] - lead
        last[repeated] = np.maximum(last[repeated], first[repeated])
    return runs._replace(first=first, last=last).take(first >= 0)


def _align_to_word(size: int) -> int:
    return -(-size // WORD_BYTES) * WORD_BYTES


def _sort_strings(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's sort rank and the LCP array (each sorted row's common prefix length with the previous row)."""
    strings = np.ascontiguousarray(strings)
    order = multikey_quicksort(strings.view(">u8").astype(np.uint64))
    sorted_strings = strings[order]
    mismatches = sorted_strings[1:] != sorted_strings[:-1]
    lcp = np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), strings.shape[1])
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    return rank, np.concatenate([[0], lcp])


def _max_neighbour_lcp(lcp: np.ndarray) -> np.ndarray:
    return np.maximum(lcp, np.append(lcp[1:], 0))
