"""LEB128 varint encoding for integer lists, which reduces shuffle size for small values."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from starmart.llm.arrays import to_binary_array, flatten_binary, sizes_to_offsets

CONTINUATION_BIT = 0x80


def pack_lists(values: np.ndarray, offsets: np.ndarray | list[int]) -> pa.Array:
    """Encode non-negative ``values`` as a binary column, with one row per pair of consecutive offsets."""
    sizes = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        sizes += values >= 1 << bits
    value_offsets = sizes_to_offsets(sizes)
    data = np.empty(value_offsets[-1], np.uint8)
    positions = value_offsets[:-1]
    while len(values):
        has_more = values >= CONTINUATION_BIT
        data[positions] = values.astype(np.uint8) | (has_more.view(np.uint8) << 7)
        pending = np.flatnonzero(has_more)
        values = values[pending] >> 7
        positions = positions[pending] + 1
    return to_binary_array(data, value_offsets[offsets])


def unpack_lists(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode a column produced by ``pack_lists`` into its values and offsets."""
    data, byte_offsets = flatten_binary(
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    )
    value_offsets = np.concatenate([[0], np.flatnonzero(data < CONTINUATION_BIT) + 1])
    encoded = data[value_offsets[:-1]]
    values = (encoded & 0x7F).astype(np.int64)
    pending = np.flatnonzero(encoded >= CONTINUATION_BIT)
    byte_index = 1
    while len(pending):
        encoded = data[value_offsets[pending] + byte_index]
        values[pending] |= (encoded & 0x7F).astype(np.int64) << 7 * byte_index
        pending = pending[np.flatnonzero(encoded >= CONTINUATION_BIT)]
        byte_index = byte_index + 1
    return values, np.searchsorted(value_offsets, byte_offsets)
