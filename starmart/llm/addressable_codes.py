"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013): variable-length id encoding with random access.

Level 0 stores the lowest bits of every id, level 1 the next bits of the ids that need more, and so on. Every level
except the last has a continuation bitmap and a rank directory with the number of set bits before each 512-bit block. An
id's index in the next level is its rank in the bitmap, so a lookup takes three small reads per level.

The layout is little-endian, with every section padded to a multiple of 8 bytes::

    u64 levels | per level: u64 width in bits, u64 chunks | per level: chunks [, bitmap, u32 rank directory]
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

from starmart.llm.arrays import sizes_to_offsets

# Chunks of these widths never cross a byte boundary (a two-byte boundary for width 16).
CHUNK_WIDTHS = (1, 2, 4, 8, 16)
RANK_BLOCK_BITS = 512
CONTINUATION_COST = 1 + 32 / RANK_BLOCK_BITS

# Reads ``size`` bytes starting at ``offset``.
ReadAt = Callable[[int, int], bytes]


class _Level(NamedTuple):
    """A level's chunk width and section offsets. The last level has no bitmap or rank directory."""

    width: int
    chunks: int
    bitmap: int
    directory: int


def choose_chunk_widths(ids: np.ndarray) -> list[int]:
    """Choose the chunk widths that minimize the encoded size, using dynamic programming from the highest bit down."""
    num_bits = max(1, int(ids.max(initial=0)).bit_length())
    best: dict[int, tuple[float, list[int]]] = {}
    for low_bit in reversed(range(num_bits)):
        num_chunks = np.count_nonzero(ids >= 1 << low_bit) if low_bit else len(ids)
        candidates = []
        for width in CHUNK_WIDTHS:
            remaining_cost, remaining_widths = best.get(low_bit + width, (0, []))
            cost = num_chunks * (width + (CONTINUATION_COST if remaining_widths else 0))
            candidates.append((cost + remaining_cost, [width, *remaining_widths]))
        best[low_bit] = min(candidates)
    return best[0][1]


def encode_ids(ids: np.ndarray, widths: Sequence[int] | None = None) -> bytes:
    """Encode unsigned 32-bit ids in the layout described above. ``widths`` defaults to ``choose_chunk_widths(ids)``."""
    widths = widths or choose_chunk_widths(ids)
    if not set(widths) <= set(CHUNK_WIDTHS) or int(ids.max(initial=0)) >> sum(widths):
        raise ValueError(
            f"Widths must be among {CHUNK_WIDTHS} and cover the largest id: {widths}"
        )
    header, sections = [len(widths)], []
    for level, width in enumerate(widths, start=1):
        header += [width, len(ids)]
        sections.append(_pack_chunks(ids & ((1 << width) - 1), width))
        if level < len(widths):
            continuation_mask = ids >= 1 << width
            bitmap = np.packbits(continuation_mask, bitorder="little")
            rank_directory = sizes_to_offsets(np.bitwise_count(bitmap))[
                : -1 : RANK_BLOCK_BITS // 8
            ]
            sections += [bitmap, rank_directory.astype("<u4")]
            ids = ids.take(np.flatnonzero(continuation_mask)) >> width
    parts = [np.array(header, "<u8"), *sections]
    return b"".join(
        part.tobytes().ljust(_section_bytes(8 * part.nbytes), b"\0") for part in parts
    )


class AddressableCodes:
    """Random-access reader for encoded ids that reads only the bytes needed for each lookup."""

    def __init__(self, read_at: ReadAt, offset: int = 0):
        self._read_at = read_at
        num_levels = int.from_bytes(read_at(8, offset), "little")
        header = (
            np.frombuffer(read_at(16 * num_levels, offset + 8), "<u8")
            .reshape(num_levels, 2)
            .tolist()
        )
        self._length = header[0][1]
        self._levels = []
        offset += 8 + 16 * num_levels
        for width, num_chunks in header:
            bitmap_offset = offset + _section_bytes(num_chunks * width)
            directory_offset = bitmap_offset + _section_bytes(num_chunks)
            self._levels.append(_Level(width, offset, bitmap_offset, directory_offset))
            offset = directory_offset + _section_bytes(
                32 * -(-num_chunks // RANK_BLOCK_BITS)
            )

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, position: int) -> int:
        return int(self.between(position, position + 1)[0])

    def between(self, start: int, stop: int) -> np.ndarray:
        """Decode the ids at positions ``[start, stop)``."""
        if not 0 <= start <= stop <= self._length:
            raise IndexError(f"[{start}, {stop}) is not within {self._length} ids")
        return (
            self._decode(0, int(start), int(stop))
            if start < stop
            else np.empty(0, "<u4")
        )

    def _decode(self, depth: int, start: int, stop: int) -> np.ndarray:
        level = self._levels[depth]
        ids = self._chunks(level.chunks, level.width, start, stop).astype("<u4")
        if depth + 1 < len(self._levels):
            continued = np.flatnonzero(
                self._chunks(level.bitmap, 1, start, stop).view(bool)
            )
            if len(continued):
                next_start = self._rank(level, start)
                ids[continued] |= (
                    self._decode(depth + 1, next_start, next_start + len(continued))
                    << level.width
                )
        return ids

    def _rank(self, level: _Level, position: int) -> int:
        block = position // RANK_BLOCK_BITS
        block_rank = int.from_bytes(
            self._read_at(4, level.directory + 4 * block), "little"
        )
        return block_rank + int(
            self._chunks(level.bitmap, 1, block * RANK_BLOCK_BITS, position).sum()
        )

    def _chunks(
        self, section_offset: int, width: int, start: int, stop: int
    ) -> np.ndarray:
        start_byte = start * width // 8
        stop_byte = -(-stop * width // 8)
        chunks = _unpack_chunks(
            self._read_at(stop_byte - start_byte, section_offset + start_byte), width
        )
        return chunks[start - start_byte * 8 // width :][: stop - start]


def _section_bytes(num_bits: int) -> int:
    return -(-num_bits // 64) * 8


def _pack_chunks(chunks: np.ndarray, width: int) -> np.ndarray:
    if width >= 8:
        return chunks.astype(f"<u{width // 8}")
    chunks = chunks.astype(np.uint8)
    chunks_per_byte = 8 // width
    packed = np.zeros(-(-len(chunks) // chunks_per_byte), np.uint8)
    for slot in range(chunks_per_byte):
        slot_chunks = chunks[slot::chunks_per_byte]
        packed[: len(slot_chunks)] |= slot_chunks << (slot * width)
    return packed


def _unpack_chunks(data: bytes, width: int) -> np.ndarray:
    if width >= 8:
        return np.frombuffer(data, f"<u{width // 8}")
    packed = np.frombuffer(data, np.uint8)
    return np.stack(
        [(packed >> shift) & ((1 << width) - 1) for shift in range(0, 8, width)], axis=1
    ).ravel()
