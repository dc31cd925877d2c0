"""Pack integer arrays into compact binary values to reduce shuffle size.

The pack functions produce one binary value per group of integers, with ``firsts`` giving each group's start index.
The unpack functions decode an entire column into a single flat array.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from offblock.llm.words import get_bytes_and_offsets

HASH_BITS = 48
_HASH_BYTES = HASH_BITS // 8


def pack_hashes(hashes: np.ndarray, firsts: Sequence[int]) -> pa.Array:
    """Pack the low ``HASH_BITS`` bits of each hash."""
    data = np.ascontiguousarray(
        hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_HASH_BYTES]
    )
    return _to_binary_array(data.ravel(), np.asarray(firsts) * _HASH_BYTES)


def unpack_hashes(column: pa.ChunkedArray) -> np.ndarray:
    data, _ = get_bytes_and_offsets(column.combine_chunks())
    return (
        np.ndarray(
            len(data) // _HASH_BYTES, "<i8", data + bytes(8), strides=(_HASH_BYTES,)
        )
        & (1 << HASH_BITS) - 1
    )


def pack_counts(counts: np.ndarray, firsts: Sequence[int]) -> pa.Array:
    """Encode counts as big-endian varints (7 data bits and a high continuation bit per byte). Most take one byte."""
    byte_lengths = np.searchsorted(1 << np.arange(7, 63, 7), counts, side="right") + 1
    end_offsets = np.cumsum(byte_lengths)
    data = np.zeros(byte_lengths.sum(), np.uint8)
    data[end_offsets - 1] = counts & 127
    for digit in range(1, byte_lengths.max(initial=0)):
        indices = np.flatnonzero(byte_lengths > digit)
        data[end_offsets[indices] - 1 - digit] = (
            counts[indices] >> 7 * digit & 127 | 128
        )
    return _to_binary_array(data, np.append(0, end_offsets)[firsts])


def unpack_counts(column: pa.ChunkedArray) -> np.ndarray:
    data = np.frombuffer(get_bytes_and_offsets(column.combine_chunks())[0], np.uint8)
    last_byte_offsets = np.flatnonzero(data < 128)
    counts = data[last_byte_offsets].astype(np.int64)
    byte_lengths = np.diff(last_byte_offsets, prepend=-1)
    for digit in range(1, byte_lengths.max(initial=0)):
        indices = np.flatnonzero(byte_lengths > digit)
        counts[indices] |= (data[last_byte_offsets[indices] - digit] & 127).astype(
            np.int64
        ) << 7 * digit
    return counts


def _to_binary_array(data: np.ndarray, start_offsets: np.ndarray) -> pa.Array:
    offsets = np.append(start_offsets, len(data)).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(start_offsets),
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )
