"""Patched frame-of-reference (PFOR) encoding of 32-bit integers (Zukowski et al., 2006).

A block stores 128 values as deltas from the block minimum. The deltas are bit-packed at a width
that fits a given percentile of them, and the high bits of larger deltas are stored as exceptions.
All numbers are little-endian.

====================== ======================================================================
4 bytes                the base value (block minimum)
1 byte each            ``width``, the number of exceptions ``n``, and bytes per exception ``b``
``16 * width`` bytes   bit planes: bit 0 of all 128 deltas, then bit 1, and so on
``n * (1 + b)`` bytes  each exception's position in the block, followed by its high bits
====================== ======================================================================
"""

import math

import numpy as np

from forecourt.llm.arrays import lengths_to_offsets, concat_ranges

BLOCK_SIZE = 128
_HEADER_DTYPE = np.dtype(
    [("base", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("high_bytes", "u1")]
)
_PLANE_BYTES = BLOCK_SIZE // 8


def encode_blocks(
    values: np.ndarray, percentile: float
) -> tuple[np.ndarray, np.ndarray]:
    """Encode a whole number of blocks and return the encoded bytes and block offsets."""
    blocks = values.astype(np.uint32, copy=False).reshape(-1, BLOCK_SIZE)
    headers = np.empty(len(blocks), _HEADER_DTYPE)
    headers["base"] = blocks.min(axis=1)
    deltas = blocks - headers["base"][:, None]
    sorted_deltas = np.sort(deltas, axis=1)
    widths = _bit_length(
        sorted_deltas[:, max(math.ceil(BLOCK_SIZE * percentile / 100) - 1, 0)]
    )
    max_packed = ((1 << widths) - 1).astype(np.uint32)
    block_indices, positions = np.divmod(
        np.flatnonzero(deltas > max_packed[:, None]), BLOCK_SIZE
    )
    headers["width"] = widths
    headers["exceptions"] = np.bincount(block_indices, minlength=len(blocks))
    headers["high_bytes"] = (_bit_length(sorted_deltas[:, -1]) - widths + 7) // 8

    exception_bytes = headers["exceptions"] * (
        1 + headers["high_bytes"].astype(np.int64)
    )
    offsets = lengths_to_offsets(
        _HEADER_DTYPE.itemsize + _PLANE_BYTES * widths + exception_bytes
    )
    starts = offsets[:-1]
    data = np.zeros(offsets[-1] + _PLANE_BYTES, np.uint8)
    _unaligned_view(data, _HEADER_DTYPE)[starts] = headers
    planes = _unaligned_view(data, f"V{_PLANE_BYTES}")
    for bit in range(widths.max(initial=0)):
        if bit % 8 == 0:
            byte = (deltas >> bit).astype(np.uint8)
        plane = np.packbits(byte & (1 << bit % 8), bitorder="little").view(planes.dtype)
        planes[_plane_starts(starts, bit)[widths > bit]] = plane[widths > bit]

    exception_starts, high_bytes = _exception_entries(headers, starts, block_indices)
    data[exception_starts] = positions
    high_bits = deltas[block_indices, positions] >> widths[block_indices]
    for byte_index in range(4):
        has_byte = high_bytes > byte_index
        data[exception_starts[has_byte] + 1 + byte_index] = (
            high_bits[has_byte] >> 8 * byte_index
        ) & 0xFF
    return data[: offsets[-1]], offsets


def decode_blocks(encoded: bytes, starts: np.ndarray) -> np.ndarray:
    """Decode the blocks at byte offsets ``starts`` into a flat array of values."""
    data = np.frombuffer(bytes(encoded) + bytes(_PLANE_BYTES), np.uint8)
    headers = _unaligned_view(data, _HEADER_DTYPE)[starts]
    widths = headers["width"].astype(np.int64)
    planes = _unaligned_view(data, f"V{_PLANE_BYTES}")
    deltas = np.zeros((len(starts), BLOCK_SIZE), np.uint32)
    for start_bit in range(0, widths.max(initial=0), 8):
        byte = np.zeros(deltas.size, np.uint8)
        for bit in range(start_bit, start_bit + 8):
            # Blocks without this bit plane read the zero padding appended above.
            plane = planes[np.where(widths > bit, _plane_starts(starts, bit), -1)]
            byte |= np.unpackbits(plane.view(np.uint8), bitorder="little") * (
                1 << bit % 8
            )
        deltas |= byte.reshape(-1, BLOCK_SIZE).astype(np.uint32) << start_bit

    block_indices = np.repeat(np.arange(len(starts)), headers["exceptions"])
    exception_starts, high_bytes = _exception_entries(headers, starts, block_indices)
    high_bits = _unaligned_view(data, "<u4")[exception_starts + 1] & (
        (1 << 8 * high_bytes) - 1
    )
    deltas[block_indices, data[exception_starts]] |= (
        high_bits << widths[block_indices]
    ).astype(np.uint32)
    return (deltas + headers["base"][:, None]).ravel()


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.int64)


def _unaligned_view(data: np.ndarray, dtype: np.dtype | str) -> np.ndarray:
    """Return a view whose element ``i`` is the ``dtype`` value starting at byte ``i``."""
    return np.ndarray(
        len(data) - np.dtype(dtype).itemsize + 1, dtype, data, strides=(1,)
    )


def _plane_starts(starts: np.ndarray, bit: np.ndarray | int) -> np.ndarray:
    return starts + _HEADER_DTYPE.itemsize + _PLANE_BYTES * bit


def _exception_entries(
    headers: np.ndarray, starts: np.ndarray, block_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    high_bytes = headers["high_bytes"][block_indices].astype(np.int64)
    list_starts = _plane_starts(starts, headers["width"].astype(np.int64))
    return (
        list_starts[block_indices]
        + concat_ranges(0, headers["exceptions"]) * (1 + high_bytes),
        high_bytes,
    )
