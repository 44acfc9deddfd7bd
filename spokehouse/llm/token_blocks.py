"""Patched frame-of-reference (PFOR) encoding of 32-bit integers, in blocks of 128.

Each block subtracts its minimum and bit-packs the offsets at the smallest width that fits 90% of
them. The high bits of the rest are stored as exceptions and patched back in during decoding:

    minimum (4 bytes) | bit width | exception count | bytes per exception
    low bits: ``width`` bit planes of 16 bytes, least significant bit first
    exception positions (1 byte each), then exception high bits

All integers are little-endian. Encoding is vectorized across blocks: each block occupies a buffer
row sized for the worst case, and a mask selects the bytes in use.
"""

from __future__ import annotations

import numpy as np

BLOCK_SIZE = 128

_MIN_PACKED_VALUES = int(np.ceil(0.9 * BLOCK_SIZE))
_MAX_EXCEPTIONS = BLOCK_SIZE - _MIN_PACKED_VALUES
_BIT_PLANE_BYTES = BLOCK_SIZE // 8
_HEADER_DTYPE = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("high", "u1")]
)

# Byte offset of each block section within its buffer row.
_BIT_PLANES_OFFSET = _HEADER_DTYPE.itemsize
_POSITIONS_OFFSET = _BIT_PLANES_OFFSET + 32 * _BIT_PLANE_BYTES
_HIGH_BITS_OFFSET = _POSITIONS_OFFSET + _MAX_EXCEPTIONS
_MAX_BLOCK_BYTES = _HIGH_BITS_OFFSET + 4 * _MAX_EXCEPTIONS


def encode_blocks(values: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Return the encoded blocks and their byte sizes. The last block is padded with its last value."""
    if not len(values):
        return b"", np.empty(0, np.int64)
    blocks = np.pad(values, (0, -len(values) % BLOCK_SIZE), "edge").reshape(
        -1, BLOCK_SIZE
    )
    header = np.zeros(len(blocks), _HEADER_DTYPE)
    sorted_blocks = np.sort(blocks, axis=1)
    header["minimum"] = sorted_blocks[:, 0]
    header["width"] = _bit_length(
        sorted_blocks[:, _MIN_PACKED_VALUES - 1] - sorted_blocks[:, 0]
    )
    header["high"] = (
        _bit_length(sorted_blocks[:, -1] - sorted_blocks[:, 0]) - header["width"] + 7
    ) // 8
    offsets = blocks - sorted_blocks[:, :1]

    buffer = np.zeros((len(blocks), _MAX_BLOCK_BYTES), np.uint8)
    for bit in range(header["width"].max()):
        plane = _BIT_PLANES_OFFSET + bit * _BIT_PLANE_BYTES
        buffer[:, plane : plane + _BIT_PLANE_BYTES] = np.packbits(
            offsets & np.uint32(1 << bit) != 0, axis=1
        )

    high_bits = offsets >> header["width"][:, None]
    block_idx, positions = np.nonzero(high_bits)
    header["exceptions"] = np.bincount(block_idx, minlength=len(blocks))
    exception_mask = _exception_mask(header)
    exceptions = np.zeros(exception_mask.shape, "<u4")
    exceptions[exception_mask] = high_bits[block_idx, positions]
    buffer[:, _POSITIONS_OFFSET:_HIGH_BITS_OFFSET][exception_mask] = positions
    buffer[:, _HIGH_BITS_OFFSET:] = exceptions.view(np.uint8)
    buffer[:, :_BIT_PLANES_OFFSET] = header.view(np.uint8).reshape(
        -1, _BIT_PLANES_OFFSET
    )

    used_mask = _used_bytes_mask(header)
    return buffer[used_mask].tobytes(), np.count_nonzero(used_mask, axis=1)


def decode_blocks(data: bytes, block_starts: np.ndarray) -> np.ndarray:
    """Decode the blocks at byte offsets ``block_starts``, which must cover all of ``data``."""
    encoded = np.frombuffer(data, np.uint8)
    header = (
        encoded[block_starts[:, None] + np.arange(_BIT_PLANES_OFFSET)]
        .view(_HEADER_DTYPE)
        .ravel()
    )
    buffer = np.zeros((len(block_starts), _MAX_BLOCK_BYTES), np.uint8)
    buffer[_used_bytes_mask(header)] = encoded

    offsets = np.zeros((len(block_starts), BLOCK_SIZE), "<u4")
    for bit in reversed(range(header["width"].max(initial=0))):
        plane = _BIT_PLANES_OFFSET + bit * _BIT_PLANE_BYTES
        offsets += offsets
        offsets |= np.unpackbits(buffer[:, plane : plane + _BIT_PLANE_BYTES], axis=1)

    block_idx, slot_idx = np.nonzero(_exception_mask(header))
    high_bits = np.ascontiguousarray(buffer[:, _HIGH_BITS_OFFSET:]).view("<u4")[
        block_idx, slot_idx
    ]
    offsets[block_idx, buffer[block_idx, _POSITIONS_OFFSET + slot_idx]] |= (
        high_bits << header["width"][block_idx]
    )
    return (offsets + header["minimum"][:, None]).ravel()


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]


def _exception_mask(header: np.ndarray) -> np.ndarray:
    return np.arange(_MAX_EXCEPTIONS) < header["exceptions"][:, None]


def _used_bytes_mask(header: np.ndarray) -> np.ndarray:
    exception_mask = _exception_mask(header)
    plane_mask = np.repeat(
        np.arange(32) < header["width"][:, None], _BIT_PLANE_BYTES, axis=1
    )
    high_bits_mask = np.repeat(exception_mask, 4, axis=1) & (
        np.arange(_MAX_BLOCK_BYTES - _HIGH_BITS_OFFSET) % 4 < header["high"][:, None]
    )
    return np.hstack(
        [
            np.ones((len(header), _BIT_PLANES_OFFSET), bool),
            plane_mask,
            exception_mask,
            high_bits_mask,
        ]
    )
