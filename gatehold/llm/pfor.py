"""Patched frame-of-reference (PFOR) coding of uint32 values (Zukowski et al., ICDE 2006).

All numbers are little-endian. Segment layout::

    "PFR1", number of values (u32), byte offset of each block (u32 each), blocks

Each block holds 128 values, and the last block is padded with its final value. Block layout::

    minimum (u32), bit width (u8), number of exceptions (u8), bytes per exception (u8),
    the low ``width`` bits of each delta (value - minimum),
    the position of each exception in the block (u8 each), the high bits of each exception
"""

import math
import struct

import numpy as np

BLOCK_SIZE = 128

_MAGIC = b"PFR1"
_HEADER = struct.Struct("<4sI")
_VALUE_DTYPE = np.dtype("<u4")
_BLOCK_HEADER_DTYPE = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("high_bytes", "u1")]
)


def encode(values: np.ndarray, percentile: float = 90) -> bytes:
    """Encode a segment, sizing each block's bit width to fit ``percentile``% of its values."""
    if not 0 < percentile <= 100:
        raise ValueError("percentile must be above 0 and at most 100")
    padded = np.concatenate([values, values[-1:].repeat(-len(values) % BLOCK_SIZE)])
    blocks = padded.astype(_VALUE_DTYPE).reshape(-1, BLOCK_SIZE)
    sorted_blocks = np.sort(blocks, axis=1)
    headers = np.zeros(len(blocks), _BLOCK_HEADER_DTYPE)
    headers["minimum"] = minimum = sorted_blocks[:, 0]
    headers["width"] = _bit_lengths(
        sorted_blocks[:, math.ceil(BLOCK_SIZE * percentile / 100) - 1] - minimum
    )
    headers["high_bytes"] = (
        _bit_lengths(sorted_blocks[:, -1] - minimum) - headers["width"] + 7
    ) // 8
    deltas = blocks - minimum[:, None]
    high_bits = deltas >> headers["width"][:, None]
    exceptions = np.flatnonzero(high_bits)
    headers["exceptions"] = np.bincount(exceptions // BLOCK_SIZE, minlength=len(blocks))

    sizes = _packed_end(headers) + headers["exceptions"] * (
        1 + headers["high_bytes"].astype(int)
    )
    index_end = _HEADER.size + _VALUE_DTYPE.itemsize * len(blocks)
    block_offsets = index_end + np.cumsum(sizes) - sizes
    data = np.zeros(index_end + sizes.sum(), np.uint8)
    _HEADER.pack_into(data, 0, _MAGIC, len(values))
    data[_HEADER.size : index_end] = block_offsets.astype(_VALUE_DTYPE).view(np.uint8)
    data[_byte_offsets(block_offsets, _BLOCK_HEADER_DTYPE.itemsize)] = headers.view(
        np.uint8
    )
    for width, block_ids, offsets in _packed_offsets(headers, block_offsets):
        bits = np.unpackbits(
            deltas[block_ids].view(np.uint8), bitorder="little"
        ).reshape(-1, 32)
        data[offsets] = np.packbits(bits[:, :width].ravel(), bitorder="little")
    exception_blocks, position_offsets, high_offsets = _exception_offsets(
        headers, block_offsets
    )
    data[position_offsets] = exceptions % BLOCK_SIZE
    for byte in range(headers["high_bytes"].max(initial=0)):
        mask = headers["high_bytes"][exception_blocks] > byte
        data[high_offsets[mask] + byte] = (
            high_bits.ravel()[exceptions[mask]] >> 8 * byte
        ) & 0xFF
    return data.tobytes()


def decode(segment: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Decode values ``[start:stop]`` of a segment, reading only the blocks that contain them."""
    magic, count = _HEADER.unpack_from(segment)
    if magic != _MAGIC:
        raise ValueError("not a segment of patched frame-of-reference blocks")
    start, stop, _ = slice(start, stop).indices(count)
    data = np.frombuffer(segment, np.uint8)
    index = np.frombuffer(
        segment, _VALUE_DTYPE, math.ceil(count / BLOCK_SIZE), _HEADER.size
    )
    block_offsets = index[start // BLOCK_SIZE : math.ceil(stop / BLOCK_SIZE)].astype(
        int
    )
    headers = data[_byte_offsets(block_offsets, _BLOCK_HEADER_DTYPE.itemsize)].view(
        _BLOCK_HEADER_DTYPE
    )

    blocks = np.zeros((len(block_offsets), BLOCK_SIZE), _VALUE_DTYPE)
    for width, block_ids, offsets in _packed_offsets(headers, block_offsets):
        bits = np.zeros((len(block_ids) * BLOCK_SIZE, 32), np.uint8)
        bits[:, :width] = np.unpackbits(data[offsets], bitorder="little").reshape(
            -1, width
        )
        blocks[block_ids] = (
            np.packbits(bits, bitorder="little")
            .view(_VALUE_DTYPE)
            .reshape(-1, BLOCK_SIZE)
        )
    exception_blocks, position_offsets, high_offsets = _exception_offsets(
        headers, block_offsets
    )
    high_bits = np.zeros(len(exception_blocks), _VALUE_DTYPE)
    for byte in range(headers["high_bytes"].max(initial=0)):
        mask = headers["high_bytes"][exception_blocks] > byte
        high_bits[mask] |= (
            data[high_offsets[mask] + byte].astype(_VALUE_DTYPE) << 8 * byte
        )
    blocks[exception_blocks, data[position_offsets]] |= (
        high_bits << headers["width"][exception_blocks]
    )
    blocks += headers["minimum"][:, None]
    return blocks.ravel()[start % BLOCK_SIZE :][: max(stop - start, 0)]


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1]


def _byte_offsets(starts: np.ndarray, size: int) -> np.ndarray:
    return (starts[:, None] + np.arange(size)).ravel()


def _packed_end(headers: np.ndarray) -> np.ndarray:
    return _BLOCK_HEADER_DTYPE.itemsize + headers["width"].astype(int) * (
        BLOCK_SIZE // 8
    )


def _packed_offsets(headers: np.ndarray, block_offsets: np.ndarray):
    """Yield (bit width, block indices, packed byte offsets) for each nonzero width in use."""
    for width in set(headers["width"].tolist()) - {0}:
        block_ids = np.flatnonzero(headers["width"] == width)
        yield width, block_ids, _byte_offsets(
            block_offsets[block_ids] + _BLOCK_HEADER_DTYPE.itemsize,
            width * BLOCK_SIZE // 8,
        )


def _exception_offsets(
    headers: np.ndarray, block_offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each exception's block index and the byte offsets of its position and high bits."""
    counts = headers["exceptions"].astype(int)
    block_ids = np.repeat(np.arange(len(headers)), counts)
    ordinals = np.arange(len(block_ids)) - (np.cumsum(counts) - counts)[block_ids]
    starts = (block_offsets + _packed_end(headers))[block_ids]
    return (
        block_ids,
        starts + ordinals,
        starts + counts[block_ids] + ordinals * headers["high_bytes"][block_ids],
    )
