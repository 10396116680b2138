"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

Each block stores 256 values as little-endian 32-bit words:

    1 word          the block minimum, which is subtracted from every value
    1 word          one byte each for the bit width, the exception count and the high bytes per exception
    8 x width words the low ``width`` bits of every value, least significant bit first
    exception list  per value that needs more bits: its position (one byte), then its high bits; padded to a word

The bit width is sized for a percentile of the block's values, so a few outliers do not inflate the whole block.
"""

import math
from collections.abc import Iterator

import numpy as np

from tillwatch.llm.arrays import enumerate_items, lengths_to_offsets

BLOCK_SIZE = 256
WORD_DTYPE = np.dtype("<u4")

_WORD_BITS = 32
_HEADER_WORDS = 2
_WORDS_PER_BIT = BLOCK_SIZE // _WORD_BITS


def encode_blocks(
    values: np.ndarray, percentile: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded words and each block's size in words. The final block is padded with the last value."""
    blocks = np.concatenate(
        [values, values[-1:].repeat(-len(values) % BLOCK_SIZE)]
    ).reshape(-1, BLOCK_SIZE)
    minimums = blocks.min(axis=1)
    blocks -= minimums[:, None]
    sorted_blocks = np.sort(blocks, axis=1)
    widths = _bit_length(
        sorted_blocks[:, max(0, math.ceil(BLOCK_SIZE * percentile / 100) - 1)]
    )
    high_bytes = -(-(_bit_length(sorted_blocks[:, -1]) - widths) // 8)
    masks = ((1 << widths) - 1).astype(WORD_DTYPE)
    block_idx, positions = np.divmod(
        np.flatnonzero(blocks > masks[:, None]), BLOCK_SIZE
    )
    n_exceptions = np.bincount(block_idx, minlength=len(blocks))

    sizes = (
        _HEADER_WORDS
        + _WORDS_PER_BIT * widths
        - (-n_exceptions * (1 + high_bytes) // WORD_DTYPE.itemsize)
    )
    starts = lengths_to_offsets(sizes)[:-1]
    words = np.zeros(sizes.sum(), WORD_DTYPE)
    words[starts] = minimums
    words[starts + 1] = widths | n_exceptions << 8 | high_bytes << 16
    for width, selected, word_idx in _group_by_bit_width(starts, widths):
        words[word_idx] = _pack(
            blocks[selected] & masks[selected, None], width
        ).reshape(word_idx.shape)

    _, entry_offsets = _exception_entries(starts, widths, n_exceptions, high_bytes)
    byte_view = words.view(np.uint8)
    high_bits = blocks[block_idx, positions] >> widths[block_idx]
    byte_view[entry_offsets] = positions
    for byte in range(high_bytes.max(initial=0)):
        has_byte = high_bytes[block_idx] > byte
        byte_view[entry_offsets[has_byte] + 1 + byte] = (
            high_bits[has_byte] >> 8 * byte & 0xFF
        )
    return words, sizes


def decode_blocks(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the blocks at the word offsets in ``starts`` into a flat array of values."""
    headers = words[starts + 1].astype(np.int64)
    widths = headers & 0xFF
    n_exceptions = headers >> 8 & 0xFF
    high_bytes = headers >> 16
    blocks = np.zeros((len(starts), BLOCK_SIZE), WORD_DTYPE)
    for width, selected, word_idx in _group_by_bit_width(starts, widths):
        blocks[selected] = _unpack(words[word_idx], width).reshape(-1, BLOCK_SIZE)

    block_idx, entry_offsets = _exception_entries(
        starts, widths, n_exceptions, high_bytes
    )
    byte_view = words.view(np.uint8)
    high_bits = np.zeros(len(entry_offsets), np.int64)
    for byte in range(high_bytes.max(initial=0)):
        has_byte = high_bytes[block_idx] > byte
        high_bits[has_byte] |= (
            byte_view[entry_offsets[has_byte] + 1 + byte].astype(np.int64) << 8 * byte
        )
    blocks[block_idx, byte_view[entry_offsets]] |= (
        high_bits << widths[block_idx]
    ).astype(WORD_DTYPE)
    blocks += words[starts, None]
    return blocks.ravel()


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.int64)


def _group_by_bit_width(
    starts: np.ndarray, widths: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each distinct nonzero bit width with the indices of its blocks and of their packed words."""
    for width in np.unique(widths[widths > 0]).tolist():
        selected = np.flatnonzero(widths == width)
        yield width, selected, starts[selected, None] + _HEADER_WORDS + np.arange(
            _WORDS_PER_BIT * width
        )


def _exception_entries(
    starts: np.ndarray,
    widths: np.ndarray,
    n_exceptions: np.ndarray,
    high_bytes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the block index and byte offset of every exception entry."""
    block_idx, entry_idx = enumerate_items(n_exceptions)
    list_offsets = (
        starts + _HEADER_WORDS + _WORDS_PER_BIT * widths
    ) * WORD_DTYPE.itemsize
    return block_idx, list_offsets[block_idx] + entry_idx * (1 + high_bytes[block_idx])


def _pack(values: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack each group of 32 values into ``width`` words."""
    lanes = np.ascontiguousarray(values.reshape(-1, _WORD_BITS).T)
    packed = np.zeros((width, lanes.shape[1]), WORD_DTYPE)
    for lane_idx, lane in enumerate(lanes):
        word_idx, shift = divmod(lane_idx * width, _WORD_BITS)
        packed[word_idx] |= lane << shift
        if shift + width > _WORD_BITS:
            packed[word_idx + 1] |= lane >> _WORD_BITS - shift
    return packed.T


def _unpack(words: np.ndarray, width: int) -> np.ndarray:
    """Unpack each group of ``width`` words into 32 values."""
    packed = np.ascontiguousarray(words.reshape(-1, width).T)
    lanes = np.empty((_WORD_BITS, packed.shape[1]), WORD_DTYPE)
    for lane_idx, lane in enumerate(lanes):
        word_idx, shift = divmod(lane_idx * width, _WORD_BITS)
        np.right_shift(packed[word_idx], shift, out=lane)
        if shift + width > _WORD_BITS:
            lane |= packed[word_idx + 1] << _WORD_BITS - shift
        lane &= (1 << width) - 1
    return lanes.T
