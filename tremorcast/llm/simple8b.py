"""Simple-8b encoding of token ids (Anh and Moffat, "Index compression using 64-bit words", 2010).

The top four bits of a word select the count and bit width of the ids packed into the other sixty,
with the first id in the lowest bits. No word spans two blocks of `BLOCK_SIZE` ids, so encoding is
vectorised across blocks and any block can be decoded from its offset. An id that is negative or
too wide is *escaped*: its slot holds 0, and its value and position are stored separately so that
it does not increase the bit width of its neighbours.
"""

from typing import NamedTuple

import numpy as np

from tremorcast.llm.arrays import lengths_to_offsets

BLOCK_SIZE = 512

# Indexed by selector: ids per word and bits per id.
_COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
_WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
_PAYLOAD_BITS = 60
_ESCAPE_THRESHOLD = 1 << 20


class EncodedIds(NamedTuple):
    """Encoded ids. `block_offsets` holds each block's first word index, then the word count."""

    words: np.ndarray
    block_offsets: np.ndarray
    escape_positions: np.ndarray
    escape_values: np.ndarray


def encode(ids: np.ndarray) -> EncodedIds:
    """Encode signed integers of up to 64 bits, packing each word greedily."""
    escape_positions = np.flatnonzero((ids < 0) | (ids >= _ESCAPE_THRESHOLD))
    values = ids.astype(np.uint64)
    values[escape_positions] = 0
    selector_by_position = _densest_selectors(values)
    starts = _word_starts(selector_by_position)

    selectors = selector_by_position[starts]
    words = selectors.astype(np.uint64) << np.uint64(_PAYLOAD_BITS)
    for word_indices, count, width in _layouts(selectors):
        id_offsets = starts[word_indices]
        packed = words[word_indices]
        for slot in range(count):
            packed |= values[id_offsets + slot] << np.uint64(slot * width)
        words[word_indices] = packed
    block_offsets = np.append(np.flatnonzero(starts % BLOCK_SIZE == 0), len(words))
    return EncodedIds(
        words, block_offsets, escape_positions, ids[escape_positions].astype(np.int64)
    )


def decode(encoded: EncodedIds, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Decode the ids in `[start, stop)`, unpacking only the blocks that contain them."""
    n_blocks = len(encoded.block_offsets) - 1
    stop = n_blocks * BLOCK_SIZE if stop is None else stop
    start_block = min(start // BLOCK_SIZE, n_blocks)
    stop_block = min(-(-stop // BLOCK_SIZE), n_blocks)
    words = encoded.words[
        encoded.block_offsets[start_block] : encoded.block_offsets[stop_block]
    ]

    selectors = (words >> np.uint64(_PAYLOAD_BITS)).astype(np.uint8)
    starts = lengths_to_offsets(_COUNTS[selectors])
    ids = np.zeros(starts[-1], np.int64)
    for word_indices, count, width in _layouts(selectors):
        id_offsets = starts[word_indices]
        packed = words[word_indices].view(np.int64)
        for slot in range(count):
            ids[id_offsets + slot] = (packed >> slot * width) & ((1 << width) - 1)

    base_offset = start_block * BLOCK_SIZE
    escape_slice = slice(
        *np.searchsorted(
            encoded.escape_positions, [base_offset, base_offset + len(ids)]
        )
    )
    ids[encoded.escape_positions[escape_slice] - base_offset] = encoded.escape_values[
        escape_slice
    ]
    return ids[start - base_offset : stop - base_offset]


def _layouts(selectors: np.ndarray) -> list[tuple[np.ndarray, int, int]]:
    """Return (word indices, ids per word, bit width) for each used selector of non-zero width."""
    used = np.flatnonzero(np.bincount(selectors, minlength=len(_WIDTHS)) * _WIDTHS)
    return [
        (np.flatnonzero(selectors == s), int(_COUNTS[s]), int(_WIDTHS[s])) for s in used
    ]


def _densest_selectors(values: np.ndarray) -> np.ndarray:
    """For each position, return the selector that packs the most ids into a word starting there."""
    capacity_by_width = _COUNTS[
        np.searchsorted(_WIDTHS, np.arange(_PAYLOAD_BITS + 1))
    ].astype(np.uint8)
    # Maximum ids per word, given the widest of the `window_size` ids starting at each position.
    capacity = capacity_by_width[np.frexp(values.astype(np.float32))[1]]
    window_size = 1
    remaining_in_block = np.resize(
        np.arange(BLOCK_SIZE, 0, -1, dtype=np.int16), len(values)
    )
    selectors = np.full(len(values), len(_COUNTS) - 1, np.uint8)
    for count in _COUNTS[-2::-1].tolist():
        shift, window_size = count - window_size, count
        capacity = np.minimum(capacity[:-shift], capacity[shift:])
        fits = (capacity >= count) & (remaining_in_block[: len(capacity)] >= count)
        if not fits.any():
            break
        selectors[: len(fits)] -= fits
    return selectors


def _word_starts(selector_by_position: np.ndarray) -> np.ndarray:
    """Return the position of each word's first id, advancing through all blocks at once."""
    is_start = np.zeros(len(selector_by_position) + 1, bool)
    is_start[-1] = True
    cursors = np.arange(0, len(selector_by_position), BLOCK_SIZE)
    while len(cursors):
        is_start[cursors] = True
        cursors = cursors + _COUNTS[selector_by_position[cursors]]
        cursors = cursors[~is_start[cursors]]
    return np.flatnonzero(is_start[:-1])
