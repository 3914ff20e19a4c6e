"""Moving between Arrow columns and NumPy arrays inside tasks."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# How much text a task works on at once. A longer document is a slice of its own.
SLICE_BYTES = 1 << 20


class Words(NamedTuple):
    """The words of some texts: the `distinct` ones, and each occurrence as an index into them."""

    distinct: pa.Array
    indices: np.ndarray
    per_text: np.ndarray


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths begin, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """0, 1, 2, ... starting afresh in each of some consecutive runs."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def sorted_distinct(numbers: np.ndarray) -> np.ndarray:
    """As `np.unique`, which hashes integers and then takes many times as long as sorting them."""
    ordered = np.sort(numbers, axis=None)
    return np.append(ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]])


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """A stable argsort of non-negative integers, by a faster plain sort if their bits allow it."""
    bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + bits > 63:
        return np.argsort(keys, kind="stable")
    return np.sort(keys.astype(np.int64) << bits | np.arange(len(keys))) & (
        (1 << bits) - 1
    )


def slice_by_size(sizes: np.ndarray, about: int) -> Iterator[slice]:
    """Cut consecutive items into slices whose sizes add up to roughly `about`."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // about, prepend=-1)
    )
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    )


def text_slices(texts: pa.Array, about: int = SLICE_BYTES) -> Iterator[slice]:
    """Cut non-null texts into slices of roughly `about` bytes."""
    return slice_by_size(pc.binary_length(texts).to_numpy() + 1, about)


def split_words(texts: pa.Array) -> Words:
    """Split non-null texts at ASCII white space."""
    parts = pc.ascii_split_whitespace(texts)
    words = parts.flatten()
    filled = pc.binary_length(words).to_numpy() > 0
    encoded = words.filter(filled).dictionary_encode()
    per_text = np.diff(lengths_to_offsets(filled)[parts.offsets.to_numpy()])
    return Words(encoded.dictionary, encoded.indices.to_numpy(), per_text)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """An unsigned 64-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def mix64(numbers: np.ndarray) -> np.ndarray:
    """Spread integers evenly and one to one over 64 bits, with the constants of SplitMix64."""
    mixed = numbers.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def list_column(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """One list per run of consecutive values."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def binary_column(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """The raw bytes of each run of consecutive rows of `values`."""
    row_bytes = values.itemsize * int(np.prod(values.shape[1:]))
    offsets = pa.array(lengths_to_offsets(lengths) * row_bytes, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values).reshape(-1).view(np.uint8))
    return pa.Array.from_buffers(pa.binary(), len(lengths), [None, offsets, data])
