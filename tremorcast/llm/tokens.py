"""Convert text to token ids using a tokenizer file from the `tokenizers` library."""

import os
import string
from array import array
from collections.abc import Iterable, Iterator
from itertools import batched, chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE

from tremorcast.llm.arrays import (
    binary_column,
    list_column,
    lengths_to_offsets,
    split_words,
    text_slices,
)

# Basic Latin, Greek and Cyrillic letters, none of which combines with an adjacent character.
_LETTERS = "".join(
    chr(code)
    for first, last in ("AZ", "az", "ÀÖ", "Øö", "øÿ", "άώ", "Ая")
    for code in range(ord(first), ord(last) + 1)
)
# Exclude the pipe character, which follows the letters of special tokens such as `<|endoftext|>`.
_TRAILING_PUNCTUATION = string.punctuation.replace("|", "")
# Covers all ASCII whitespace, with letters, digits and punctuation on either side of it.
_PROBE_TEXT = f" It's  a\ttest, of,, e.g.\n\n12 3\x0b.\x0c. É\r\nThe {_LETTERS} end... "
_PROBE_TEXT += "".join(f"word{mark} é{mark}{mark} " for mark in _TRAILING_PUNCTUATION)
_WORD_BATCH_SIZE = 128
_MAX_CACHED_WORDS = 1_000_000
_MAX_CACHED_BYTES = 64 << 20


class TokenisedBatch(NamedTuple):
    """Concatenated token ids for a batch of documents, with each document's token count."""

    doc_ids: pa.Array
    ids: np.ndarray
    lengths: np.ndarray


def load_tokenizer_definition(path: str) -> str:
    """Read a tokenizer file, resolving a relative path against `$TOKENIZER_DIR`.

    The content is serialised with the tasks, so executors need no copy of the file.
    """
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_text(encoding="utf-8")


def tokenise(
    batches: Iterable[pa.RecordBatch], tokenizer_json: str, end_id: int
) -> Iterator[TokenisedBatch]:
    """Tokenise `(doc_id, text)` rows one slice at a time, appending `end_id` to each document."""
    encoder = _Encoder(tokenizer_json)
    for batch in batches:
        for rows in text_slices(batch["text"]):
            ids, end_offsets = encoder.encode(batch["text"][rows])
            lengths = np.diff(end_offsets, prepend=0) + 1
            yield TokenisedBatch(
                batch["doc_id"][rows], np.insert(ids, end_offsets, end_id), lengths
            )
    # The worker process outlives the task, so return the tokenizer's freed memory to the OS.
    del encoder
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


class _Encoder:
    """Encodes full texts without adding special tokens.

    If the tokenizer discards whitespace and splits off punctuation, a text's ids are the
    concatenated ids of its words and their trailing punctuation. Each distinct part is then encoded
    once and cached, and letter-only words go directly to the tokenizer's model. A probe text checks
    that this fast path gives the same ids; if it does not, each text is encoded as a whole.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._symbols = {
            ord(letter): self._as_the_model_reads(letter) for letter in _LETTERS
        }
        self._forget()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        probe = pa.array(
            [_PROBE_TEXT + " ".join(token.content for token in added_tokens)]
        )
        self._splits = self._whole(probe) == self._by_word(probe)
        if self._splits and isinstance(self._tokenizer.model, BPE):
            # Disable the model's own cache: it would never be hit, and is not freed with the model.
            self._tokenizer.model._resize_cache(0)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and each text's end offset."""
        encoded = self._by_word(texts) if self._splits else self._whole(texts)
        return encoded.flatten().to_numpy(), encoded.offsets.to_numpy()[1:].astype(
            np.int64
        )

    def _whole(self, texts: pa.Array) -> pa.Array:
        encode = self._tokenizer.encode
        return _to_id_list_column(
            encode(text, add_special_tokens=False).ids for text in texts.to_pylist()
        )

    def _as_the_model_reads(self, letter: str) -> str:
        normaliser = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        letter = normaliser.normalize_str(letter) if normaliser else letter
        parts = (
            [part for part, _ in pre_tokenizer.pre_tokenize_str(letter)]
            if pre_tokenizer
            else [letter]
        )
        return "".join(parts)

    def _by_word(self, texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        parts = _split_trailing_punctuation(
            words.distinct.cast(pa.string())
        ).dictionary_encode()
        ids_by_part = self._recall(parts.dictionary).take(parts.indices)
        ids_by_word = _concat_lists(ids_by_part, np.full(len(words.distinct), 2))
        return _concat_lists(ids_by_word.take(words.indices), words.per_text)

    def _forget(self) -> None:
        self._words = pa.array([], pa.string())
        self._ids = _to_id_list_column([])

    def _recall(self, words: pa.Array) -> pa.Array:
        """Look up each distinct word's token ids in the cache, encoding and caching any misses."""
        if len(self._words) > _MAX_CACHED_WORDS or self._ids.nbytes > _MAX_CACHED_BYTES:
            self._forget()
        # Build the hash table on the input words rather than the much larger cache to save memory.
        matches = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[matches.drop_null().to_numpy()] = np.flatnonzero(
            matches.is_valid()
        )
        misses = np.flatnonzero(cache_indices < 0)
        is_alpha = np.asarray(
            pc.match_substring_regex(words.take(misses), f"^[{_LETTERS}]+$")
        )
        alpha = misses[is_alpha]
        others = misses[~is_alpha]
        cache_indices[np.append(alpha, others)] = len(self._words) + np.arange(
            len(misses)
        )
        alpha = words.take(alpha)
        others = words.take(others)
        self._words = pa.concat_arrays([self._words, alpha, others])
        self._ids = pa.concat_arrays(
            [self._ids, self._spell_plain(alpha), self._whole(others)]
        )
        return self._ids.take(cache_indices)

    def _spell_plain(self, words: pa.Array) -> pa.Array:
        ids, lengths = array("I"), array("q")
        for batch in batched(np.asarray(words), _WORD_BATCH_SIZE):
            model_inputs = " ".join(batch).translate(self._symbols).split(" ")
            tokens = list(map(self._tokenizer.model.tokenize, model_inputs))
            lengths.extend(map(len, tokens))
            ids.fromlist([token.id for token in chain.from_iterable(tokens)])
        return list_column(np.asarray(ids), np.asarray(lengths))


def _split_trailing_punctuation(words: pa.Array) -> pa.Array:
    """Split each word into two consecutive elements: its body and its trailing punctuation.

    The second element is empty unless the punctuation follows a letter.
    """
    trimmed = pc.ascii_rtrim(words, _TRAILING_PUNCTUATION)
    word_lengths = pc.binary_length(words).to_numpy()
    suffix_lengths = word_lengths - pc.binary_length(trimmed).to_numpy()
    punctuated = np.flatnonzero(suffix_lengths)
    last_chars = pc.utf8_slice_codeunits(trimmed.take(punctuated), -1)
    suffix_lengths[punctuated] *= np.asarray(
        pc.is_in(last_chars, pa.array(list(_LETTERS)))
    )
    buffer = pc.binary_join(list_column(words, np.array([len(words)])), "")[
        0
    ].as_buffer()
    lengths = np.column_stack([word_lengths - suffix_lengths, suffix_lengths]).ravel()
    return binary_column(np.frombuffer(buffer, np.uint8), lengths).view(pa.string())


def _concat_lists(lists: pa.Array, group_sizes: np.ndarray) -> pa.Array:
    """Concatenate consecutive lists in groups of the given sizes."""
    return pa.ListArray.from_arrays(
        lists.offsets.take(lengths_to_offsets(group_sizes)), lists.values
    )


def _to_id_list_column(id_lists: Iterable[list[int]]) -> pa.Array:
    ids, lengths = array("I"), array("q")
    for id_list in id_lists:
        ids.fromlist(id_list)
        lengths.append(len(id_list))
    return list_column(np.asarray(ids), np.asarray(lengths))
