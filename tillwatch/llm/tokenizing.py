"""Tokenize documents using a ``tokenizers`` file.

Most words in a corpus are repeats, and most tokenizers never merge across the whitespace before a word or
the punctuation after it. Each distinct word is therefore encoded once and its token IDs are reused for
every occurrence.
"""

import os
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tillwatch.llm.arrays import binary_array, byte_view, slice_by_weight
from tillwatch.llm.tasks import Batches

# Token IDs are stored in binary columns as little-endian unsigned 32-bit integers.
TOKEN = np.dtype("<u4")

_TEXT_BYTES_AT_ONCE = 4 << 20
_WORDS_AT_ONCE = 100
_SEPARATOR = b" ^"
_REMEMBERED_BYTES = 96 << 20
_ENTRY_BYTES = 120

# UTF-8 leading bytes that never start a whitespace character.
_STARTS_VISIBLE = np.isin(
    np.arange(256), [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])

# Probe text covering every kind of word boundary.
_PROBE = "It's  one.Of the... 12 345.\nNew York,\n\nété\t(x) \n y  'll\r\nz !\n? "


class TokenizedBatch(NamedTuple):
    """Concatenated token IDs for a batch of documents. Document ``i`` is ``ids[offsets[i] : offsets[i + 1]]``."""

    doc_ids: pa.Array
    ids: np.ndarray
    offsets: np.ndarray


def vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a file path under ``tokenizer_dir`` (default ``$TOKENIZER_DIR``), which must exist on every executor."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def tokenize_batches(
    batches: Batches, tokenizer_file: str, end_id: int
) -> Iterator[TokenizedBatch]:
    """Tokenize batches of ``doc_id`` and non-null ``text`` a few megabytes at a time, appending ``end_id`` to each text."""
    encoder = _get_encoder(tokenizer_file)
    for batch in batches:
        for rows in slice_by_weight(
            pc.binary_length(batch["text"]).to_numpy(), _TEXT_BYTES_AT_ONCE
        ):
            ids, offsets = encoder.encode(batch["text"][rows])
            ids_with_eos = np.insert(ids, offsets[1:], end_id)
            yield TokenizedBatch(
                batch["doc_id"][rows], ids_with_eos, offsets + np.arange(len(offsets))
            )


class _WordEncoder:
    """Encodes word by word, falling back to whole texts if splitting would change the token IDs."""

    def __init__(self, tokenizer_file: str):
        os.environ.setdefault(
            "TOKENIZERS_PARALLELISM", "false"
        )  # Spark already runs a task per core.
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0
        self._separator_ids = self._ids(_SEPARATOR)
        self._token_bytes = _bytes_per_token(self._tokenizer)

        # Added tokens are extracted first, so whitespace is encoded differently before them than before a word.
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._starts_word = _STARTS_VISIBLE & ~np.isin(
            range(256), [token.content.encode()[0] for token in added_tokens]
        )
        spans_words = any(
            token.rstrip or set(token.content) & set(" \n.,") for token in added_tokens
        )
        self._by_word = (
            len(self._separator_ids) == 1 and not spans_words and self._passes_probe()
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and the token offsets of each text."""
        data, offsets = byte_view(texts)
        boundaries = (
            _find_word_boundaries(data, offsets, self._starts_word)
            if self._by_word
            else offsets
        )
        words = binary_array(data, boundaries).dictionary_encode()
        encoded = pa.array(self._look_up(words.dictionary), pa.large_binary())
        ids, word_offsets = byte_view(encoded.take(words.indices))
        return (
            ids.view(TOKEN),
            word_offsets[np.searchsorted(boundaries, offsets)] // TOKEN.itemsize,
        )

    def _passes_probe(self) -> bool:
        data, offsets = byte_view(pa.array([_PROBE]))
        words = binary_array(
            data, _find_word_boundaries(data, offsets, self._starts_word)
        ).to_numpy(zero_copy_only=False)
        expected_ids = self._ids(_PROBE.encode()).tobytes()
        return (
            b"".join(self._encode_apart(words))
            == b"".join(self._encode_together(words))
            == expected_ids
        )

    def _look_up(self, distinct_words: pa.Array) -> np.ndarray:
        """Return each word's token IDs as bytes. A full cache never evicts, since frequent words appear early."""
        words = distinct_words.to_numpy(zero_copy_only=False)
        encoded = np.fromiter(map(self._known.get, words), object, len(words))
        is_miss = np.equal(encoded, None)
        can_concat = (
            _starts_at_boundary(distinct_words, self._starts_word) & self._by_word
        )
        encoded[is_miss & can_concat] = np.fromiter(
            self._encode_together(words[is_miss & can_concat]), object
        )
        encoded[is_miss & ~can_concat] = np.fromiter(
            self._encode_apart(words[is_miss & ~can_concat]), object
        )
        if self._known_bytes < _REMEMBERED_BYTES:
            new_words = words[is_miss]
            new_ids = encoded[is_miss]
            self._known.update(zip(new_words, new_ids, strict=True))
            self._known_bytes += (
                sum(map(len, new_words))
                + sum(map(len, new_ids))
                + len(new_words) * _ENTRY_BYTES
            )
        return encoded

    def _encode_together(self, words: np.ndarray) -> Iterator[bytes]:
        """Encode concatenated words to amortize tokenizer call overhead, then split the token IDs by word."""
        for batch_start in range(0, len(words), _WORDS_AT_ONCE):
            batch = words[batch_start : batch_start + _WORDS_AT_ONCE].tolist()
            if self._token_bytes is None:
                ids = self._ids(_SEPARATOR.join(batch) + _SEPARATOR)
                sep_length = 1
                ends = np.flatnonzero(ids == self._separator_ids)
            else:
                ids, sep_length = self._ids(b"".join(batch)), 0
                ends = (
                    self._token_bytes[ids]
                    .cumsum()
                    .searchsorted(list(accumulate(map(len, batch))), side="right")
                )
            if len(ends) == len(batch):
                starts = [0, *((ends + sep_length) * TOKEN.itemsize).tolist()]
                stops = (ends * TOKEN.itemsize).tolist()
                yield from map(ids.tobytes().__getitem__, map(slice, starts, stops))
            else:
                yield from self._encode_apart(batch)

    def _encode_apart(self, words: Iterable[bytes]) -> Iterator[bytes]:
        return (self._ids(word).tobytes() for word in words)

    def _ids(self, text: bytes) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast(
                [text.decode()], add_special_tokens=False
            )[0].ids,
            TOKEN,
        )


@cache
def _get_encoder(tokenizer_file: str) -> _WordEncoder:
    return _WordEncoder(tokenizer_file)


def _bytes_per_token(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return the byte length of each token, indexed by ID, for finding word boundaries without a separator.

    Return None unless the tokenizer preserves every input byte (byte-level, with no normalizer).
    """
    if tokenizer.normalizer is not None or not isinstance(
        tokenizer.pre_tokenizer, ByteLevel
    ):
        return None
    sizes = {token_id: len(token) for token, token_id in tokenizer.get_vocab().items()}
    sizes |= {
        token_id: len(token.content.encode())
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    return np.array(
        [sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)], np.int32
    )


def _find_word_boundaries(
    data: np.ndarray, offsets: np.ndarray, starts_word: np.ndarray
) -> np.ndarray:
    """Return the byte offsets at which to split texts into words.

    Splits occur at text boundaries, at a space or newline before a word in the same text, and at a period
    or comma after a letter.
    """
    whitespace = np.flatnonzero(_is_space_or_newline(data[:-1]))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    is_boundary[
        whitespace[starts_word[data[whitespace + 1]] & ~is_boundary[whitespace + 1]]
    ] = True
    before_punctuation = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    is_boundary[before_punctuation[_IS_LETTER[data[before_punctuation]]] + 1] = True
    return np.flatnonzero(is_boundary)


def _starts_at_boundary(words: pa.Array, starts_word: np.ndarray) -> np.ndarray:
    """Return a mask of words that start at a boundary regardless of preceding text. A text's first word may not."""
    data, offsets = byte_view(words)
    first_bytes, second_bytes = (
        np.append(data, [0, 0])[offsets[:-1] + i] for i in range(2)
    )
    return (
        _is_space_or_newline(first_bytes)
        & starts_word[second_bytes]
        & (np.diff(offsets) > 1)
    )


def _is_space_or_newline(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) | (data == ord("\n"))
