"""Vectorized tokenization of a text column into words, shingles and n-grams.

Words and word sequences are compared by 64-bit hashes, unless an operator says otherwise.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fitwright.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    list_sums,
    mix64,
    concat_ranges,
    rolling_hash,
)

ASCII_LOWER = bytes.maketrans(
    string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
)
_NO_PUNCTUATION = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
# No-break space, inverted marks, guillemets, and the Unicode General Punctuation block.
_TYPOGRAPHIC_MARKS = r"[\x{A0}¡¿«»\x{2000}-\x{206F}]"
# Mask n selects the first n bytes of a little-endian integer.
_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)
# End-of-text token, also used as the context for the first word of each text.
END_TOKEN = np.uint64(GOLDEN_GAMMA)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and offsets of `texts`, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a byte buffer and offsets. Inverse of `text_bytes`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def eight_byte_view(data: np.ndarray, padding: int = 0) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, zero-padding the end of the data."""
    padded = np.concatenate([data, np.zeros(padding + 8, np.uint8)])
    return np.ndarray(len(data) + padding, "<u8", padded, strides=(1,))


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts. Word j is `data[starts[j]:ends[j]]`.

    `bounds` holds the word offsets of the texts, and `byte_bounds` their byte offsets in `data`,
    where each text is followed by one space.
    """

    data: np.ndarray
    byte_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, translation: bytes | None = None) -> "Words":
        """Split texts on ASCII whitespace after applying an optional byte translation table."""
        empty, space = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))
        padded = pc.binary_join_element_wise(
            texts.cast(pa.large_binary()), empty, space
        )
        data, byte_bounds = text_bytes(padded)
        if translation:
            data = np.frombuffer(data.tobytes().translate(translation), np.uint8)
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            data, byte_bounds, starts, ends, np.searchsorted(starts, byte_bounds)
        )

    @classmethod
    def folded(cls, texts: pa.Array) -> "Words":
        """Lowercase and split texts, treating punctuation and invalid UTF-8 as whitespace."""
        try:
            texts.validate(full=True)
        except pa.ArrowInvalid:
            raw = texts.cast(pa.large_binary()).to_pylist()
            texts = pa.array(
                [text.decode(errors="replace").replace("\ufffd", " ") for text in raw]
            )
        normalized = pc.replace_substring_regex(texts, _TYPOGRAPHIC_MARKS, " ")
        return cls.split(pc.utf8_lower(normalized), _NO_PUNCTUATION)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Hash the full contents of each word in eight-byte chunks."""
        view = eight_byte_view(self.data)
        lengths = self.ends - self.starts
        hashes = view[self.starts] & _BYTE_MASKS[np.minimum(lengths, 8)]
        hashes += lengths.view(np.uint64) * GOLDEN_GAMMA
        long_words = np.flatnonzero(lengths > 8)
        n_chunks = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, n_chunks)
        chunk_offsets = 8 * concat_ranges(1, n_chunks)
        chunks = view[self.starts[word_idx] + chunk_offsets]
        chunks &= _BYTE_MASKS[np.minimum(lengths[word_idx] - chunk_offsets, 8)]
        hashes[long_words] += list_sums(
            mix64(chunks + chunk_offsets.view(np.uint64) * GOLDEN_GAMMA),
            lengths_to_offsets(n_chunks),
        )
        return mix64(hashes)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all `width`-word shingles and their per-text offsets.

        A text with fewer words yields one padded shingle, and a text without words yields none.
        """
        padding = np.where(self.counts > 0, np.maximum(width - self.counts, 0), 0)
        padded = np.insert(
            self.hashes(), np.repeat(self.bounds[1:], padding), END_TOKEN
        )
        n_shingles = np.maximum(self.counts + padding - width + 1, 0)
        starts = concat_ranges(
            lengths_to_offsets(self.counts + padding)[:-1], n_shingles
        )
        return mix64(rolling_hash(padded, width)[starts]), lengths_to_offsets(
            n_shingles
        )

    def single_spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a byte buffer with one space after each word, and the offsets of the words."""
        is_space = (self.data == 0x20) | ((self.data >= 0x09) & (self.data <= 0x0D))
        keep_mask = ~is_space
        keep_mask[self.ends] = True
        normalized = np.where(is_space, np.uint8(0x20), self.data)
        return normalized[keep_mask], lengths_to_offsets(self.ends - self.starts + 1)


@dataclass(frozen=True)
class Tokens:
    """Language model tokens: each text's word hashes followed by one `END_TOKEN`."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, words: Words) -> "Tokens":
        """Hash the words and append `END_TOKEN` to every text, including empty ones."""
        hashes = np.insert(words.hashes(), words.bounds[1:], END_TOKEN)
        return cls(hashes, words.bounds + np.arange(len(words.bounds)))

    @property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.bounds)

    def previous(self, values: np.ndarray, fill_value) -> np.ndarray:
        """Lag `values` by one token, using `fill_value` for the first token of each text."""
        shifted = np.roll(values, 1)
        shifted[self.bounds[:-1]] = fill_value
        return shifted


def extend_ngram_hashes(contexts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Hash the n-grams formed by appending one token to each context."""
    return mix64(contexts * GOLDEN_GAMMA + tokens)
