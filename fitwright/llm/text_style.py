"""Language-independent text style features: casing, symbols and repetition."""

import string

import numpy as np
import pyarrow as pa

from fitwright.llm.arrays import list_sums, mix64, parent_indices
from fitwright.llm.words import Words, extend_ngram_hashes

# `n_words` is a count. Every other signal is a fraction of the text's words.
SIGNALS = {
    "n_words": "all words",
    "upper_case": "words of several characters with capitals and no small letter",
    "exclaimed": "words with an exclamation mark",
    "with_symbols": "words with a character that prose has no use for",
    "letterless": "words without a letter",
    "stuttered": "words that equal the word before",
    "echoed": "words that, with the word before, repeat an earlier pair of the text",
    "plain": "words of letters and ordinary punctuation that are not in upper case",
    "fresh": "plain words that are not echoed",
    "sentence_starts": "capitalized plain words at the start or after a full stop",
}

_SMALL, _CAPITAL, _OTHER_LETTER, _DIGIT, _STOP, _PAUSE, _EXCLAMATION, _SYMBOL = (
    1 << bit for bit in range(8)
)
_CHARS_BY_CLASS = {
    0: string.whitespace,
    _SMALL: string.ascii_lowercase,
    _CAPITAL: string.ascii_uppercase,
    _DIGIT: string.digits,
    _STOP: ".?",
    _PAUSE: ",;:'\"()-",
    _EXCLAMATION: "!",
}


def _classify_byte(byte: int) -> int:
    matches = (
        char_class
        for char_class, chars in _CHARS_BY_CLASS.items()
        if chr(byte) in chars
    )
    return next(matches, _SYMBOL if byte < 0x80 else _OTHER_LETTER)


_BYTE_CLASSES = bytes(map(_classify_byte, range(256)))


class TextStyle:
    """Style features for a batch of texts, based on word shapes (bitmasks of character classes)."""

    def __init__(self, texts: pa.Array):
        words = Words.split(texts)
        self.bounds = words.bounds
        self.counts = words.counts
        self._hashes = words.hashes()
        self._lengths = words.ends - words.starts
        char_classes = np.frombuffer(
            words.data.tobytes().translate(_BYTE_CLASSES), np.uint8
        )
        self._shapes = np.bitwise_or.reduceat(char_classes, words.starts)

        prev_hashes = self._previous(self._hashes)
        self._stuttered = prev_hashes == self._hashes
        bigram_keys = extend_ngram_hashes(prev_hashes, self._hashes) + parent_indices(
            self.bounds
        ).view(np.uint64)
        self._echoed = np.ones(len(bigram_keys), bool)
        self._echoed[np.unique(bigram_keys, return_index=True)[1]] = False

    def signals(self) -> dict[str, np.ndarray]:
        """Compute the `SIGNALS` for each text."""
        is_upper_case = self._has(_CAPITAL) & ~self._has(_SMALL) & (self._lengths > 2)
        has_no_letters = ~self._has(_SMALL | _CAPITAL | _OTHER_LETTER)
        is_plain = ~(is_upper_case | has_no_letters | self._has(_DIGIT | _SYMBOL))
        prev_shapes = self._previous(self._shapes)
        starts_sentence = (prev_shapes == 0) | (
            prev_shapes & (_STOP | _EXCLAMATION) > 0
        )
        masks = {
            "upper_case": is_upper_case,
            "exclaimed": self._has(_EXCLAMATION),
            "with_symbols": self._has(_SYMBOL),
            "letterless": has_no_letters,
            "stuttered": self._stuttered,
            "echoed": self._echoed,
            "plain": is_plain,
            "fresh": is_plain & ~self._echoed,
            "sentence_starts": is_plain & starts_sentence & self._has(_CAPITAL),
        }
        n_words = np.maximum(self.counts, 1)
        fractions = {
            name: list_sums(mask, self.bounds) / n_words for name, mask in masks.items()
        }
        return {"n_words": self.counts, **fractions}

    def features(self, bits: int) -> np.ndarray:
        """Return three rows of hashed features: words, style codes and style code bigrams.

        A style code combines a word's shape with its repetition flags.
        """
        style_codes = (
            self._shapes.astype(np.uint64) << 2
            | self._echoed * np.uint8(2)
            | self._stuttered
        )
        hashes = np.array(
            [
                self._hashes,
                mix64(style_codes),
                extend_ngram_hashes(self._previous(style_codes) + 1, style_codes),
            ]
        )
        return (hashes >> 64 - bits).view(np.int64)

    def _has(self, class_mask: int) -> np.ndarray:
        return self._shapes & class_mask > 0

    def _previous(self, values: np.ndarray) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[self.bounds[:-1][self.counts > 0]] = 0
        return shifted
