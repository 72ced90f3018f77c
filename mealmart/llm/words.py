"""Vectorized tokenization and word hashing for batches of texts."""

import string
import sys
import unicodedata
from collections.abc import Sequence
from functools import cache, cached_property

import numpy as np

_ASCII_SPACES = list(b" \t\n\v\f\r")
_ASCII_LETTERS = string.ascii_letters.encode()
# Unicode has no letters beyond its fourth plane.
_MAX_LETTER_CODE_POINT = 0x3FFFF
_SYMBOL_BITS = 21


class Words:
    """A batch of tokenized texts, stored as a flat symbol array with zeros between words.

    Attributes:
        starts, ends: Each word's span in `symbols`.
        bounds: Word offsets per text. Text `i` has the words in `bounds[i]:bounds[i + 1]`.
    """

    def __init__(
        self,
        symbols: np.ndarray,
        text_lengths: Sequence[int],
        split_mask: np.ndarray | bool = False,
    ):
        """Find word spans. `split_mask` flags adjacent symbol pairs to force a boundary between."""
        in_word = symbols != 0
        self.symbols = symbols
        self.starts = np.flatnonzero((in_word[1:] > in_word[:-1]) | split_mask) + 1
        self.ends = np.flatnonzero((in_word[1:] < in_word[:-1]) | split_mask) + 1
        self.bounds = np.searchsorted(
            self.starts, np.cumsum([0, *(n + 1 for n in text_lengths)])
        )

    @classmethod
    def between_spaces(
        cls, texts: Sequence[str], fold_case: bool, marks: bytes = b""
    ) -> "Words":
        """Tokenize on ASCII whitespace. Each symbol is a UTF-8 byte value plus one.

        Args:
            fold_case: Whether to lowercase ASCII letters.
            marks: Characters that start a new word when they follow an ASCII letter.
        """
        encoded = [text.encode() for text in texts]
        buffer = b" ".join([b"", *encoded, b""])
        table = np.arange(1, 257, dtype=np.uint16)
        table[_ASCII_SPACES] = 0
        symbols = table.take(
            np.frombuffer(buffer.lower() if fold_case else buffer, np.uint8)
        )
        split_mask = (
            _byte_mask(buffer, _ASCII_LETTERS)[:-1] & _byte_mask(buffer, marks)[1:]
            if marks
            else False
        )
        return cls(symbols, [len(text) for text in encoded], split_mask)

    @classmethod
    def of_letters(cls, texts: Sequence[str]) -> "Words":
        """Tokenize into runs of Unicode letters and marks. Symbols are lowercase code points."""
        symbols = _build_letter_table().take(code_points(" ".join(["", *texts, ""])))
        return cls(symbols, [len(text) for text in texts])

    def hashes(self, max_symbols: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first `max_symbols` symbols."""
        ends = (
            self.ends
            if max_symbols is None
            else self.ends.clip(max=self.starts + max_symbols)
        )
        return self._running_hash[ends - 1] - self._running_hash[self.starts - 1]

    def per_text(self, values: np.ndarray) -> list[np.ndarray]:
        """Split per-word `values` into one array per text."""
        return np.split(values, self.bounds[1:-1])

    @cached_property
    def _running_hash(self) -> np.ndarray:
        """Prefix sums of the hashes of (symbol, offset within its word)."""
        span_starts = np.concatenate([[0], self.starts])
        offsets = np.arange(len(self.symbols))
        offsets -= np.repeat(
            span_starts, np.diff(span_starts, append=len(self.symbols))
        )
        offsets <<= _SYMBOL_BITS
        offsets |= self.symbols
        return np.cumsum(mix64(offsets.view(np.uint64)))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to uint64 values, using the SplitMix64 multipliers."""
    mixed = values * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(32)
    return mixed


def ngram_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a hash of each n-gram of `width` consecutive words."""
    n_ngrams = max(len(word_hashes) - width + 1, 0)
    combined = word_hashes[:n_ngrams].copy()
    for offset in range(1, width):
        combined *= np.uint64(0x9E3779B97F4A7C15)
        combined += word_hashes[offset : offset + n_ngrams]
    return mix64(combined)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate. Several times faster than `numpy.unique` on short arrays of hashes."""
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def expand_spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices covered by the given spans."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _byte_mask(buffer: bytes, characters: bytes) -> np.ndarray:
    return np.frombuffer(
        buffer.translate(bytes(byte in characters for byte in range(256))), bool
    )


@cache
def _build_letter_table() -> np.ndarray:
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    table[: _MAX_LETTER_CODE_POINT + 1] = [
        ord(char.lower()[0]) if unicodedata.category(char)[0] in "LM" else 0
        for char in map(chr, range(_MAX_LETTER_CODE_POINT + 1))
    ]
    return table
