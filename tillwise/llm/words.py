"""Words of many texts at once, as positions and 64-bit hashes in numpy arrays.

Texts are taken as UTF-8 bytes. A byte either separates words or belongs to
one; A-Z count as a-z, other letters stay as they are. A word's hash is a
polynomial over its bytes, read off one running sum over the whole block, so
no Python object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled at a time; a longer text makes a block of its own.
BLOCK_BYTES = 1 << 17

_BYTES = np.arange(256, dtype=np.uint8)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
#: Separators are ASCII white space only.
SPACED = ~np.isin(_BYTES, [9, 10, 11, 12, 13, 32])
#: Separators are all ASCII characters but digits and letters.
ALPHANUMERIC = (_LOWER >= 128) | ((_LOWER >= 97) & (_LOWER <= 122)) | ((_LOWER >= 48) & (_LOWER <= 57))

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every bit depends on all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_FOLDED = mix(_LOWER.astype(np.uint64) + np.uint64(1))
_EXACT = mix(_BYTES.astype(np.uint64) + np.uint64(1))
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        size = 1 << (n - 1).bit_length()
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1][:n]


@dataclass
class WordBlock:
    """Words of consecutive texts; ``first[i]:first[i + 1]`` are those of text ``i``."""

    data: np.ndarray  #: bytes of all texts of the block
    offsets: np.ndarray  #: where each text starts in ``data``, and the end
    starts: np.ndarray  #: where each word starts
    ends: np.ndarray  #: where each word ends
    hashes: np.ndarray  #: 64-bit hash of each word
    first: np.ndarray  #: index of each text's first word, and the number of words

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), np.diff(self.first))

    def word(self, i: int) -> bytes:
        return self.data[self.starts[i] : self.ends[i]].tobytes().lower()

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``size`` words within a text, and each run's first word."""
        n = len(self.hashes) - size + 1
        if n <= 0:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        text = self.text_of_word()
        at = np.flatnonzero(text[:n] == text[size - 1 :])
        return shingle_hashes(self.hashes, size)[at], at


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive word hashes."""
    n = max(0, len(hashes) - size + 1)
    out = np.full(n, size, np.uint64)
    for k in range(size):
        out = out * _BASE + hashes[k : k + n]
    return mix(out)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offset of each text; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    # the column's own buffers, since a batch of long texts is large
    _, offsets, data = texts.buffers()
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(offsets, width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data, offsets


def word_blocks(texts: pa.Array, in_word: np.ndarray = SPACED, keep_case: bool = False) -> Iterator[tuple[int, WordBlock]]:
    """Blocks of about BLOCK_BYTES with the index of their first text. Null and empty texts have no words."""
    value = _EXACT if keep_case else _FOLDED
    data, offsets = text_bytes(texts)
    i, n = 0, len(offsets) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + BLOCK_BYTES, "right")) - 1)
        yield i, _block(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i], in_word, value)
        i = j


def _block(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray, value: np.ndarray) -> WordBlock:
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = in_word[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:] & (edge | ~inside[:-1]))
    ends = np.flatnonzero(inside[:-1] & (edge | ~inside[1:]))
    return WordBlock(data, offsets, starts, ends, run_hashes(value[data], starts, ends), np.searchsorted(starts, offsets))


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each run ``values[starts[i]:ends[i]]`` of 64-bit values; order counts, place does not."""
    power, inverse = _power_tables(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[:-1], out=total[1:])
    return mix((total[ends] - total[starts]) * inverse[starts])
