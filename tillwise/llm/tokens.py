"""Token ids of many texts, by a byte-level BPE tokenizer of the tokenizers library.

Such a tokenizer first cuts a text into pieces at white space and then
encodes each by itself. Text repeats its words, so only pieces that this
process hasn't met are given to the tokenizer; the ids of a text are put
together from those of its pieces.
"""

from __future__ import annotations

import functools
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tillwise.llm.words import SPACED, run_hashes, text_bytes

#: Bytes of text encoded at a time; a longer text is taken as a whole.
ENCODED_BYTES = 5 << 19
#: Pieces remembered by a process.
REMEMBERED = 2_500_000
_SCATTERED = np.random.default_rng(3).integers(0, 1 << 64, 256, np.uint64)


def read_tokenizer(path: str | None = None) -> str:
    """Definition of the tokenizer in ``path``, by default byte_bpe_50k.json in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


@functools.lru_cache(maxsize=1)
def text_encoder(definition: str, ordinary_specials: bool = False) -> TextEncoder:
    """The encoder of this process; it keeps what it has met from task to task."""
    return TextEncoder(definition, ordinary_specials)


class TextEncoder:
    """Encodes texts exactly as ``Tokenizer.encode`` does with ``add_special_tokens=False``.

    The string of a special token in a text becomes that token, unless
    ``ordinary_specials`` says that it is text like any other.
    """

    def __init__(self, definition: str, ordinary_specials: bool = False) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = ordinary_specials
        #: strings that are cut out of a text before anything else
        self.added = [x["content"] for x in json.loads(definition)["added_tokens"] if not (ordinary_specials and x["special"])]
        size = self.tokenizer.get_vocab_size()
        self.dtype = np.uint16 if size <= 1 << 16 else np.uint32
        #: whether a token starts with a space, which byte-level vocabularies write as this letter
        self.spaced = np.zeros(size, bool)
        self.spaced[[i for token, i in self.tokenizer.get_vocab().items() if token[0] == "Ġ"]] = True
        self._forget()

    def _forget(self) -> None:
        self.keys, self.first, self.count = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int32)
        self.ids = np.zeros(0, self.dtype)

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Parts of the column: index of the part's first text, ids of its texts, and where each text's ids start and end.

        Null and empty texts have no ids.
        """
        data, offsets = text_bytes(texts)
        i, n = 0, len(offsets) - 1
        while i < n:
            j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + ENCODED_BYTES, "right")) - 1)
            yield i, *self._encode(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
            i = j

    def _encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if _has_wide_space(data) or self._has_added(data):
            parts = self._whole_texts([data[a:b].tobytes().decode() for a, b in zip(offsets, offsets[1:], strict=False)])
            return np.concatenate(parts), np.r_[0, np.cumsum([len(x) for x in parts])]
        cuts = _pieces(data, offsets)
        keys, sample, place = np.unique(_piece_keys(data, cuts), return_index=True, return_inverse=True)
        at = np.searchsorted(self.keys, keys)
        new = at == len(self.keys)
        new[~new] = self.keys[at[~new]] != keys[~new]
        if new.any():
            self._learn(data, cuts, keys[new], sample[new])
            at = np.searchsorted(self.keys, keys)
        count = self.count[at][place]
        ends = np.cumsum(count, dtype=np.int64)
        source = np.repeat(self.first[at][place] - (ends - count), count)
        source += np.arange(len(source))
        ids = self.ids[source]
        if len(self.keys) > REMEMBERED:
            self._forget()
        return ids, np.r_[0, ends][np.searchsorted(cuts, offsets)]

    def _has_added(self, data: np.ndarray) -> bool:
        raw = data.tobytes() if self.added else b""
        return any(x.encode() in raw for x in self.added)

    def _whole_texts(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, self.dtype) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, data: np.ndarray, cuts: np.ndarray, keys: np.ndarray, sample: np.ndarray) -> None:
        starts, ends = cuts[sample], cuts[sample + 1]
        joined = (data[starts] == 32) & (ends - starts > 1)
        joined[joined] = SPACED[data[starts[joined] + 1]]
        order = np.r_[np.flatnonzero(joined), np.flatnonzero(~joined)]
        raw = data.tobytes()
        pieces = [raw[a:b] for a, b in zip(starts[order].tolist(), ends[order].tolist(), strict=True)]
        n = int(joined.sum())
        # words after a space can share a text: a space starts each of them and nothing else
        texts = [b"".join(pieces[k : min(n, k + 500)]).decode() for k in range(0, n, 500)] + [x.decode() for x in pieces[n:]]
        found = self._whole_texts(texts)
        n_texts = len(texts) - (len(pieces) - n)
        words = np.concatenate(found[:n_texts]) if n_texts else np.zeros(0, self.dtype)
        starts = np.flatnonzero(self.spaced[words])
        count = np.r_[np.diff(np.r_[starts, len(words)]), np.array([len(x) for x in found[n_texts:]], np.int64)]
        self._remember(keys[order], count, found)

    def _remember(self, keys: np.ndarray, count: np.ndarray, ids: list[np.ndarray]) -> None:
        """Keep the ids of new pieces; ``count`` says how many of ``ids``, taken together, each piece has."""
        first = len(self.ids) + np.r_[0, np.cumsum(count)[:-1]]
        self.ids = np.concatenate([self.ids, *ids])
        keys = np.concatenate([self.keys, keys])
        by_key = np.argsort(keys, kind="stable")
        self.keys = keys[by_key]
        self.first = np.concatenate([self.first, first])[by_key]
        self.count = np.concatenate([self.count, count.astype(np.int32)])[by_key]


def _has_wide_space(data: np.ndarray) -> bool:
    """Whether there is white space beyond ASCII, which may run together with spaces and needs the tokenizer's own cutting."""
    at = np.flatnonzero(np.isin(data[:-2], [0xE1, 0xE2, 0xE3]))
    three = (data[at].astype(np.int32) << 16) | (data[at + 1].astype(np.int32) << 8) | data[at + 2]
    wide = [0xE19A80, *range(0xE28080, 0xE2808B), 0xE280A8, 0xE280A9, 0xE280AF, 0xE2819F, 0xE38080]
    at = np.flatnonzero(data[:-1] == 0xC2)
    return bool(np.isin(three, wide).any() or np.isin(data[at + 1], [0x85, 0xA0]).any())


def _pieces(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where pieces start, and the end: a word with a space right before it, or white space between.

    White space before a word leaves its last character apart: a space goes to
    the word, any other stands alone.
    """
    solid = np.zeros(len(data) + 2, bool)
    solid[1:-1] = SPACED[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(solid[1:] & (edge | ~solid[:-1]))
    after = starts[~edge[starts]]  # there, white space precedes
    cut = edge | (solid[:-1] & ~solid[1:])
    cut[starts] = True
    cut[after[data[after - 1] == 32]] = False
    cut[after - 1] = True
    return np.flatnonzero(cut)


def _piece_keys(data: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    keys = [np.zeros(0, np.uint64)]
    for k in range(0, len(cuts) - 1, 1 << 15):  # small parts stay in the processor's cache
        own = cuts[k : k + (1 << 15) + 1]
        keys.append(run_hashes(_SCATTERED[data[own[0] : own[-1]]], own[:-1] - own[0], own[1:] - own[0]))
    return np.concatenate(keys)
