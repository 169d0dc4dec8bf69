"""Byte-pair encoding of a text's distinct words along a trie, and decoding.

Every beginning of a word has one encoding, and that is the encoding of a
shorter beginning plus one last token. So the last token is all that a trie's
node needs. Words are visited in order, which walks their trie depth first:
what a word shares with the one before is kept, and only its own letters are
worked out. A word's tokens are then read off backwards.
"""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Iterable
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from tillwise.llm.tokens import TextEncoder

#: Pairs of tokens whose meeting a process remembers.
REMEMBERED_PAIRS = 250_000
#: More than the code of any letter in which byte-level vocabularies are written.
LETTERS = 512


class MergeTable:
    """Encodes words by the merges of a byte-level vocabulary."""

    def __init__(self, definition: str) -> None:
        model = json.loads(definition)["model"]
        self.vocab: dict[str, int] = model["vocab"]
        size = max(self.vocab.values()) + 1
        #: when a token was merged, and from what; single letters come before all merges
        self.made, self.parts, self.length = [-1] * size, [(0, 0)] * size, [1] * size
        self.merges: dict[tuple[int, int], int] = {}
        for when, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair, token = (self.vocab[left], self.vocab[right]), self.vocab[left + right]
            if self.made[token] >= 0:
                raise ValueError(f"{left + right!r} is merged in two ways, which leaves its encoding open")
            self.merges[pair], self.made[token], self.parts[token], self.length[token] = when, when, pair, len(left + right)
        self._spell()
        self._met: dict[tuple[int, int], bool] = {}

    def _spell(self) -> None:
        """Link the beginnings of tokens, so that the longest token that a text ends with is known letter by letter."""
        self.onward: dict[int, int] = {}  #: from a beginning's number * LETTERS + a letter to the longer beginning
        own, letters = [-1], [(0, 0)]
        for token, i in self.vocab.items():
            at = 0
            for letter in map(ord, token):
                step = at * LETTERS + letter
                if step not in self.onward:
                    self.onward[step] = len(own)
                    own.append(-1)
                    letters.append((at, letter))
                at = self.onward[step]
            own[at] = i
        #: the longest beginning that another one ends with, and the longest token that it ends with
        self.rest, self.longest, self.shorter = [0] * len(own), [-1] * len(own), [-1] * len(self.made)
        depth = [0] * len(own)
        for at in range(1, len(own)):
            depth[at] = depth[letters[at][0]] + 1
        for at in sorted(range(1, len(own)), key=depth.__getitem__):
            before, letter = letters[at]
            self.rest[at] = self.follow(self.rest[before], letter) if before else 0
            shorter = self.longest[self.rest[at]]
            self.longest[at] = shorter if own[at] < 0 else own[at]
            if own[at] >= 0:
                self.shorter[own[at]] = shorter

    def follow(self, at: int, letter: int) -> int:
        """The longest beginning of a token that a text ends with after one more letter."""
        while (found := self.onward.get(at * LETTERS + letter)) is None:
            if not at:
                return 0
            at = self.rest[at]
        return found

    def meet(self, left: int, right: int) -> bool:
        """Whether two tokens stay as they are when a text that consists of both is encoded.

        Merges are undone from the last to the first. The tokens then at the
        border must not have had a merge that was due before one of them went
        into a larger token; of equal merges the one further left comes first.
        """
        due = len(self.merges)
        while self.merges.get((left, right), due) >= due:
            if self.made[left] > self.made[right]:
                due, left = self.made[left], self.parts[left][1]
            elif self.made[right] >= 0:
                due, right = self.made[right] + 1, self.parts[right][0]
            else:
                return True
        return False

    def encode(self, words: Iterable[str]) -> dict[str, list[int]]:
        """Tokens of each distinct word."""
        onward, length, met = self.onward, self.length, self._met
        found: dict[str, list[int]] = {}
        last, place = [0], [0]  # for each beginning of the word at hand: its last token, and the token's beginning that it ends with
        before = ""
        for word in sorted(set(words)):
            shared = 0
            for a, b in zip(before, word, strict=False):
                if a != b:
                    break
                shared += 1
            del last[shared + 1 :], place[shared + 1 :]
            at = place[shared]
            for end, letter in enumerate(map(ord, word[shared:]), shared + 1):
                at = onward.get(at * LETTERS + letter) or self.follow(at, letter)
                place.append(at)
                token = self.longest[at]
                while (size := length[token]) < end:
                    pair = last[end - size], token
                    fits = met.get(pair)
                    if fits is None:
                        fits = met[pair] = self.meet(*pair)
                    if fits:
                        break
                    token = self.shorter[token]
                last.append(token)
            tokens, end = [], len(word)
            while end:
                tokens.append(last[end])
                end -= length[last[end]]
            tokens.reverse()
            found[word] = tokens
            before = word
        if len(met) > REMEMBERED_PAIRS:
            met.clear()
        return found


class TrieEncoder(TextEncoder):
    """Cuts texts into words as their tokenizer does, and encodes new ones along a trie."""

    def __init__(self, definition: str) -> None:
        super().__init__(definition)
        self.table = MergeTable(definition)
        self.added_ids = {x: self.tokenizer.token_to_id(x) for x in self.added}
        self.cut = re.compile("(" + "|".join(map(re.escape, self.added)) + ")") if self.added else None

    def _words(self, text: str) -> list[str]:
        return [word for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def _encode_pieces(self, pieces: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and how many each piece has."""
        tokens = self.table.encode(chain.from_iterable(pieces))
        found = [list(chain.from_iterable([tokens[word] for word in piece])) for piece in pieces]
        return np.array(list(chain.from_iterable(found)), self.dtype), np.array([len(x) for x in found], np.int64)

    def _whole_texts(self, texts: list[str]) -> list[np.ndarray]:
        sections = [self.cut.split(text) if self.cut else [text] for text in texts]
        ids, count = self._encode_pieces([self._words(x) for own in sections for x in own[::2]])
        ids = iter(np.split(ids, np.cumsum(count)[:-1]))
        found = []
        for own in sections:
            parts = [next(ids) if k % 2 == 0 else np.array([self.added_ids[x]], self.dtype) for k, x in enumerate(own)]
            found.append(np.concatenate(parts))
        return found

    def _learn(self, data: np.ndarray, cuts: np.ndarray, keys: np.ndarray, sample: np.ndarray) -> None:
        raw = data.tobytes()
        ids, count = self._encode_pieces([self._words(raw[a:b].decode()) for a, b in zip(cuts[sample].tolist(), cuts[sample + 1].tolist(), strict=True)])
        self._remember(keys, count, [ids])


@functools.lru_cache(maxsize=1)
def _encoder(definition: str) -> TrieEncoder:
    """The encoder of this process; it keeps what it has met from task to task."""
    return TrieEncoder(definition)


@functools.lru_cache(maxsize=1)
def _token_bytes(definition: str) -> list[bytes]:
    """Bytes of each token. Byte-level vocabularies write printable bytes as themselves, others in order from U+0100."""
    letters = sorted(ByteLevel.alphabet())
    own = {ord(x): x for x in letters if ord(x) < 256}
    byte_of = {x: b for b, x in own.items()} | dict(zip([x for x in letters if ord(x) >= 256], [b for b in range(256) if b not in own], strict=True))
    model = json.loads(definition)
    tokens = model["model"]["vocab"] | {x["content"]: x["id"] for x in model["added_tokens"]}
    found = [b""] * (max(tokens.values()) + 1)
    for token, i in tokens.items():
        found[i] = bytes(byte_of[x] for x in token) if all(x in byte_of for x in token) else token.encode()
    return found


def token_ids(text: str | Column, definition: str) -> Column:
    """Token ids of each text, as the tokenizer's ``encode`` gives them with ``add_special_tokens=False``.

    ``definition`` is the content of a tokenizer's file with a byte-level BPE
    vocabulary. Strings of special tokens become those tokens. Null and empty
    texts have no ids.
    """

    def encode(texts: pa.Array) -> pa.Array:
        lengths, ids = [np.zeros(1, np.int64)], [np.zeros(0, np.int32)]
        for _, own, cuts in _encoder(definition).encode(texts):
            ids.append(own.astype(np.int32))
            lengths.append(np.diff(cuts))
        return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(lengths)).astype(np.int32)), pa.array(np.concatenate(ids)))

    return F.arrow_udf(encode, "array<int>")(text)


def text_of_ids(ids: str | Column, definition: str) -> Column:
    """Text of each list of token ids, as the tokenizer's ``decode`` gives it with ``skip_special_tokens=False``.

    Bytes that aren't UTF-8, as in a cut list, become U+FFFD; unknown ids and
    null lists give no text.
    """

    def decode(lists: pa.Array) -> pa.Array:
        tokens = _token_bytes(definition)
        n = len(tokens)
        return pa.array([b"".join([tokens[i] for i in own.tolist() if 0 <= i < n]).decode("utf-8", "replace") for own in _lists(lists)], pa.string())

    return F.arrow_udf(decode, "string")(ids)


def _lists(lists: pa.Array) -> Iterable[np.ndarray]:
    values, cuts = lists.values.fill_null(-1).to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
    return (values[a:b] for a, b in zip(cuts, cuts[1:], strict=False))
