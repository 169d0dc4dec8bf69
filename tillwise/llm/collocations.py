"""Collocations: phrases whose words stand together far more often than by chance.

Phrases grow by one word at a time. A phrase can only be frequent if it begins
and ends with a frequent phrase that is one word shorter, so the shorter ones go
to every task as a double-array trie. All positions of a block of texts move
through the trie at once, word by word; where two neighbouring positions both
arrive, the longer phrase is a candidate and is counted. Counts of all tasks
are then summed. Only candidates that stand in some text are counted, since all
that could be put together from shorter phrases would be many times as many.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.llm.words import WordBlock, mix, text_bytes, word_blocks
from tillwise.sources.sinks import materialize

_BYTES = np.arange(256)
#: No phrase goes beyond ``. , ; : ! ?`` or a line's end.
BREAKS = np.isin(_BYTES, [*b".,;:!?", 10, 11, 12, 13])
IN_WORD = ~(BREAKS | np.isin(_BYTES, [9, 32]))
#: Words of text whose counts are put together before they leave a task.
COUNTED_WORDS = 3_000_000
_ROOT, _NOWHERE, _FREE = 0, 1, -1


class PhraseTrie:
    """Phrases of equally many words as a double array.

    The state of a phrase is ``base`` of its beginning's state plus the code of
    its last word; ``check`` of it names the beginning's state, so a word that
    doesn't continue the phrase is told apart by one look.
    """

    def __init__(self, phrases: np.ndarray) -> None:
        """``phrases`` has one row of word keys for each phrase."""
        self.length = phrases.shape[1]
        self.words, codes = np.unique(phrases, return_inverse=True)
        codes = codes.reshape(phrases.shape) + 1
        order = np.lexsort(codes.T[::-1])
        codes, n = codes[order], len(self.words)
        # codes from the state "nowhere" lead to places up to n + 1, which stay free
        self.base, self.check = np.zeros(2 * n + 4, np.int32), np.full(2 * n + 4, _FREE, np.int32)
        self._low = n + 2
        state = np.full(len(codes), _ROOT)
        new = np.zeros(len(codes), bool)
        new[:1] = True
        for code in codes.T:
            new[1:] |= code[1:] != code[:-1]
            first = np.flatnonzero(new)
            self._place(state[first], code[first])
            state = self.base[state] + code
        #: row of the phrase that ends in each state
        self.phrase = np.full(len(self.check), -1, np.int32)
        self.phrase[state] = order

    def _place(self, parents: np.ndarray, codes: np.ndarray) -> None:
        """Find room for the words that continue each parent; both arrays are sorted by parent."""
        cuts = np.r_[np.flatnonzero(np.r_[True, parents[1:] != parents[:-1]][: len(parents)]), len(parents)]
        for k in np.argsort(-np.diff(cuts), kind="stable").tolist():
            own = codes[cuts[k] : cuts[k + 1]]
            self.base[parents[cuts[k]]] = base = self._room(own)
            self.check[base + own] = parents[cuts[k]]

    def _room(self, codes: np.ndarray, window: int = 2048) -> int:
        at, need = self._low, int(codes[-1] - codes[0]) + len(self.words) + 2
        while True:
            if at + window + need > len(self.check):
                more = len(self.check) + window + need
                self.base = np.r_[self.base, np.zeros(more, np.int32)]
                self.check = np.r_[self.check, np.full(more, _FREE, np.int32)]
            free = np.flatnonzero(self.check[at : at + window] == _FREE) + at
            if at == self._low and len(free) < window // 20:
                self._low += window
            fits = free
            for step in (codes[1:] - codes[0]).tolist():
                fits = fits[self.check[fits + step] == _FREE]
                if not len(fits):
                    break
            if len(fits):
                return int(fits[0] - codes[0])
            at += window

    def find(self, words: np.ndarray) -> np.ndarray:
        """Row of the phrase that starts at each word, or -1; the last places have too few words left."""
        code = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        code = np.where(self.words[code] == words, code + 1, 0)
        n = len(words) - self.length + 1
        state = np.full(max(0, n), _ROOT)
        for depth in range(self.length if n > 0 else 0):
            following = self.base[state] + code[depth : depth + n]
            state = np.where(self.check[following] == state, following, _NOWHERE)
        return np.r_[self.phrase[state], np.full(len(words) - len(state), -1)]


def collocations(docs: DataFrame, min_count: int = 100, max_words: int = 5, best: int | None = 2000, text_col: str = "text", lang_col: str = "lang", trie_phrases: int = 500_000) -> DataFrame:
    """The ``best`` phrases of each language, or all: (lang, rank, phrase, a, l, r, n, score).

    Words are parted by spaces and tabs, with A-Z as a-z. A phrase has two to
    ``max_words`` words within a piece of text between ``. , ; : ! ?`` or line
    ends and stands there at least ``min_count`` times (``a``), overlaps
    included. Cut in two, its parts stand ``l`` and ``r`` times among the ``n``
    words of the language, and ``1000 * a * n / (l * r)``, rounded down, says
    how much more often they meet than by chance. The cut with the lowest
    score counts, the first of equal ones. A phrase that never stands outside
    one longer phrase is left out. Equal scores are ordered by ``a``, then phrase.

    A null language is ``und``. Null and empty texts have no words, repeated
    rows count each time, and an empty table gives no rows. Words and phrases
    are told apart by 64-bit hashes. A task holds at most ``trie_phrases``
    shorter phrases; if there are more, the texts are read once for each part.
    """
    docs = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    counts = docs.mapInArrow(_word_counts, "lang string, key long, word string, n long").groupBy("lang", "key", "word").agg(F.sum("n").alias("n"))
    frequent = F.col("n") >= min_count  # the others are only needed as a sum
    counts = counts.groupBy("lang", *(F.when(frequent, F.col(x)).alias(x) for x in ("key", "word"))).agg(F.sum("n").alias("n"))
    counts = materialize(counts, "word-counts")
    totals = counts.groupBy("lang").agg(F.sum("n").alias("n"))
    words = counts.dropna(subset=["key"])

    levels = [words.select("lang", F.col("key").alias("id"), F.col("word").alias("phrase"), F.array("key").alias("keys"), F.col("n").alias("a"))]
    last_words = words.select(F.col("key").alias("last"), "word")
    for size in range(2, max_words + 1):
        found = _longer(docs, levels[-1], trie_phrases)
        if found is None:
            break
        found = found.where(F.col("a") >= min_count).join(levels[-1].drop("a").withColumnRenamed("id", "beginning"), "beginning").join(last_words, "last")
        levels.append(materialize(found.select("lang", F.xxhash64("beginning", "last").alias("id"), F.concat_ws(" ", "phrase", "word").alias("phrase"), F.concat("keys", F.array("last")).alias("keys"), "a"), f"phrases-{size}"))
    return _ranked(_scored(levels, totals), best)


def _longer(docs: DataFrame, known: DataFrame, trie_phrases: int) -> DataFrame | None:
    """Counts of phrases that begin with a known one and have one word more: (beginning, last, a)."""
    n_parts = -(-known.count() // trie_phrases)
    parts = []
    for k in range(n_parts):
        part = known.where(F.pmod(F.xxhash64("id"), F.lit(n_parts)) == k).select("id", "keys").toArrow().combine_chunks()  # about trie_phrases rows
        if part.num_rows:
            ids, keys = part["id"].to_numpy(), part["keys"].combine_chunks().flatten().to_numpy().view(np.uint64)
            shared = docs.sparkSession.sparkContext.broadcast((PhraseTrie(keys.reshape(len(ids), -1)), ids))
            parts.append(docs.mapInArrow(lambda batches, s=shared: _phrase_counts(batches, *s.value, n_parts == 1), "beginning long, last long, a long"))
    if not parts:
        return None
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionAll(part)
    return rows.groupBy("beginning", "last").agg(F.sum("a").alias("a"))


def _keyed_words(batch: pa.RecordBatch) -> Iterator[tuple[WordBlock, np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks with each word's key, which depends on its language, its piece and the row of its text."""
    langs = batch["lang"].dictionary_encode()
    data, offsets = text_bytes(langs.dictionary)
    salt = np.array([hash_bytes(data[a:b]) for a, b in zip(offsets, offsets[1:], strict=False)], np.uint64)[langs.indices.to_numpy()]
    for first, block in word_blocks(batch["text"], IN_WORD):
        row = first + block.text_of_word()
        piece = np.cumsum(BREAKS[block.data])[block.starts] + row if len(row) else row
        yield block, mix(block.hashes + salt[row]), piece, row


def hash_bytes(data: np.ndarray) -> int:
    """64-bit hash of a short run of bytes."""
    return int.from_bytes(data.tobytes(), "big") * 0x9E3779B97F4A7C15 % ((1 << 64) - 59)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, words, rows, times = [np.zeros(0, np.uint64)], [], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for block, key, _, row in _keyed_words(batch):
            key, first, n = np.unique(key, return_index=True, return_counts=True)
            keys.append(key)
            rows.append(row[first])
            times.append(n)
            text = block.data.tobytes().lower()
            words += [text[a:b] for a, b in zip(block.starts[first].tolist(), block.ends[first].tolist(), strict=True)]
        keys, first, place = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
        n = np.bincount(place, np.concatenate(times), len(keys)).astype(np.int64)
        langs = batch["lang"].take(pa.array(np.concatenate(rows)[first]))
        yield pa.RecordBatch.from_arrays([langs, pa.array(keys.view(np.int64)), pa.array([words[i] for i in first.tolist()], pa.binary()).cast(pa.string()), pa.array(n)], ["lang", "key", "word", "n"])


def _phrase_counts(batches: Iterator[pa.RecordBatch], trie: PhraseTrie, ids: np.ndarray, whole: bool) -> Iterator[pa.RecordBatch]:
    """Counts of candidates; if the trie is ``whole``, they must end with a known phrase too."""
    begun: list[np.ndarray] = []
    last: list[np.ndarray] = []

    def counted() -> pa.RecordBatch:
        start, word = np.concatenate([np.zeros(0, np.int32), *begun]), np.concatenate([np.zeros(0, np.uint64), *last])
        _, first, n = np.unique(mix(word + start.astype(np.uint64)), return_index=True, return_counts=True)
        begun.clear()
        last.clear()
        return pa.RecordBatch.from_arrays([pa.array(ids[start[first]]), pa.array(word[first].view(np.int64)), pa.array(n)], ["beginning", "last", "a"])

    waiting = 0
    for batch in batches:
        for _, key, piece, _ in _keyed_words(batch):
            n = len(key) - trie.length
            if n <= 0:
                continue
            found = trie.find(key)
            candidate = (found[:n] >= 0) & (piece[:n] == piece[trie.length :])
            if whole:
                candidate &= found[1 : n + 1] >= 0
            at = np.flatnonzero(candidate)
            begun.append(found[at])
            last.append(key[at + trie.length])
            waiting += len(at)
            if waiting > COUNTED_WORDS:
                yield counted()
                waiting = 0
    yield counted()


def _scored(levels: list[DataFrame], totals: DataFrame) -> DataFrame:
    """All phrases of two words or more with the score of their best-explained cut, without those that only stand in a longer one."""
    known = levels[0].select("lang", "phrase", "a")
    if len(levels) == 1:
        return known.where("false").join(totals, "lang").select("lang", "phrase", "a", F.lit(0).cast("long").alias("l"), F.lit(0).cast("long").alias("r"), "n", F.lit(0).cast("long").alias("score"))
    phrases = levels[1].select("lang", "phrase", "a")
    for level in levels[2:]:
        phrases = phrases.unionAll(level.select("lang", "phrase", "a"))
    known = known.unionAll(phrases)
    size = F.size(F.split("phrase", " "))

    inner = phrases.where(size > 2).select("lang", F.explode(F.array(_words(1, size - 1), _words(2, size - 1))).alias("phrase"), "a")
    inner = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    phrases = phrases.join(inner, ["lang", "phrase"], "left").where("longer is null or longer < a").drop("longer")

    cuts = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), size - 1)))
    cuts = cuts.withColumns({"left": _words(1, F.col("cut")), "right": _words(F.col("cut") + 1, size - F.col("cut"))})
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(side), F.col("a").alias(count)), ["lang", side])
    cuts = cuts.join(F.broadcast(totals), "lang")  # one row for each language
    exact = F.arrow_udf(_scores, "long")
    lowest = F.min(F.struct(exact("a", "n", "l", "r").alias("score"), "cut", "l", "r", "n")).alias("lowest")
    return cuts.groupBy("lang", "phrase", "a").agg(lowest).select("lang", "phrase", "a", "lowest.l", "lowest.r", "lowest.n", "lowest.score")


def _words(first: Column | int, count: Column) -> Column:
    return F.concat_ws(" ", F.slice(F.split("phrase", " "), first, count))


def _scores(a: pa.Array, n: pa.Array, left: pa.Array, right: pa.Array) -> pa.Array:
    """Python's integers, since the products may pass 64 bits."""
    return pa.array([1000 * w * x // (y * z) for w, x, y, z in zip(*(c.to_pylist() for c in (a, n, left, right)), strict=True)], pa.int64())


def _ranked(scored: DataFrame, best: int | None) -> DataFrame:
    order = [F.desc("score"), F.desc("a"), "phrase"]
    if best is not None:  # first among a part of the phrases, so that no task gets all of a language
        scored = materialize(scored, "phrase-scores")
        n_parts = isqrt(scored.count() // best) + 1
        part = F.pmod(F.xxhash64("phrase"), F.lit(n_parts))
        scored = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("rank") <= best)
    ranked = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    if best is not None:
        ranked = ranked.where(F.col("rank") <= best)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
