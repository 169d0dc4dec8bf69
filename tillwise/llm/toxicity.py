"""Toxicity by the nearest labelled examples.

Texts are compared by the cosine of their TF-IDF vectors over all terms, which
are words without the endings of longer ones. Terms that tell the classes apart
weigh more. An inverted index says which
examples have a term. Terms that many have are kept apart, with their largest
weight in each block of examples: a block is only looked at if its best example
so far could still come among the nearest, so the result is exact. How far the
votes of the nearest examples can be trusted is learned from the examples
themselves, each judged by the others.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from functools import cached_property
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.samples import hashed_sample
from tillwise.llm.words import ALPHANUMERIC, mix, run_hashes, word_blocks
from tillwise.sources.sinks import materialize

#: Bytes of a word that count; inflected forms mostly share them.
TERM_BYTES = 7
#: Texts that are compared with the examples at once, and examples of a block.
TEXTS, BLOCK = 128, 512
#: Evidence, as a likelihood ratio statistic, from which a term that tells the classes apart weighs more.
EVIDENCE = 16.0
#: Share of the examples from which a term is kept apart as common.
COMMON = 0.1
#: The index is put together in 2**6 parts by the first bits of terms.
PART_BITS = 6
_RESULT = "struct<score: double, examples: array<struct<id: string, similarity: double, label: int>>>"


def text_terms(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct terms of each text, as hashes, and how often each stands in it."""
    for _, block in word_blocks(texts, ALPHANUMERIC):
        folded = np.where((block.data >= 65) & (block.data <= 90), block.data + 32, block.data).astype(np.uint64)
        ends = np.minimum(block.ends, block.starts + TERM_BYTES)
        terms, owners = run_hashes(mix(folded + np.uint64(1)), block.starts, ends), block.text_of_word()
        order = np.argsort(owners, kind="stable")
        terms, cuts = terms[order], np.searchsorted(owners[order], np.arange(len(block) + 1))
        for a, b in zip(cuts, cuts[1:], strict=False):
            yield np.unique(terms[a:b], return_counts=True)


class NearestExamples:
    """Exact nearest neighbours by cosine."""

    def __init__(self, names: list[str], labels: np.ndarray, norms: np.ndarray, parts: list[bytes], neighbours: int = 15) -> None:
        """``parts`` are packed by ``_packed_postings``, in the order of their terms."""
        self.names, self.labels, self.norms, self.parts, self.neighbours = names, labels, norms, parts, neighbours
        self.rate = float(labels.mean()) if len(labels) else 0.5
        #: factor and shift of the log odds of the votes
        self.odds = (1.0, 0.0)

    def __getstate__(self) -> dict:
        """Only what the index is made from, since every executor gets a copy."""
        return {k: self.__dict__[k] for k in ("names", "labels", "norms", "parts", "neighbours", "rate", "odds")}

    @cached_property
    def _index(self) -> tuple[np.ndarray, ...]:
        parts = [pickle.loads(pa.decompress(x[8:], int.from_bytes(x[:8]), "zstd")) for x in self.parts]
        return tuple(np.concatenate([part[k] for part in parts]) if parts else np.zeros(0, np.int64) for k in range(5))

    @property
    def terms(self) -> np.ndarray:
        return self._index[0]

    @cached_property
    def weights(self) -> np.ndarray:
        """Weight of each term, and last that of all unknown ones."""
        return np.r_[self._index[1], np.log(1 + len(self.names)) + 1]

    @cached_property
    def start(self) -> np.ndarray:
        """Where the examples with each term start in ``example``, and the end; the place after the last term has none."""
        return np.r_[0, np.cumsum(np.r_[self._index[2], 0], dtype=np.int64)]

    @property
    def example(self) -> np.ndarray:
        return self._index[3]

    @cached_property
    def weight(self) -> np.ndarray:
        """Part of each term in the vector of each example that has it."""
        weight = (1 + np.log(self._index[4])) * np.repeat(self.weights, np.diff(self.start))
        return (weight / self.norms[self.example]).astype(np.float32)

    def places(self, terms: np.ndarray) -> np.ndarray:
        """Place of each term, for unknown ones that after the last."""
        if not len(self.terms):
            return np.zeros(len(terms), np.int64)
        place = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        return np.where(self.terms[place] == terms, place, len(self.terms))

    def _scaled(self, places: np.ndarray, counts: np.ndarray) -> np.ndarray:
        weights = (1 + np.log(counts)) * self.weights[places]
        return weights / np.sqrt((weights**2).sum())

    @cached_property
    def _common(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row of each common term, or -1; their weights in all examples; and the largest weight in each block of examples."""
        found = np.flatnonzero(np.diff(self.start) > COMMON * len(self.names))
        row = np.full(len(self.terms) + 1, -1)
        row[found] = np.arange(len(found))
        n_blocks = -(-len(self.names) // BLOCK)
        matrix = np.zeros((len(found), n_blocks * BLOCK), np.float32)
        for own, place in zip(matrix, found, strict=True):
            span = slice(self.start[place], self.start[place + 1])
            own[self.example[span]] = self.weight[span]
        return row, matrix, matrix.reshape(len(found), n_blocks, BLOCK).max(axis=2)

    def nearest(self, vectors: list[tuple[np.ndarray, np.ndarray]], without: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Numbers and cosines of the nearest examples that share a term with each text, nearest first.

        Texts are given as (places, counts), and ``without`` may name an example
        for each that doesn't count. Ties go to the lower number.
        """
        row, matrix, highest = self._common
        n, width, example, weight = len(self.names), matrix.shape[1], self.example, self.weight
        common, cosines = np.zeros((len(vectors), len(matrix)), np.float32), np.zeros((len(vectors), width), np.float32)
        for i, (places, counts) in enumerate(vectors):
            own, at = self._scaled(places, counts), row[places]
            common[i, at[at >= 0]] = own[at >= 0]
            places, own = places[at < 0], own[at < 0]
            first, last = self.start[places], self.start[places + 1]
            spans = [slice(a, b) for a, b in zip(first.tolist(), last.tolist(), strict=True)]
            if spans:
                weights = np.concatenate([weight[x] for x in spans])
                weights *= np.repeat(own.astype(np.float32), last - first)
                cosines[i] = np.bincount(np.concatenate([example[x] for x in spans]), weights, width)
        if without is not None:
            cosines[np.arange(len(vectors)), without] = -2
        # common terms can only add to a cosine, so if so many blocks have an example of at least this, the nearest do too
        highest_yet = cosines.reshape(len(vectors), -1, BLOCK).max(axis=2)
        enough = highest_yet.shape[1] >= self.neighbours
        least = np.partition(highest_yet, -self.neighbours)[:, -self.neighbours] if enough else np.zeros(len(vectors))
        reach = highest_yet + common @ highest + 1e-5 >= least[:, None]
        for k in range(reach.shape[1]):
            texts, block = np.flatnonzero(reach[:, k]), slice(k * BLOCK, (k + 1) * BLOCK)
            cosines[texts, block] += common[texts] @ matrix[:, block]
        for own, bound in zip(cosines[:, :n], least, strict=True):
            near = np.flatnonzero((own >= bound) & (own > 0))
            if len(near) > self.neighbours:
                near = near[own[near] >= np.partition(own[near], -self.neighbours)[-self.neighbours]]
            near = near[np.lexsort((near, -own[near]))[: self.neighbours]]
            yield near, own[near].astype(float)

    def _votes(self, near: np.ndarray, similar: np.ndarray) -> float:
        return float(((similar * self.labels[near]).sum() + 0.5 * self.rate) / (similar.sum() + 0.5))

    def votes_of_others(self, texts: pa.Array, numbers: np.ndarray) -> np.ndarray:
        """Share of toxic votes for texts that are examples themselves, without their own vote."""
        votes = []
        for block in batched(zip(text_terms(texts), numbers, strict=True), TEXTS):
            found = self.nearest([(self.places(t), n) for (t, n), _ in block], np.array([number for _, number in block]))
            votes += [self._votes(near, similar) for near, similar in found]
        return np.array(votes, float)

    def judge(self, texts: pa.Array) -> Iterator[dict]:
        factor, shift = self.odds
        for block in batched(text_terms(texts), TEXTS):
            nothing = np.zeros(0, np.int64), np.zeros(0)
            for near, similar in self.nearest([(self.places(t), n) for t, n in block]) if self.names else [nothing] * len(block):
                score = self.rate
                if len(near) and 0 < self.rate < 1:
                    score = float(1 / (1 + np.exp(-factor * _log_odds(self._votes(near, similar)) - shift)))
                yield {"score": score, "examples": [{"id": self.names[i], "similarity": s, "label": int(self.labels[i])} for i, s in zip(near.tolist(), similar.tolist(), strict=True)]}

    def score(self, text: str | Column) -> Column:
        """Struct of a score from 0 to 1 and the examples behind it.

        Neighbours vote with their cosine as weight, and the share of toxic
        examples has half a vote. The score is the chance that a text with such
        votes is toxic if both classes are equally common. A text that shares
        no term with any example, null and empty ones too, gets the share of
        toxic examples.
        """
        kind = pa.struct([("score", pa.float64()), ("examples", pa.list_(pa.struct([("id", pa.string()), ("similarity", pa.float64()), ("label", pa.int32())])))])
        index = SparkSession.active().sparkContext.broadcast(self)
        return F.arrow_udf(lambda texts: pa.array(index.value.judge(texts), kind), _RESULT)(text)


def _log_odds(share: np.ndarray | float) -> np.ndarray | float:
    return np.log(share / (1 - share))


def fit_odds(votes: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Factor and shift of the votes' log odds that make them chances, both classes weighing the same."""
    rows = np.c_[_log_odds(votes), np.ones(len(votes))]
    weight = np.where(labels > 0, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    start = np.array([1.0, 0.0])
    found = start.copy()
    for _ in range(100):
        chance = 1 / (1 + np.exp(-rows @ found))
        slope = rows.T @ (weight * (labels - chance)) - (found - start)
        step = np.linalg.solve((rows * (weight * chance * (1 - chance))[:, None]).T @ rows + np.eye(2), slope)
        found += step / max(1.0, float(np.abs(step).max()))
        if np.abs(step).max() < 1e-9:
            break
    return float(found[0]), float(found[1])


def fit_nearest_examples(docs: DataFrame, labels: DataFrame, max_examples: int = 20_000, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> NearestExamples:
    """Index about ``max_examples`` labelled documents.

    Equal texts are one example, named by their smallest id. Null ids and labels
    are ignored; a document or text with both labels is toxic. Without any
    labelled document every text scores 0.5.
    """
    labels = labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).cast("int").alias("label")).dropna().groupBy("doc_id").agg(F.max("label").alias("label"))
    chosen = hashed_sample(labels, max_examples, "doc_id")
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "doc_id")  # at most about max_examples rows
    texts = texts.groupBy(F.xxhash64("text").alias("key")).agg(F.min(F.struct("doc_id", "text")).alias("first"), F.max("label").alias("label"))
    texts = materialize(texts.select("key", "first.*", "label"), "toxicity-examples")
    context = texts.sparkSession.sparkContext

    # examples of like length come together, since their terms weigh alike
    found = texts.select("key", F.col("doc_id").cast("string").alias("id"), "label").orderBy(F.length("text"), "doc_id").toArrow()
    toxic, keys = found["label"].to_numpy().astype(float), found["key"].to_numpy()
    n, share = len(keys), float(toxic.mean()) if len(keys) else 0.0
    by_key = np.argsort(keys)
    shared_keys = context.broadcast((keys[by_key], by_key))

    def numbers(own: pa.Array) -> np.ndarray:
        keys, by_key = shared_keys.value
        return by_key[np.searchsorted(keys, own.to_numpy())]

    def postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for (terms, times), number, label in zip(text_terms(batch["text"]), numbers(batch["key"]), batch["label"].to_numpy(), strict=True):
                entry = int(number) << 32 | np.minimum(times, (1 << 31) - 1) << 1 | int(label)
                yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(entry)], ["term", "entry"])

    rows = texts.mapInArrow(postings, "term long, entry long").repartition(1 << PART_BITS, F.shiftrightunsigned("term", 64 - PART_BITS))
    parts = rows.mapInArrow(lambda batches: _packed_postings(batches, n, share), "part int, packed binary, squares binary").toArrow().sort_by("part")
    squares = np.zeros(n)
    for own in parts["squares"]:
        squares += np.frombuffer(own.as_buffer())
    index = NearestExamples(found["id"].to_pylist(), toxic, np.sqrt(squares), parts["packed"].to_pylist())
    if 0 < share < 1:
        shared = context.broadcast(index)
        votes = F.arrow_udf(lambda text, key: pa.array(shared.value.votes_of_others(text, numbers(key))), "double")
        judged = texts.select("label", votes("text", "key").alias("votes")).toArrow()
        shared.destroy()
        index.odds = fit_odds(judged["votes"].to_numpy(), judged["label"].to_numpy().astype(float))
    return index


def _packed_postings(batches: Iterator[pa.RecordBatch], n: int, share: float) -> Iterator[pa.RecordBatch]:
    """The index of the terms of a partition, by their first bits, and what they add to the squared norm of each example."""
    rows = pa.Table.from_batches(batches, pa.schema([("term", pa.int64()), ("entry", pa.int64())]))
    terms, entries = rows["term"].to_numpy().view(np.uint64), rows["entry"].to_numpy()
    order = np.lexsort((entries, terms))
    terms, first, having = np.unique(terms[order], return_index=True, return_counts=True)
    if not len(terms):
        return
    entries = entries[order]
    example, times = (entries >> 32).astype(np.int32), (entries >> 1 & (1 << 31) - 1).astype(np.int32)
    weights = np.log((1 + n) / having) + 1
    if 0 < share < 1:
        own = np.add.reduceat(entries & 1, first) / having
        evidence = 2 * having * (own * np.log(np.maximum(own, 1e-300) / share) + (1 - own) * np.log(np.maximum(1 - own, 1e-300) / (1 - share)))
        weights *= np.sqrt(np.maximum(1, evidence / EVIDENCE))
    squares = ((1 + np.log(times)) * np.repeat(weights, having)) ** 2
    ends, part = np.r_[first, len(entries)], (terms >> np.uint64(64 - PART_BITS)).astype(np.int64)
    small = np.uint16 if n <= 1 << 16 else np.int32
    for k in np.unique(part).tolist():
        a, b = np.searchsorted(part, [k, k + 1])
        span = slice(ends[a], ends[b])
        packed = pickle.dumps((terms[a:b], weights[a:b], having[a:b].astype(np.int32), example[span].astype(small), times[span]), 5)
        packed = len(packed).to_bytes(8) + pa.compress(packed, "zstd", asbytes=True)
        yield pa.RecordBatch.from_arrays([pa.array([k], pa.int32()), pa.array([packed]), pa.array([np.bincount(example[span], squares[span], n).tobytes()])], ["part", "packed", "squares"])
