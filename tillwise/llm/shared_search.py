"""Ranked search of many queries at once.

Queries have terms in common. Those that stand together in several queries are
joined into shared sets, which may join again, so that all queries form one
graph: terms at the bottom, shared sets above them, queries at the top. For
each block of documents the weights of a shared set are added up once, whatever
the number of queries above it.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.llm.words import ALPHANUMERIC, word_blocks
from tillwise.sources.sinks import materialize

#: Terms that each term of a query is tried with, so that long queries take no longer a term than short ones.
TRIED = 12
#: Values of the graph's nodes for a block of documents, 8 bytes each.
BLOCK_VALUES = 4_000_000
#: Stands for a null document id, which comes first among equal scores.
_NO_ID = -(1 << 63)


@dataclass
class SharingGraph:
    """Nodes below ``n_terms`` are terms, the others sums of two earlier nodes."""

    n_terms: int
    steps: list[tuple[np.ndarray, np.ndarray]]  #: the two parts of new nodes; each step only needs those before it
    nodes: np.ndarray  #: the nodes whose sum is a query's score, query by query
    starts: np.ndarray  #: where each query's nodes start

    @property
    def size(self) -> int:
        return self.n_terms + sum(len(left) for left, _ in self.steps)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """One row for each query from ``values``, which has a row for each node and those of terms filled in."""
        at = self.n_terms
        for left, right in self.steps:
            np.add(values[left], values[right], out=values[at : at + len(left)])
            at += len(left)
        return np.add.reduceat(values[self.nodes], self.starts, axis=0)


def sharing_graph(queries: list[Iterable[int]], n_terms: int) -> SharingGraph:
    """Join the terms that most queries have in common, then what is left, until no two nodes meet in two queries.

    Every query needs a term.
    """
    queries = [set(q) for q in queries]
    steps, size = [], n_terms
    while True:
        common = Counter(node for q in queries for node in q)
        pairs: Counter[tuple[int, int]] = Counter()
        for query in queries:
            order = sorted((x for x in query if common[x] > 1), key=lambda x: (-common[x], x))
            pairs.update((a, b) for i, a in enumerate(order) for b in order[i + 1 : i + 1 + TRIED])
        joined: dict[int, tuple[int, int]] = {}
        for (a, b), n in pairs.most_common():
            if n < 2:
                break
            if a not in joined and b not in joined:
                joined[a] = joined[b] = (a, b)
        new = {pair: size + i for i, pair in enumerate(dict.fromkeys(joined.values()))}
        if not new:
            break
        for query in queries:
            for pair in {joined[x] for x in query if x in joined}:
                if query.issuperset(pair):
                    query.difference_update(pair)
                    query.add(new[pair])
        steps.append(tuple(np.array(side) for side in zip(*new, strict=True)))
        size += len(new)
    lengths = [len(q) for q in queries]
    return SharingGraph(n_terms, steps, np.array([x for q in queries for x in sorted(q)], np.int64), np.cumsum([0, *lengths[:-1]]))


def search(docs: DataFrame, queries: DataFrame, best: int = 10, query_id: str = "item_id", id_col: str = "doc_id", text_col: str = "text", queries_at_once: int = 2000) -> DataFrame:
    """The ``best`` documents of each query by a BM25-like score in whole numbers: (query id, rank, document id, score).

    Terms are runs of digits, letters and characters beyond ASCII, with A-Z as
    a-z. A term that ``df`` of ``N`` documents have weighs
    ``floor(1000 * ln((2N + 2) / (2df + 1)))``; in a document it counts by how
    often it stands there against the document's length. Equal scores are
    ordered by document id, an integer; null comes first.

    Documents without terms, null and empty ones, are never found and don't
    count; repeated rows each count. Rows of one query id are one query with
    all their terms, and queries whose terms no document has are left out.
    Tasks hold about ``queries_at_once`` queries; if there are more, the texts
    are read once for each part.
    """
    queries = queries.select(F.col(query_id).alias("query"), F.col("text").alias("text"))
    n_parts = max(1, -(-queries.count() // queries_at_once))
    kind = queries.schema["query"].dataType.simpleString()
    docs = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(_NO_ID)).alias("doc_id"), F.col(text_col).alias("text"))
    found = None
    for k in range(n_parts):
        part = _search(docs, queries.where(F.pmod(F.xxhash64("query"), F.lit(n_parts)) == k), best, kind)
        found = part if found is None else found.unionAll(part)
    order = [F.desc("score"), "doc_id"]
    # a query's best of up to a thousand tasks first, so that no task gets those of all
    group = F.floor(F.spark_partition_id() / 1000)
    found = found.withColumn("group", group).withColumn("rank", F.row_number().over(Window.partitionBy("query", "group").orderBy(*order))).where(F.col("rank") <= best)
    found = found.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*order))).where(F.col("rank") <= best)
    return found.select(F.col("query").alias(query_id), "rank", F.nullif("doc_id", F.lit(_NO_ID)).alias(id_col), "score")


def _search(docs: DataFrame, queries: DataFrame, best: int, kind: str) -> DataFrame:
    spark = docs.sparkSession
    terms_of: dict[object, set[int]] = {}
    asked = queries.toArrow().combine_chunks()  # about queries_at_once rows
    names = asked["query"].to_pylist()
    for first, block in word_blocks(asked["text"], ALPHANUMERIC):
        for i in range(len(block)):
            terms_of.setdefault(names[first + i], set()).update(block.hashes[block.first[i] : block.first[i + 1]].tolist())
    terms = np.unique(np.array([t for own in terms_of.values() for t in own], np.uint64))
    shared_terms = spark.sparkContext.broadcast(terms)
    rows = docs.mapInArrow(lambda batches: _term_counts(batches, shared_terms.value), "doc_id long, n long, terms array<int>, times array<int>")
    rows = materialize(rows, "term-counts")

    n_docs, n_words = rows.agg(F.count("*"), F.sum("n")).first()
    having = np.zeros(len(terms), np.int64)
    counted = rows.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()  # one row for each term of the queries
    having[counted["term"].to_numpy()] = counted["count"].to_numpy()
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in having.tolist()], np.int64)
    places = {q: [int(x) for x in np.searchsorted(terms, np.array(list(own), np.uint64)) if having[x]] for q, own in terms_of.items()}
    places = {q: own for q, own in places.items() if own}
    if not places:
        return spark.createDataFrame([], f"query {kind}, doc_id long, score long")
    plan = spark.sparkContext.broadcast((pa.array(list(places), asked["query"].type), sharing_graph(list(places.values()), len(terms)), weights))
    return rows.mapInArrow(lambda batches: _best(batches, *plan.value, n_docs, n_words, best), f"query {kind}, doc_id long, score long")


def _term_counts(batches: Iterator[pa.RecordBatch], terms: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Number of terms of each document that has any, and which of ``terms`` it has how often."""
    for batch in batches:
        for first, block in word_blocks(batch["text"], ALPHANUMERIC):
            n = np.diff(block.first)
            place = np.minimum(np.searchsorted(terms, block.hashes), max(0, len(terms) - 1))
            hit = terms[place] == block.hashes if len(terms) else np.zeros(len(place), bool)
            found, times = np.unique(block.text_of_word()[hit] * len(terms) + place[hit], return_counts=True)
            cuts = pa.array(np.searchsorted(found, np.arange(len(n) + 1) * len(terms)).astype(np.int32))
            lists = [pa.ListArray.from_arrays(cuts, pa.array(x.astype(np.int32))) for x in (found % max(1, len(terms)), times)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(first, len(n)), pa.array(n), *lists], ["doc_id", "n", "terms", "times"]).filter(pa.array(n > 0))


def _best(batches: Iterator[pa.RecordBatch], names: pa.Array, graph: SharingGraph, weights: np.ndarray, n_docs: int, n_words: int, best: int) -> Iterator[pa.RecordBatch]:
    """The best documents of each query among those of a partition."""
    query, doc, score = (np.zeros(0, np.int64) for _ in range(3))
    least = np.ones(len(graph.starts), np.int64)
    at_once = max(8, BLOCK_VALUES // (graph.size + len(graph.nodes)))
    for whole in batches:
        for start in range(0, whole.num_rows, at_once):
            batch = whole.slice(start, at_once)
            ids, n = batch["doc_id"].to_numpy(), batch["n"].to_numpy()
            terms, times = (batch[x].flatten().to_numpy() for x in ("terms", "times"))
            owner = np.repeat(np.arange(len(n)), batch["terms"].value_lengths().to_numpy(zero_copy_only=False))
            length = 10 + 90 * n * n_docs // n_words
            values = np.zeros((graph.size, len(n)), np.int64)
            times = times.astype(np.int64)
            values[terms, owner] = weights[terms] * (1_000_000_000 * times // (1000 * times + 8 * length[owner]))
            sums = graph.sums(values)
            new, at = np.nonzero(sums >= least[:, None])
            query, doc, score = np.r_[query, new], np.r_[doc, ids[at]], np.r_[score, sums[new, at]]
            order = np.lexsort((doc, -score, query))
            query, doc, score = query[order], doc[order], score[order]
            rank = np.arange(len(query)) - np.searchsorted(query, query)
            least[query[rank == best - 1]] = score[rank == best - 1]
            query, doc, score = (x[rank < best] for x in (query, doc, score))
    yield pa.RecordBatch.from_arrays([names.take(pa.array(query)), pa.array(doc), pa.array(score)], ["query", "doc_id", "score"])
