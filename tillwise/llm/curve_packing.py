"""Packing of documents into training sequences along a space-filling curve.

A document's words are hashed to signs in a few dimensions, and their scaled
sums are its coordinates, so documents with many words in common lie close
together. Cells of that space are numbered along a Hilbert curve, whose
neighbours are neighbours in space too. Documents are sorted by that number in
ranges and then fill sequence after sequence.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.samples import hashed_sample
from tillwise.llm.tokens import text_encoder
from tillwise.llm.words import word_blocks

#: Dimensions of the space, and bits of each coordinate.
DIMENSIONS, BITS = 4, 8
#: Rows that set the bounds of the ranges; more would only even out the ranges.
BOUND_ROWS = 20_000


def hilbert_numbers(cells: np.ndarray) -> np.ndarray:
    """Place along the Hilbert curve of cells given by BITS-bit coordinates (rows of DIMENSIONS columns).

    From the highest bit down, the orthant's position is undone by exchanging
    or inverting the lower bits of a coordinate with the first one; the Gray
    code that remains counts along the curve.
    """
    x = cells.T.astype(np.uint32).copy()
    top = np.uint32(1 << (BITS - 1))
    bit = top
    while bit > 1:
        lower = np.uint32(bit - 1)
        for i in range(DIMENSIONS):
            inverted = (x[i] & bit) > 0
            exchanged = np.where(inverted, 0, (x[0] ^ x[i]) & lower).astype(np.uint32)
            x[0] ^= np.where(inverted, lower, exchanged)
            x[i] ^= exchanged
        bit >>= np.uint32(1)
    for i in range(1, DIMENSIONS):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    bit = top
    while bit > 1:
        flip ^= np.where(x[-1] & bit, np.uint32(bit - 1), 0).astype(np.uint32)
        bit >>= np.uint32(1)
    x ^= flip
    number = np.zeros(x.shape[1], np.int64)
    for b in range(BITS - 1, -1, -1):
        for i in range(DIMENSIONS):
            number = (number << 1) | ((x[i] >> np.uint32(b)) & 1)
    return number


def curve_keys(texts: pa.Array) -> pa.Array:
    """Hilbert number of each text. A text without words lies in the middle of the space."""
    numbers = [np.zeros(0, np.int64)]
    for _, block in word_blocks(texts):
        sums = np.empty((len(block), DIMENSIONS))
        for d in range(DIMENSIONS):
            signs = ((block.hashes >> np.uint64(7 + 11 * d)) & np.uint64(1)).astype(np.int64) * 2 - 1
            sums[:, d] = np.diff(np.r_[0, np.cumsum(signs)][block.first])
        scaled = sums / np.sqrt(np.maximum(1, np.diff(block.first)))[:, None]
        numbers.append(hilbert_numbers(np.minimum((1 << BITS) - 1, (1 << BITS) / (1 + np.exp(-scaled))).astype(np.int64)))
    return pa.array(np.concatenate(numbers))


def _place(bounds: np.ndarray) -> Callable[..., Column]:
    """Key and range of a text: its number on the curve leads, a hash of 30 bits breaks ties."""

    def place(texts: pa.Array, ties: pa.Array) -> pa.Array:
        keys = (curve_keys(texts).to_numpy() << 30) + ties.to_numpy()
        return pa.StructArray.from_arrays([pa.array(keys), pa.array(np.searchsorted(bounds, keys, "right").astype(np.int32))], ["key", "range"])

    return F.arrow_udf(place, "struct<key: long, range: int>")


def pack_along_curve(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Sequences of at most ``length`` tokens from neighbouring documents.

    Returns one row for each piece of a document: (doc_id, start, length, ids,
    doc_tokens, sequence_id, offset), where ``ids`` are little-endian unsigned
    32-bit integers, ``start`` is the piece's place in its document and
    ``offset`` its place in the sequence. A document is its text's ids and
    ``end_id``; every id lies in one piece. The tokens left at the end of a
    range go to sequences whose lengths are powers of two, so none needs padding.

    A null or empty text is its end id alone. Repeated rows are packed again
    each time. Copies share a place on the curve, yet a hash of id and text
    parts them over ranges. Other columns aren't read; no rows give no pieces.
    """
    if length & (length - 1):
        raise ValueError("length must be a power of two")
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    n_ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tie = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 34)
    sample = hashed_sample(docs, BOUND_ROWS, "doc_id", "text").select(_place(np.zeros(0, np.int64))("text", tie)["key"].alias("key"))
    keys = np.sort(sample.toArrow()["key"].to_numpy())
    bounds = keys[np.arange(1, n_ranges) * len(keys) // n_ranges] if len(keys) else keys
    placed = docs.select("*", _place(bounds)("text", tie).alias("place"))
    ranged = placed.repartitionById(n_ranges, F.col("place.range")).sortWithinPartitions("place.key").select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    definition = spark.sparkContext.broadcast(tokenizer)
    return ranged.mapInArrow(_packer(definition, length, end_id), f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def _packer(definition, length: int, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(definition.value)
        sequence = TaskContext.get().partitionId() << 33
        filled = 0
        held: list[tuple] = []  # pieces of the sequence that isn't full yet: document, start, ids, tokens of the document

        def rows(pieces: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
            doc, start, ids, tokens, own, offset = zip(*pieces, strict=True)
            return pa.RecordBatch.from_arrays([pa.array(doc, kind), pa.array(start, pa.int64()), pa.array([len(x) for x in ids], pa.int64()), pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary()), pa.array(tokens, pa.int64()), pa.array(own, pa.int64()), pa.array(offset, pa.int64())], names)

        def placed(pieces: list[tuple], number: int) -> list[tuple]:
            offsets = np.r_[0, np.cumsum([len(p[2]) for p in pieces])].tolist()
            return [(*p, number, o) for p, o in zip(pieces, offsets, strict=False)]

        kind = pa.null()
        for batch in batches:
            kind = batch["doc_id"].type
            for first_doc, ids, first in encoder.encode(batch["text"]):
                docs = batch["doc_id"].slice(first_doc, len(first) - 1).to_pylist()
                ids = np.insert(ids, first[1:], end_id)
                done: list[tuple] = []
                for k, doc in enumerate(docs):
                    low, high = int(first[k]) + k, int(first[k + 1]) + k + 1
                    at = low
                    while at < high:
                        take = min(length - filled, high - at)
                        held.append((doc, at - low, ids[at : at + take], high - low))
                        at += take
                        filled += take
                        if filled == length:
                            done += placed(held, sequence)
                            held, filled, sequence = [], 0, sequence + 1
                if done:
                    yield rows(done, kind)
        done = []
        while filled:
            size = 1 << (filled.bit_length() - 1)
            own, room = [], size
            while room:
                doc, start, ids, tokens = held.pop(0)
                own.append((doc, start, ids[:room], tokens))
                if len(ids) > room:
                    held.insert(0, (doc, start + room, ids[room:], tokens))
                room -= len(own[-1][2])
            done += placed(own, sequence)
            filled -= size
            sequence += 1
        if done:
            yield rows(done, kind)

    return pack
