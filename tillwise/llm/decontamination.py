"""Passages of benchmark items in documents, by a prefix-filtered set join.

Each item is cut into windows of consecutive words, and a window is a set of
short word shingles. A document that holds a window holds all its shingles, so
it is enough to look for the one that is rarest in the corpus: the necessary
prefix when shingles are ordered by rarity. Places where such a shingle stands
are joined with the windows it stands for. Its place within the window then
says where the window would have to start and end in the document, and the
words there are compared through a hash of the whole window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.llm.bitmap import key_bitmap, maybe_in
from tillwise.llm.words import ALPHANUMERIC, shingle_hashes, word_blocks
from tillwise.sources.sinks import materialize

#: Words of a shingle; a shorter window is one shingle.
SHINGLE = 5


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", window: int = 10) -> DataFrame:
    """What each document shares with the items of ``benchmark``.

    Returns one row for each row of ``docs``: (doc_id, text_key, n_words,
    n_hit, items). Words are runs of digits, letters and non-ASCII characters,
    with A-Z as a-z. An item's windows are all runs of ``window`` words, or all
    its words if it has fewer. ``n_hit`` counts the document's words inside any
    occurrence of a window, and ``items`` holds the ids, as sorted strings, of
    items with a window in the document. ``text_key`` is ``xxhash64`` of the text.

    Null and empty texts have no words and share nothing; the same holds for
    items. An item without an id marks words but isn't listed. Repeated rows
    give repeated results, repeated items count once. Other columns aren't read.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text"))
    windows = materialize(items.mapInArrow(_item_windows(window), "item string, whole long, length int, at int, shingle long").distinct(), "item-windows")
    lengths = sorted(r[0] for r in windows.select("length").distinct().collect())  # at most ``window`` values

    spark = docs.sparkSession
    every = spark.sparkContext.broadcast(key_bitmap(windows.select("shingle").distinct(), "shingle"))
    sizes = sorted({min(SHINGLE, x) for x in lengths})
    counts = docs.select("text").mapInArrow(_shingle_counts(every, sizes), "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    rarest = F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "shingle", "at")).alias("rarest")
    prefixes = materialize(windows.join(counts, "shingle", "left").groupBy("whole", "length").agg(rarest).select("whole", "length", "rarest.shingle", "rarest.at"), "window-prefixes")

    rare = spark.sparkContext.broadcast(key_bitmap(prefixes.select("shingle").distinct(), "shingle"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    places = "array<struct<shingle: bigint, place: int, length: int, wholes: array<bigint>>>"
    scanned = docs.mapInArrow(_places(rare, lengths), f"doc_id {kind}, text_key long, n_words long, places {places}")
    scanned = materialize(scanned.withColumn("row", F.monotonically_increasing_id()), "shingle-places")

    hits = (
        scanned.select("row", F.explode("places").alias("p"))
        .select("row", "p.*")
        .join(prefixes, ["shingle", "length"])
        .where(F.expr("wholes[at] = whole"))
        .select("row", "whole", (F.col("place") - F.col("at")).alias("start"), (F.col("place") - F.col("at") + F.col("length")).alias("end"))
    )
    hits = materialize(hits, "window-hits")
    before = Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.greatest(F.lit(0), F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(before), F.lit(0))))
    words = hits.select("row", "start", "end").distinct().withColumn("fresh", fresh).groupBy("row").agg(F.sum("fresh").alias("n_hit"))
    names = hits.select("row", "whole").distinct().join(windows.select("whole", "item").distinct(), "whole").groupBy("row").agg(F.array_sort(F.collect_set("item")).alias("items"))
    found = words.join(names, "row")
    none = F.array().cast("array<string>")
    return scanned.drop("places").join(found, "row", "left").select("doc_id", "text_key", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", none).alias("items"))


def _item_windows(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, block in word_blocks(batch["text"], ALPHANUMERIC):
                for i in range(len(block)):
                    words = block.hashes[block.first[i] : block.first[i + 1]]
                    if not len(words):
                        continue
                    length = min(window, len(words))
                    size = min(SHINGLE, length)
                    wholes, shingles = shingle_hashes(words, length), shingle_hashes(words, size)
                    at = np.tile(np.arange(length - size + 1), len(wholes))
                    first = np.repeat(np.arange(len(wholes)), length - size + 1)
                    item = pa.array([batch["item"][start + i].as_py()] * len(at), pa.string())
                    yield pa.RecordBatch.from_arrays([item, pa.array(wholes[first].view(np.int64)), pa.array(np.full(len(at), length, np.int32)), pa.array(at.astype(np.int32)), pa.array(shingles[first + at].view(np.int64))], ["item", "whole", "length", "at", "shingle"])

    return cut


def _shingle_counts(table, sizes: list[int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """How often shingles that may be in the bit table stand in the texts, summed over each batch."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros(0, np.uint64)]
            for _, block in word_blocks(batch["text"], ALPHANUMERIC):
                for size in sizes:
                    shingles, _at = block.shingles(size)
                    found.append(shingles[maybe_in(table.value, shingles)])
            values, n = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(n.astype(np.int64))], ["shingle", "n"])

    return count


def _places(table, lengths: list[int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Places of shingles that may be in the bit table, with hashes of all windows around each (0: beyond the text)."""

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, places = [], []
            for _, block in word_blocks(batch["text"], ALPHANUMERIC):
                n_words += np.diff(block.first).tolist()
                own: list[list[dict]] = [[] for _ in range(len(block))]
                text = block.text_of_word()
                for length in lengths:
                    size = min(SHINGLE, length)
                    shingles, at = block.shingles(size)
                    near = maybe_in(table.value, shingles)
                    if not near.any():
                        continue
                    wholes = shingle_hashes(block.hashes, length).view(np.int64)
                    for shingle, place in zip(shingles[near].view(np.int64).tolist(), at[near].tolist(), strict=True):
                        i = text[place]
                        low, high = block.first[i], block.first[i + 1]
                        around = [int(wholes[s]) if s >= low and s + length <= high else 0 for s in range(place, place - (length - size) - 1, -1)]
                        own[i].append({"shingle": shingle, "place": int(place - low), "length": length, "wholes": around})
                places += own
            kind = pa.list_(pa.struct([("shingle", pa.int64()), ("place", pa.int32()), ("length", pa.int32()), ("wholes", pa.list_(pa.int64()))]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_key"], pa.array(n_words, pa.int64()), pa.array(places, kind)], ["doc_id", "text_key", "n_words", "places"])

    return look
