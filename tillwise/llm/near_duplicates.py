"""Near-duplicate documents by b-bit MinHash.

A document is its set of word shingles. Sets that are equal are one node from
the start, so exact copies cost nothing later. Of every node's minima under
many hash functions, groups of whole minima form band keys that find
candidates, and only the low bits of each are kept, packed as bit planes. The
share of equal low bits, corrected for chance agreement, estimates the
similarity of two candidates by counting bits. What the estimate lets through
is confirmed on the full shingle sets.

Within a band key or a cluster of candidates, rows are compared in blocks of
fixed size and each block reports a spanning forest of the links it finds,
never all pairs: components need no more.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.bitmap import key_bitmap, maybe_in
from tillwise.llm.components import connected_components
from tillwise.llm.words import word_blocks
from tillwise.sources.sinks import materialize

#: Minima of a set, and how many of them make a band key.
MINIMA, BAND = 128, 4
#: Low bits kept of each minimum.
LOW_BITS = 4
#: Rows of a group that are compared with each other at once, at most twice as many.
COMPARED = 512
#: Standard deviations that an estimate may fall short of the least similarity.
DEVIATIONS = 4.5


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, min_similarity: float = 0.8) -> DataFrame:
    """Component of near duplicates for every row of ``docs``.

    Returns (doc_id, text_key, n_shingles, component_id, component_key). Words
    are separated by ASCII white space, with A-Z as a-z; a text of fewer words
    than a shingle is one shingle. Two documents are linked if their sets'
    Jaccard similarity is at least ``min_similarity``, and ``component_id`` is
    the smallest id among documents that links reach. ``text_key`` is
    ``xxhash64`` of the text; ``component_key`` is that of the member which
    gives the component its id, the smallest if several do.

    Null and empty texts have no shingles and are linked with nothing. Repeated
    rows give repeated results; a null id counts as larger than all others.
    Other columns of ``docs`` are not read. An empty table gives no rows.
    """
    if MINIMA / BAND * min_similarity**BAND < 12:
        raise ValueError(f"{MINIMA} minima find no pairs of similarity {min_similarity} reliably")
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_key"))
    signed = materialize(docs.mapInArrow(_signer(shingle_words), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_key long, n_shingles long, node long, bands array<long>, planes array<long>"), "signatures")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key"))
    nodes = materialize(signed.where("n_shingles > 0").groupBy("node").agg(first.alias("first"), F.first("bands").alias("bands"), F.first("planes").alias("planes")), "nodes")

    clusters = materialize(connected_components(_estimated_links(nodes, min_similarity)), "clusters")
    links = _confirmed_links(docs, clusters, shingle_words, min_similarity)
    components = connected_components(links)
    names = components.join(nodes.select("node", "first"), "node").groupBy("component").agg(F.min("first").alias("named"))
    linked = components.join(names, "component").select("node", "named")
    named = nodes.select("node", "first").join(linked, "node", "left").select("node", F.coalesce("named", "first").alias("named"))
    own = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    return signed.drop("bands", "planes").join(named, "node", "left").withColumn("named", F.coalesce("named", own)).select("doc_id", "text_key", "n_shingles", F.col("named.doc_id").alias("component_id"), F.col("named.text_key").alias("component_key"))


def _signer(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        random = np.random.default_rng(20)
        factor = random.integers(0, 1 << 32, (MINIMA, 1), np.uint32) | np.uint32(1)
        shift = random.integers(0, 1 << 32, (MINIMA, 1), np.uint32)
        for batch in batches:
            sizes, nodes, bands, planes = [], [], [], []
            for shingles in _shingle_sets(batch["text"], size):
                sizes.append(len(shingles))
                nodes.append(_node(shingles))
                low = np.full(MINIMA, 0xFFFFFFFF, np.uint32)
                values = shingles.astype(np.uint32)
                for k in range(0, len(values), 4096):
                    np.minimum(low, (values[k : k + 4096] * factor + shift).min(axis=1), out=low)
                bands.append(_band_keys(low))
                planes.append(_bit_planes(low))
            lists = [pa.FixedSizeListArray.from_arrays(pa.array(np.concatenate(x).view(np.int64) if x else np.zeros(0, np.int64)), n).cast(pa.list_(pa.int64())) for x, n in ((bands, MINIMA // BAND), (planes, LOW_BITS * MINIMA // 64))]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_key"], pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), *lists], ["doc_id", "text_key", "n_shingles", "node", "bands", "planes"])

    return sign


def _shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingles of each text."""
    for _, block in word_blocks(texts):
        hashes, at = block.shingles(size)
        first = np.searchsorted(at, block.first)
        for i in range(len(block)):
            if first[i] < first[i + 1]:
                yield np.unique(hashes[first[i] : first[i + 1]])
            else:
                words = block.hashes[block.first[i] : block.first[i + 1]]
                yield _whole(words) if len(words) else np.zeros(0, np.uint64)


def _whole(words: np.ndarray) -> np.ndarray:
    """The one shingle of a text that is shorter than a shingle."""
    value = len(words)
    for word in words.tolist():
        value = (value * 0x9E3779B97F4A7C15 + word + 1) % (1 << 64)
    return np.array([value], np.uint64)


def _node(shingles: np.ndarray) -> int:
    """A 63-bit name for a set of shingles."""
    odd = (shingles ^ (shingles >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return int((odd ^ (odd >> np.uint64(32))).sum(dtype=np.uint64)) >> 1


def _band_keys(low: np.ndarray) -> np.ndarray:
    keys = np.arange(1, MINIMA // BAND + 1, dtype=np.uint64)
    for k in range(BAND):
        keys = (keys ^ low[k::BAND]) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(31)
    return keys


def _bit_planes(low: np.ndarray) -> np.ndarray:
    """Low bits of the scattered minima; bit k of all minima lie together."""
    low = (low ^ (low >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    low ^= low >> np.uint32(13)
    return np.concatenate([np.packbits((low >> np.uint32(k)) & np.uint32(1)).view(np.uint64) for k in range(LOW_BITS)])


def estimated_similarity(planes: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Similarity of sets by the low bits of their minima, corrected for equal bits by chance."""
    words = MINIMA // 64
    differ = np.zeros((len(planes), len(others), words), np.uint64)
    for k in range(0, planes.shape[1], words):
        differ |= planes[:, None, k : k + words] ^ others[None, :, k : k + words]
    equal = 1 - np.bitwise_count(differ).sum(axis=2, dtype=np.int64) / MINIMA
    chance = 0.5**LOW_BITS
    return (equal - chance) / (1 - chance)


def _estimated_links(nodes: DataFrame, least: float) -> DataFrame:
    """Links between nodes that share a band key and whose estimate allows ``least``."""
    chance = 0.5**LOW_BITS
    equal = least + (1 - least) * chance
    bound = least - DEVIATIONS * math.sqrt(equal * (1 - equal) / MINIMA) / (1 - chance)

    def alike(_: np.ndarray, planes: np.ndarray, __: np.ndarray) -> np.ndarray:
        planes = planes.view(np.uint64).reshape(-1, LOW_BITS * MINIMA // 64)
        return estimated_similarity(planes, planes) >= bound

    keys = nodes.select(F.explode("bands").alias("grp"), "node")
    shared = materialize(keys.groupBy("grp").agg(F.count("*").alias("n")).where("n > 1"), "shared-keys")
    rows = keys.join(shared, "grp").join(nodes.select("node", F.col("planes").alias("payload")), "node")
    return materialize(_linked(rows, alike), "estimated-links")


def _confirmed_links(docs: DataFrame, clusters: DataFrame, size: int, least: float) -> DataFrame:
    """Links within clusters whose full shingle sets are at least ``least`` similar."""
    percent = round(least * 100)

    def alike(_: np.ndarray, shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
        sizes = np.diff(first)
        both = _intersections(shingles.view(np.uint64), first)
        return 100 * both >= percent * (sizes[:, None] + sizes[None, :] - both)

    table = docs.sparkSession.sparkContext.broadcast(key_bitmap(clusters.select(F.shiftleft("node", 1).alias("node")), "node"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            nodes, found = [], []
            for shingles in _shingle_sets(batch["text"], size):
                if len(shingles) and (node := _node(shingles)) not in seen and maybe_in(table.value, np.array([node << 1], np.uint64))[0]:
                    nodes.append(node)
                    found.append(shingles.view(np.int64))
                    if len(seen) < 1_000_000:  # repeats beyond, and those of other partitions, are dropped below
                        seen.add(node)
            first = np.cumsum([0, *map(len, found)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.ListArray.from_arrays(pa.array(first), pa.array(np.concatenate(found) if found else np.zeros(0, np.int64)))], ["node", "payload"])

    full = docs.select("text").mapInArrow(sets, "node long, payload array<long>").dropDuplicates(["node"])
    sizes = clusters.groupBy("component").agg(F.count("*").alias("n"))
    wanted = clusters.join(sizes, "component").select("node", F.col("component").alias("grp"), "n")
    return materialize(_linked(full.join(wanted, "node"), alike), "links")


def _intersections(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sizes of the intersections of all pairs of sets ``values[first[i]:first[i + 1]]``."""
    n = len(first) - 1
    if n == 2:
        common = len(np.intersect1d(values[: first[1]], values[first[1] :], assume_unique=True))
        return np.array([[first[1], common], [common, first[2] - first[1]]])
    owner = np.repeat(np.arange(n), np.diff(first))
    order = np.argsort(values, kind="stable")
    place = np.cumsum(np.r_[0, np.diff(values[order].view(np.int64)) != 0])
    total = np.zeros((n, n), np.float32)
    cuts = np.searchsorted(place, np.arange(0, place[-1] + 2049, 2048))
    for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
        holds = np.zeros((n, 2048), np.float32)
        holds[owner[order[a:b]], place[a:b] - 2048 * k] = 1
        total += holds @ holds.T
    return total.astype(np.int64)


def _linked(rows: DataFrame, alike: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """Links (a, b) that join what ``alike`` finds linked within groups.

    ``rows`` has grp, n (rows of the group), node and payload (array of long).
    A group over COMPARED rows is split by a hash of the node, and each two
    parts meet in one comparison, so none needs more memory than that.
    """
    parts = F.ceil(F.col("n") / COMPARED)
    rows = (
        rows.withColumn("part", F.pmod(F.xxhash64("node"), parts))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
        .select("grp", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "node", "payload")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for nodes, values, first in _runs(batches):
            if len(nodes) > 1:
                a, b = _forest(alike(nodes, values, first))
                if len(a):
                    yield pa.RecordBatch.from_arrays([pa.array(nodes[a]), pa.array(nodes[b])], ["a", "b"])

    return rows.repartition("grp", "low", "high").sortWithinPartitions("grp", "low", "high").mapInArrow(compare, "a long, b long").distinct()


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Nodes, payloads and payload offsets of each run of equal (grp, low, high)."""
    held: list[pa.RecordBatch] = []
    last = None

    def joined() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        lists = [x["payload"] for x in held]
        sizes = np.concatenate([x.value_lengths().to_numpy(zero_copy_only=False) for x in lists])
        return np.concatenate([x["node"].to_numpy() for x in held]), np.concatenate([x.flatten().to_numpy() for x in lists]), np.r_[0, np.cumsum(sizes)]

    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch[k].to_numpy() for k in ("grp", "low", "high")])
        cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:], strict=False):
            if held and last != (key := tuple(keys[:, a])):
                yield joined()
                held = []
            last = tuple(keys[:, a])
            held.append(batch.slice(a, b - a))
    if held:
        yield joined()


def _forest(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A link from each row to the first row of its component, for the components of a matrix of links."""
    n = len(linked)
    if n == 2:
        return (np.array([1]), np.array([0])) if linked[0, 1] else (np.zeros(0, int), np.zeros(0, int))
    root = np.full(n, -1)
    for i in range(n):
        if root[i] < 0:
            root[i] = i
            new = np.array([i])
            while len(new):
                new = np.flatnonzero(linked[new].any(axis=0) & (root < 0))
                root[new] = i
    rest = np.flatnonzero(root != np.arange(n))
    return rest, root[rest]
