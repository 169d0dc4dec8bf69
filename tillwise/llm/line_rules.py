"""Quality rules on documents and on lines that many documents of a host repeat.

Lines are compared by a hash of their words, so spacing and the case of A-Z
don't matter. For every host, the library counts in how many different
documents a line stands. Lines in more than a share of the host's documents are
boilerplate, and so are long passages that even a few repeat. A document that is
little else is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.words import mix, run_hashes, word_blocks
from tillwise.sources.sinks import materialize

#: Characters that count as symbols.
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_NO_BREAK = np.arange(256) != 10
#: Words of a window that counts as repeated if found twice in a text.
WINDOW = 8
#: Words from which a line is too long to be the same by chance.
LONG = 50


def line_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source", max_documents: int = 10, max_share: float = 0.02, min_left: float = 0.2, min_words: int = 20, max_repeated: int = 30) -> DataFrame:
    """Counts and a verdict for every row of ``docs``.

    Returns (doc_id, text_key, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, n_frequent_words, base_failed, kept). Words are separated
    by ASCII white space. ``n_frequent_words`` are words in lines that stand in
    more than ``max_documents`` documents of the same host and, if shorter than
    LONG words, in more than ``max_share`` of them; equal texts count as one
    document, so copies alone make no line frequent. ``base_failed`` is true for under
    ``min_words`` words or over ``max_repeated`` percent of words in repeated
    windows. A document is kept if it passes these rules and at least
    ``min_left`` of its words lie outside frequent lines.

    Null and empty texts have no words and aren't kept. Rows without a host
    share one. Repeated rows give repeated results; other columns aren't read.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_key"), F.xxhash64(host_col).alias("host"), F.col(text_col).alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    counts = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    rows = docs.mapInArrow(_measure, f"doc_id {kind}, text_key long, host long, {counts}, lines array<struct<line: bigint, words: int, length: int>>")
    rows = materialize(rows.withColumn("row", F.monotonically_increasing_id()), "line-counts")

    lines = rows.select("row", "host", "text_key", F.inline("lines"))
    repeated = lines.groupBy("host", "line").agg(F.count("*").alias("n")).where(F.col("n") > max_documents).drop("n")
    # equal texts count once, which only matters for lines that many rows hold
    frequent = lines.join(repeated, ["host", "line"]).select("host", "line", "length", "text_key").distinct().groupBy("host", "line", "length").agg(F.count("*").alias("n")).where(F.col("n") > max_documents)
    texts = rows.select("host", "text_key").distinct().groupBy("host").agg(F.count("*").alias("texts"))
    frequent = frequent.join(texts, "host").where((F.col("length") >= LONG) | (F.col("n") > max_share * F.col("texts"))).select("host", "line")
    frequent = materialize(frequent, "frequent-lines")
    removed = lines.join(frequent, ["host", "line"]).groupBy("row").agg(F.sum("words").alias("n_frequent_words"))

    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    left = F.col("n_words") - F.col("n_frequent_words") >= min_left * F.col("n_words")
    return (
        rows.drop("lines", "host")
        .join(removed, "row", "left")
        .withColumn("n_frequent_words", F.coalesce("n_frequent_words", F.lit(0)))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & left)
        .drop("row")
    )


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts: list[list[np.ndarray]] = [[] for _ in range(5)]
        sizes, lines, words, lengths = [], [], [], []
        exact = word_blocks(batch["text"], keep_case=True)
        folded = word_blocks(batch["text"])
        broken = word_blocks(batch["text"], _NO_BREAK, keep_case=True)
        for (_, block), (_, low), (_, line) in zip(exact, folded, broken, strict=True):
            n = len(block)
            chars = np.r_[0, np.cumsum((block.data & 0xC0) != 0x80)]
            text = block.text_of_word()
            parts[0].append(np.diff(block.first))
            parts[1].append(np.bincount(text, chars[block.ends] - chars[block.starts], n))
            parts[2].append(np.diff(np.r_[0, np.cumsum(SYMBOLS[block.data])][block.offsets]))
            # words of each line; a line without any is no line
            low_words, high_words = np.searchsorted(block.starts, line.starts), np.searchsorted(block.starts, line.ends)
            real = high_words > low_words
            owner = line.text_of_word()[real]
            _, again = np.unique(mix(line.hashes[real] + owner.astype(np.uint64)), return_index=True)
            parts[3].append(np.bincount(owner, minlength=n) - np.bincount(owner[again], minlength=n))
            parts[4].append(np.bincount(text[_in_repeats(block)], minlength=n))
            low_words, high_words = low_words[real], high_words[real]
            keys = run_hashes(low.hashes, low_words, high_words)
            _, first, place = np.unique(mix(keys + owner.astype(np.uint64)), return_index=True, return_inverse=True)
            total = np.bincount(place, high_words - low_words)
            order = np.argsort(owner[first], kind="stable")
            sizes.append(np.bincount(owner[first], minlength=n))
            lines.append(keys[first][order].view(np.int64))
            words.append(total[order].astype(np.int32))
            lengths.append((high_words - low_words)[first][order].astype(np.int32))
        if not sizes:
            continue
        held = pa.StructArray.from_arrays([pa.array(np.concatenate(x)) for x in (lines, words, lengths)], ["line", "words", "length"])
        held = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(np.concatenate(sizes))].astype(np.int32)), held)
        counts = [pa.array(np.concatenate(p).astype(np.int64)) for p in parts]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_key"], batch["host"], *counts, held], ["doc_id", "text_key", "host", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "lines"])


def _in_repeats(block) -> np.ndarray:
    """Whether each word lies in a window of WINDOW words that its text has more than once."""
    hashes, at = block.shingles(WINDOW)
    own = mix(hashes + block.text_of_word()[at].astype(np.uint64))
    _, place, n = np.unique(own, return_inverse=True, return_counts=True)
    at = at[n[place] > 1]
    steps = np.zeros(len(block.hashes) + 1, np.int64)
    np.add.at(steps, at, 1)
    np.add.at(steps, at + WINDOW, -1)
    return np.cumsum(steps[:-1]) > 0
