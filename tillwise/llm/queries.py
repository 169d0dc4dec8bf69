"""The corpus operators applied to whole tables of a folder: one function per report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tillwise.llm.collocations import collocations
from tillwise.llm.curve_packing import pack_along_curve
from tillwise.llm.decontamination import benchmark_overlap
from tillwise.llm.licenses import license_notices
from tillwise.llm.line_rules import line_rules
from tillwise.llm.main_text import fit_main_text, main_text
from tillwise.llm.near_duplicates import near_duplicates
from tillwise.llm.positive_unlabelled import fit_quality
from tillwise.llm.samples import remainder
from tillwise.llm.sequence_files import read_sequences, write_sequences
from tillwise.llm.shared_search import search
from tillwise.llm.tokens import read_tokenizer
from tillwise.llm.toxicity import fit_nearest_examples
from tillwise.llm.word_trie import text_of_ids, token_ids
from tillwise.sources.sinks import scratch_path

#: Documents scored at least this for quality are kept; those scored at least this for toxicity are not.
QUALITY_LIMIT, TOXICITY_LIMIT = 0.3, 0.7


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate component of every document, on shingles of four words.

    ``component_id`` is the smallest document id of the component, and
    ``kept`` marks the document that has it.
    """
    found = near_duplicates(_table(spark, root, "documents"), shingle_words=4, min_similarity=0.8)
    return found.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that stand in ten-word passages of benchmark items, with a digest of the items' ids."""
    found = benchmark_overlap(_table(spark, root, "documents"), _table(spark, root, "benchmark"), window=10)
    n_items, digest = F.size("items").cast("long"), F.sha2(F.concat_ws(",", "items"), 256)
    return found.select("doc_id", "n_words", "n_hit", n_items.alias("n_items"), digest.alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def document_line_rules(spark: SparkSession, root: str) -> DataFrame:
    """Rule counts of every document and whether it is kept, with a source as the host."""
    found = line_rules(_table(spark, root, "documents"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_frequent_words")


def token_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and checksums of every document, read back from sequence files that this report writes."""
    files = write_sequences(_table(spark, root, "documents"), scratch_path(spark, "sequences"), read_tokenizer(), end_id=2)
    return read_sequences(spark, files)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Pieces of all documents in packed sequences of at most 2048 tokens, with a checksum of each piece's ids."""
    return packed_pieces(_table(spark, root, "documents"))


def packed_pieces(docs: DataFrame) -> DataFrame:
    """The report of ``packed_documents`` for a table of documents."""
    pieces = pack_along_curve(docs, read_tokenizer(), length=2048, end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document; a fifth of them, by id, is held out from fitting."""
    docs, labels = _table(spark, root, "documents"), _table(spark, root, "labels")
    model = fit_quality(docs.where(remainder("doc_id", 5) != 0), labels.where(remainder("doc_id", 5) != 0))
    scored = docs.select("doc_id", (remainder("doc_id", 5) == 0).alias("held_out"), model.score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= QUALITY_LIMIT).cast("int"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document; a third of them, by id, is held out from fitting."""
    docs, labels = _table(spark, root, "documents"), _table(spark, root, "labels")
    index = fit_nearest_examples(docs.where(remainder("doc_id", 3) != 1), labels.where(remainder("doc_id", 3) != 1))
    scored = docs.select("doc_id", (remainder("doc_id", 3) == 1).alias("held_out"), index.score("text")["score"].alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXICITY_LIMIT).cast("int"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License labels of every document.

    Counts and places are those of exact phrases, ``base_labels`` their labels;
    ``labels`` adds those of notices with small errors, and ``score`` is the
    share of letters that agree in the best match.
    """
    found = license_notices(_table(spark, root, "documents"))
    places, exact, fuzzy = F.col("phrases.first_word"), F.col("phrases.label"), F.col("notices.label")
    agreement = F.array_max(F.transform("notices", lambda x: 1 - x["errors"] / F.greatest(F.length(x["text"]), x["errors"], F.lit(1))))
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"),
        F.concat_ws(",", F.array_sort(F.array_distinct(exact))).alias("base_labels"),
        F.concat_ws(",", F.array_sort(F.array_union(exact, fuzzy))).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(agreement, F.lit(0.0))).alias("score"),
    )


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page and its number of characters."""
    pages = _table(spark, root, "pages")
    found = pages.select("page_id", "url", main_text(fit_main_text(pages), "html").alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def document_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text that they decode to."""
    tokenizer = read_tokenizer()
    encoded = _table(spark, root, "documents").select("doc_id", token_ids("text", tokenizer).alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(text_of_ids("ids", tokenizer), 256).alias("decoded_sha256"),
    )


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(_table(spark, root, "documents"), _table(spark, root, "benchmark"), best=10)


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 strongest phrases of each language, with the counts behind their scores."""
    return collocations(_table(spark, root, "documents"), min_count=100, max_words=5, best=2000)
