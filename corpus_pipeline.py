"""Makes training sequences from a table of web documents.

``run(spark, folder)`` takes the documents of a folder of tables through all
stages. Each stage gets what the one before it kept, reread from Parquet, so a
lost executor costs at most the work of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.decontamination import benchmark_overlap
from tillwise.llm.near_duplicates import near_duplicates
from tillwise.llm.positive_unlabelled import fit_quality
from tillwise.llm.queries import QUALITY_LIMIT, TOXICITY_LIMIT, packed_pieces
from tillwise.llm.selection import drop_documents, keep_documents
from tillwise.llm.toxicity import fit_nearest_examples
from tillwise.sources.sinks import materialize


def good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(model.score("text") >= QUALITY_LIMIT)


def civil_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that aren't toxic by their nearest labelled examples."""
    index = fit_nearest_examples(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(index.score("text")["score"] < TOXICITY_LIMIT)


def distinct_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id."""
    groups = near_duplicates(docs, shingle_words=5, min_similarity=0.8)
    first = F.col("doc_id").eqNullSafe(F.col("component_id")) & (F.col("text_key") == F.col("component_key"))
    return keep_documents(docs, groups.where(first))


def unseen_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without any passage of a benchmark item."""
    shared = benchmark_overlap(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return drop_documents(docs, shared.where("n_hit > 0"))


def packed_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of the documents in packed training sequences."""
    return packed_pieces(docs)


STAGES = [
    ("quality", good_text),
    ("toxicity", civil_text),
    ("near duplicates", distinct_text),
    ("decontamination", unseen_text),
    ("packing", packed_text),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; returns the pieces of packed sequences."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
