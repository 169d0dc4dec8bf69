"""Keeping or dropping the documents that an operator has named."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_documents(docs: DataFrame, chosen: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows of ``docs`` whose id and text are in ``chosen`` (doc_id, text_key), one of those that have both in common.

    Columns stay as they are, whatever their names. Null ids and texts match null ones.
    """
    key = "text_key"
    while key in docs.columns:
        key += "_"
    keyed = docs.withColumn(key, F.xxhash64(text_col))
    return keyed.join(_renamed(chosen), _same(keyed, id_col, key), "left_semi").dropDuplicates([id_col, key]).drop(key)


def drop_documents(docs: DataFrame, chosen: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows of ``docs`` whose id and text are not in ``chosen`` (doc_id, text_key)."""
    chosen = _renamed(chosen)
    return docs.join(chosen, docs[id_col].eqNullSafe(chosen["chosen document"]) & (F.xxhash64(docs[text_col]) == chosen["chosen text"]), "left_anti")


def _renamed(chosen: DataFrame) -> DataFrame:
    return chosen.select(F.col("doc_id").alias("chosen document"), F.col("text_key").alias("chosen text")).distinct()


def _same(docs: DataFrame, id_col: str, key: str) -> F.Column:
    return docs[id_col].eqNullSafe(F.col("chosen document")) & (docs[key] == F.col("chosen text"))
