"""Bounded samples for fitting models, and the fold that is held out from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PARTS = 1 << 40


def hashed_sample(rows: DataFrame, about: int, *columns: str) -> DataFrame:
    """About ``about`` rows, or all if there are fewer, chosen by a hash of ``columns``: the same rows each time."""
    n = rows.count()
    return rows if n <= about else rows.where(F.pmod(F.xxhash64(F.lit("sample"), *columns), F.lit(_PARTS)) < _PARTS * about // n)


def remainder(id_col: str, folds: int) -> Column:
    """Fold of a document: crc32 of its id as text, modulo ``folds``; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % folds
