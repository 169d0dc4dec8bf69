"""Table sinks and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def write_table(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    partition_by: Sequence[str] | None = None,
    order_by: Sequence[str] | None = None,
) -> None:
    """Overwrite ``path`` with ``df``.

    ``order_by`` gives files a defined row order (range-partitioned sort, no
    single-task collect); ``partition_by`` lays out directories for partition
    pruning. CSV output carries a header and ISO dates.
    """
    out = df.orderBy(*order_by) if order_by else df
    w = out.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    if fmt == "csv":
        w = w.option("header", True).option("dateFormat", "yyyy-MM-dd")
    w.format(fmt).save(path)


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    A session without one (a local test) gets a fresh folder, which becomes
    the context's checkpoint folder so that ``DataFrame.checkpoint`` works.
    """
    path = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = tempfile.mkdtemp(prefix="tillwise-ckpt-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing path under the checkpoint folder for an intermediate table."""
    return f"{checkpoint_dir(spark).rstrip('/')}/tillwise-{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage of a table that several later plans reuse: they
    read the written files (with column pruning and filter pushdown) instead
    of re-running its shuffles, and a lost executor costs a re-read rather
    than a recomputation of everything upstream.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
