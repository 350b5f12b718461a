"""Top-n, per-group top-n and rank numbering.

Every ordering passed in must end with a unique tie-breaker so results do not
depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake.session import checkpoint_dir


def top_rows(df: DataFrame, order: Sequence[Column], n: int | None, rank: str = "rank") -> DataFrame:
    """The first ``n`` rows by ``order`` numbered 1..n in ``rank``; ``n=None`` ranks all rows.

    With a bound, ``orderBy().limit()`` becomes a TakeOrderedAndProject: each
    task keeps its own best n and only those reach the final merge, so the
    single numbering task sees at most n rows.
    """
    if n is None:
        return global_rank(df, order, rank)
    top = df.orderBy(*order).limit(int(n))
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def top_per_group(df: DataFrame, by: Sequence[str], order: Sequence[Column], n: int,
                  rank: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group by ``order``, numbered in ``rank``.

    Spark plans this as a partial WindowGroupLimit before the shuffle and a
    final one after it, so even a group holding a third of all rows ships at
    most n rows per map task.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) <= F.lit(int(n)))


def global_rank(df: DataFrame, order: Sequence[Column], rank: str = "rank") -> DataFrame:
    """Number all rows 1.. by ``order`` without moving them into one task.

    Rows are range-partitioned and sorted within partitions; each row's number
    is its position inside its partition plus the row count of all earlier
    partitions (a table with one row per partition). The partitioned rows are
    stored in the session's checkpoint folder first: planned twice, rows and
    counts could be cut at different boundaries and would not fit together.
    """
    checkpoint_dir(df.sparkSession)
    sorted_ = df.repartitionByRange(*order).sortWithinPartitions(*order)
    numbered = sorted_.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id() - (F.col("_pid").cast("long") * F.lit(1 << 33))
    ).checkpoint()
    sizes = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_size").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)),
    ).select("_pid", "_offset")
    return (
        numbered.join(F.broadcast(offsets), "_pid")
        .withColumn(rank, (F.col("_offset") + F.col("_pos") + F.lit(1)).cast("long"))
        .drop("_pid", "_pos", "_offset")
    )


def rank_small(df: DataFrame, order: Sequence[Column], rank: str) -> DataFrame:
    """Number the rows of a small, already aggregated frame (one row per category).

    Only for frames bounded by a category domain (types, genres, top-k lists);
    an unpartitioned window gathers its input into one task.
    """
    return df.withColumn(rank, F.row_number().over(Window.orderBy(*order)))
