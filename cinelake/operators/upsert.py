"""Keyed upsert: the newest version of each key wins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first by ``order`` (put the newest first)."""
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def keyed_upsert(current: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Rows of ``current`` whose key has no update, plus every update row.

    ``updates`` must hold one row per key; it replaces the matching row in all
    columns (nulls included). Applying the same updates again gives the same
    table, so the operation is idempotent.
    """
    cols = current.columns
    old = current.select(F.col(key).alias("_old_key"), F.struct(*cols).alias("_old"))
    new = updates.select(F.col(key).alias("_new_key"), F.struct(*cols).alias("_new"))
    joined = old.join(new, F.col("_old_key") == F.col("_new_key"), "full_outer")
    return joined.select(F.coalesce("_new", "_old").alias("_row")).select("_row.*")
