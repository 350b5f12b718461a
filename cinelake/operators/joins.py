"""Joins with explicit size bounds and hot-key handling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """``broadcast(df)`` when it holds at most ``max_rows`` rows, else ``df`` unchanged.

    The check reads at most ``max_rows + 1`` rows, so it is cheap whatever the
    table size; a table above the bound is joined by an ordinary shuffle join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def lookup(df: DataFrame, code_col: str, dim: DataFrame, out_col: str, max_rows: int = 10_000) -> DataFrame:
    """Add ``out_col`` = name of ``code_col`` in the (code, name) table ``dim``, else the code itself."""
    names = dim.select(F.col("code").alias("_code"), F.col("name").alias("_name"))
    names = bounded_broadcast(names, max_rows)
    return (
        df.join(names, F.col(code_col) == F.col("_code"), "left")
        .withColumn(out_col, F.coalesce(F.col("_name"), F.col(code_col)))
        .drop("_code", "_name")
    )


def hot_key_join(big: DataFrame, small: DataFrame, key: str | list[str], hot_share: float = 0.01,
                 how: str = "inner") -> DataFrame:
    """Equi-join of a skewed fact table with a dimension that is unique on ``key``.

    Keys holding at least ``hot_share`` of ``big``'s rows (at most
    ``1 / hot_share`` of them, so the set is bounded) are split off: their
    dimension rows are broadcast and joined map-side, so a hot key never
    lands in a single shuffle partition. All other keys take an ordinary
    shuffle join. ``how`` is ``inner`` or ``left``; the result has the rows of
    the plain join, once each.
    """
    keys = [key] if isinstance(key, str) else list(key)
    key_rows = big.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    total = key_rows.agg(F.sum("_rows")).scalar()
    hot = key_rows.filter(F.col("_rows") >= total * F.lit(hot_share)).select(*keys)
    hot_dim = small.join(F.broadcast(hot), keys, "left_semi")
    # An inner join with the hot dimension rows already keeps hot keys only; a left join
    # must first be cut to the hot keys so cold rows are not emitted twice.
    hot_big = big if how == "inner" else big.join(F.broadcast(hot), keys, "left_semi")
    hot_part = hot_big.join(F.broadcast(hot_dim), keys, how)
    cold_part = big.join(F.broadcast(hot), keys, "left_anti").join(small, keys, how)
    return hot_part.unionByName(cold_part)
