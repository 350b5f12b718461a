"""Counts, shares and histograms.

Totals for shares come from a scalar subquery (``DataFrame.scalar()``): Spark
runs it as its own small job and inlines the value, so no cross join and no
window without ``partitionBy`` funnels rows into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def counts(df: DataFrame, keys: Sequence[str | Column], n: str = "n") -> DataFrame:
    """Rows per key combination; rows with a null key are left out."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    cond = None
    for c in cols:
        cond = c.isNotNull() if cond is None else cond & c.isNotNull()
    src = df.filter(cond) if cond is not None else df
    return src.groupBy(*cols).agg(F.count(F.lit(1)).alias(n))


def with_share(df: DataFrame, n: str = "n", share: str = "share", within: Sequence[str] | None = None,
               total: Column | None = None) -> DataFrame:
    """Add ``share = n / total``.

    ``within`` computes the total per group with a partitioned window (the
    input is already aggregated, one row per key). Without it the total is the
    sum over all rows, or ``total`` when the denominator is something else.
    """
    if within:
        denom = F.sum(n).over(Window.partitionBy(*within))
    elif total is not None:
        denom = total
    else:
        denom = df.agg(F.sum(n)).scalar()
    return df.withColumn(share, F.col(n).cast("double") / denom)


def histogram(df: DataFrame, bin_expr: Column, bin_name: str, by: Sequence[str] = (), n: str = "n") -> DataFrame:
    """Rows per (bin, *by); rows whose bin is null are left out."""
    return counts(df.withColumn(bin_name, bin_expr), [bin_name, *by], n)

