"""Exact quantiles, box-plot statistics and descriptive summaries.

Quantiles interpolate linearly: for sorted values x0..x(n-1), quantile p sits
at position (n-1)*p (Spark's ``percentile``). The exact forms first reduce the
rows to a histogram of distinct values per group (a partial-aggregated
shuffle), then run the weighted ``percentile`` over that histogram, so the
per-group state is bounded by the number of distinct values, not by rows. Where
values are as many as rows, such as votes, ``narrowed_quantiles`` finds them with
a fixed number of counters per round, and ``approx_quartiles`` in a single pass.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake.session import stored

QUARTILES = (0.25, 0.5, 0.75)
BOX_COLUMNS = ["n", "q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers"]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def value_histogram(df: DataFrame, by: Sequence[str], value: str | Column) -> DataFrame:
    """(by..., _v, _c): count of each distinct non-null value per group."""
    v = _col(value).cast("double")
    return (
        df.select(*by, v.alias("_v"))
        .filter(F.col("_v").isNotNull())
        .groupBy(*by, "_v")
        .agg(F.count(F.lit(1)).alias("_c"))
    )


def narrowed_quantiles(hist: DataFrame, by: Sequence[str], probabilities: Sequence[float], counters: int = 1000) -> DataFrame:
    """Exact interpolated quantiles of a ``value_histogram`` whose distinct values are too many for one task.

    Returns (by..., n, q) with the quantiles in the array ``q``. Each round cuts the range that holds a wanted rank into
    ``counters`` parts of equal width, counts the rows in each, and goes on with the part that holds the rank, until that
    has one value. So a task never holds more than the counters, and few rounds do: three for whole numbers up to a
    billion. The groups must be few, such as the types of titles; values must be finite.
    """
    spark = hist.sparkSession
    key = F.to_json(F.struct(*by)) if by else F.lit("")
    rows = stored(hist.withColumn("_key", key))
    groups = rows.groupBy("_key", *by).agg(F.sum("_c").alias("n"), F.min("_v").alias("low"), F.max("_v").alias("high")).collect()
    ranks = {(g["_key"], rank) for g in groups for p in probabilities for rank in (math.floor((g.n - 1) * p), math.ceil((g.n - 1) * p))}
    ends = {g["_key"]: (g.low, g.high) for g in groups}
    found = {(group, rank): (*ends[group], 0) for group, rank in ranks}  # the range of values, and the rows below it
    while wide := [(*search, *found[search]) for search in ranks if found[search][0] < found[search][1]]:
        searches = spark.createDataFrame(wide, "_key string, rank long, low double, high double, below long")
        part = F.least(F.floor((F.col("_v") - F.col("low")) / (F.col("high") - F.col("low")) * counters), F.lit(counters - 1))
        counted = rows.join(F.broadcast(searches), "_key").where("_v BETWEEN low AND high").groupBy("_key", "rank", "below", part.alias("part")).agg(
            F.sum("_c").alias("n"), F.min("_v").alias("low"), F.max("_v").alias("high"))
        up_to = F.col("below") + F.sum("n").over(Window.partitionBy("_key", "rank").orderBy("part"))
        for row in counted.withColumn("up_to", up_to).where("rank >= up_to - n AND rank < up_to").collect():
            found[row["_key"], row["rank"]] = (row.low, row.high, row.up_to - row.n)

    def quantile(group: str, n: int, p: float) -> float:
        place = (n - 1) * p
        low, high = (found[group, rank][0] for rank in (math.floor(place), math.ceil(place)))
        return low + (high - low) * (place - math.floor(place))

    fields = ", ".join([*(f"{hist.schema[name].name} {hist.schema[name].dataType.simpleString()}" for name in by), "n long", "q array<double>"])
    return spark.createDataFrame([(*(g[name] for name in by), g.n, [quantile(g["_key"], g.n, p) for p in probabilities]) for g in groups], fields)


def box_stats(df: DataFrame, by: Sequence[str], value: str | Column, wide: bool = False) -> DataFrame:
    """Box-plot statistics of ``value`` per group ``by`` (at least one group column).

    n, q1, median, q3, whisker_low/high (extreme values inside the fences
    q1 - 1.5*IQR and q3 + 1.5*IQR, inclusive) and n_outliers (values outside).
    Groups without any non-null value are absent. ``wide`` is for few groups
    with very many distinct values (see ``narrowed_quantiles``).
    """
    if not by:
        raise ValueError("box_stats needs at least one group column")
    hist = value_histogram(df, by, value)
    if wide:
        hist = stored(hist)
        q = narrowed_quantiles(hist, by, QUARTILES).withColumnRenamed("q", "_q")
    else:
        q = hist.groupBy(*by).agg(
            F.sum("_c").alias("n"),
            F.percentile(F.col("_v"), F.array(*[F.lit(p) for p in QUARTILES]), F.col("_c")).alias("_q"),
        )
    q = q.select(
        *by, "n",
        F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"),
    ).withColumn("_lo", F.col("q1") - F.lit(1.5) * (F.col("q3") - F.col("q1"))) \
     .withColumn("_hi", F.col("q3") + F.lit(1.5) * (F.col("q3") - F.col("q1")))
    v, c = F.col("_v"), F.col("_c")
    inside = (v >= F.col("_lo")) & (v <= F.col("_hi"))
    whiskers = hist.join(q.select(*by, "_lo", "_hi"), list(by)).groupBy(*by).agg(
        F.min(F.when(inside, v)).alias("whisker_low"),
        F.max(F.when(inside, v)).alias("whisker_high"),
        F.sum(F.when(~inside, c).otherwise(F.lit(0))).cast("bigint").alias("n_outliers"),
    )
    return q.drop("_lo", "_hi").join(whiskers, list(by)).select(*by, *BOX_COLUMNS)


def describe(df: DataFrame, value: str | Column, subsets: Sequence[tuple[str, Column]],
             label: str = "subset") -> DataFrame:
    """Count, mean, sample std, min, quartiles, max of ``value`` for several subsets in one scan.

    Each subset is (name, condition); an empty subset gives n = 0 and nulls.
    """
    v = _col(value).cast("double")
    aggs = []
    for i, (_, cond) in enumerate(subsets):
        x = F.when(cond, v)
        aggs += [
            F.count(x).alias(f"n{i}"), F.avg(x).alias(f"mean{i}"), F.stddev_samp(x).alias(f"std{i}"),
            F.min(x).alias(f"min{i}"), F.max(x).alias(f"max{i}"),
            F.percentile(x, F.array(*[F.lit(p) for p in QUARTILES])).alias(f"q{i}"),
        ]
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(name).alias(label), F.col(f"n{i}").alias("n"), F.col(f"mean{i}").alias("mean"),
            F.col(f"std{i}").alias("std"), F.col(f"min{i}").alias("min"),
            F.col(f"q{i}")[0].alias("q25"), F.col(f"q{i}")[1].alias("q50"), F.col(f"q{i}")[2].alias("q75"),
            F.col(f"max{i}").alias("max"),
        )
        for i, (name, _) in enumerate(subsets)
    ]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def median_by(df: DataFrame, by: Sequence[str], value: str | Column, name: str = "median") -> DataFrame:
    """Exact interpolated median and row count per group, over a value histogram."""
    hist = value_histogram(df, by, value)
    return hist.groupBy(*by).agg(
        F.percentile(F.col("_v"), F.lit(0.5), F.col("_c")).alias(name),
        F.sum("_c").alias("n"),
    )


def approx_quartiles(df: DataFrame, by: Sequence[str], value: str | Column, accuracy: int = 10000) -> DataFrame:
    """One-pass approximate quartiles per group with fixed memory (rank error about 1/accuracy)."""
    v = _col(value).cast("double")
    q = F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy)
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        *by, "n", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"),
    )
