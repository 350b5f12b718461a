"""Interleave documents of several sources so that every stretch of the corpus holds them at target weights.

Each source is cut into pieces of equal text size. A source of weight w must have received k pieces no sooner than the
schedule's step k/w allows and no later than step (k+1)/w requires; taking at each step the released piece with the
earliest deadline keeps every source less than one piece away from its share.

The same rule is applied twice. First it settles how many pieces each source has at the borders of long stretches,
from the exact weights, so the distance does not grow with the corpus. Then Spark tasks order the pieces within each
stretch. The two distances add up to less than two pieces, which make one block.
"""

from __future__ import annotations

import heapq
from array import array
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def block_steps(weights: dict[str | None, float], blocks: dict[str | None, int]) -> dict[str | None, array]:
    """The step of each of a source's ``blocks``: of released blocks, the earliest deadline first.

    Takes time in proportion to the number of blocks; steps at which no block is released are passed over.
    """
    sources = list(weights)
    exact = [Fraction(weights[source]) for source in sources]
    gaps = [(sum(exact) / weight).as_integer_ratio() for weight in exact]  # steps from one block to the next
    places = [array("q") for _ in sources]
    waiting = [(0, number) for number, source in enumerate(sources) if blocks[source] > 0]
    ready: list[tuple[int, int]] = []
    step = 0
    while waiting or ready:
        if not ready:
            step = max(step, waiting[0][0])
        while waiting and waiting[0][0] <= step:
            _, number = heapq.heappop(waiting)
            gap, unit = gaps[number]
            heapq.heappush(ready, (-(-(len(places[number]) + 1) * gap // unit), number))
        _, number = heapq.heappop(ready)
        own = places[number]
        own.append(step)
        step += 1
        if len(own) < blocks[sources[number]]:
            gap, unit = gaps[number]
            heapq.heappush(waiting, (len(own) * gap // unit, number))
    return dict(zip(sources, places, strict=True))


def stretch_shares(weights: list[float], pieces: list[int], length: int) -> Iterator[tuple[int, list[int], list[int]]]:
    """The stretches of a schedule of all ``pieces``: first step, and per source the pieces before it and in it.

    A stretch has up to ``length`` steps and also ends where a source does; the others then share its steps.
    """
    exact = [Fraction(weight) for weight in weights]
    ends = sorted((size / weight, size, weight) for size, weight in zip(pieces, exact, strict=True))
    total, borders = sum(pieces), set()
    over, left = 0, sum(exact)  # pieces of sources that have ended, and the weight of the others
    for end, size, weight in ends:
        step = over + end * left
        borders |= {int(step), -int(-step // 1)}
        over, left = over + size, left - weight
    over, left, ended = 0, sum(exact), 0
    first, had = 0, [0] * len(exact)
    for border in sorted({*borders, *range(length, total, length), total} - {0}):
        while (border - over) / left > ends[ended][0]:
            over, left, ended = over + ends[ended][1], left - ends[ended][2], ended + 1
        time = (border - over) / left
        due = [min(weight * time, Fraction(size)) for weight, size in zip(exact, pieces, strict=True)]
        have = [max(before, int(share)) for before, share in zip(had, due, strict=True)]
        released = sorted(((have[i] + 1) / exact[i], i) for i in range(len(exact)) if have[i] < due[i])
        for _, i in released[: border - sum(have)]:
            have[i] += 1
        yield first, had, [now - before for now, before in zip(have, had, strict=True)]
        first, had = border, have


def piece_steps(spark: SparkSession, weights: list[float], pieces: list[int], length: int = 65_536) -> DataFrame:
    """(mix_number, mix_piece, mix_step): the step of every piece of every source, each stretch ordered in a task."""

    def order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                counts = {number: count for number, count in enumerate(row["counts"]) if count}
                for number, steps in block_steps(counts, counts).items():
                    before = row["before"][number]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(steps), number, np.int32)), pa.array(np.arange(before, before + len(steps))),
                         pa.array(np.frombuffer(steps, np.int64) + row["first"])],
                        names=["mix_number", "mix_piece", "mix_step"],
                    )

    stretches = spark.createDataFrame(list(stretch_shares(weights, pieces, length)), "first long, before array<long>, counts array<long>")
    return stretches.mapInArrow(order, "mix_number int, mix_piece long, mix_step long")


def mix_sources(
    docs: DataFrame,
    weights: dict[str | None, float] | None = None,
    temperature: float = 0.5,
    block_chars: int = 100_000,
    cell_chars: int = 4_000_000,
) -> DataFrame:
    """``docs`` with (mix_block, mix_step, mix_place): sorted by step, then place, they are mixed to the weights.

    ``weights`` gives each ``source`` its target share of the text, in any unit; sources that it leaves out share
    one more part as large as its smallest. Without it a source's weight is its size to the power ``temperature``,
    which lifts small sources. Every document stays, once: when a source ends, the others share its steps. At each
    step every source is less than ``block_chars`` characters from its share, but for documents that are longer.
    Within a source the order is a fixed shuffle. ``mix_block`` numbers a source's pieces of half a block; a document
    belongs to the one in which it starts. Null and empty texts count as one character, documents without a source
    are a source of their own, and columns already named as the three new ones are replaced. What is gathered is one
    row for each source and for each 65,536 pieces.
    """
    docs = docs.drop("mix_block", "mix_step", "mix_place")
    names = docs.columns
    docs = docs.toDF(*[name if name in ("doc_id", "source", "text") else f"c{i}" for i, name in enumerate(names)])
    size = F.greatest(F.coalesce(F.length("text"), F.lit(0)), F.lit(1)).cast("long")
    sizes = {row[0]: row[1] for row in docs.groupBy("source").agg(F.sum(size)).collect()}
    if not sizes:
        return docs.toDF(*names).selectExpr("*", "0L AS mix_block", "0L AS mix_step", "0L AS mix_place")
    if weights is None:
        weights = {source: float(chars) ** temperature for source, chars in sizes.items()}
    else:
        others = [source for source in sizes if source not in weights]
        weights = {source: weight for source, weight in weights.items() if source in sizes and weight > 0}
        least = min(weights.values(), default=1.0)
        weights |= {source: least / len(others) for source in others}
        weights |= {source: least for source in sizes if source not in weights}
    spark, piece = docs.sparkSession, max(1, block_chars // 2)
    sources = spark.createDataFrame(
        [(source, number, max(1, sizes[source] // cell_chars)) for number, source in enumerate(weights)],
        "mix_source string, mix_number int, mix_cells long",
    )
    schedule = piece_steps(spark, list(weights.values()), [(sizes[source] - 1) // piece + 1 for source in weights])
    # A source's shuffle order is cut into cells of bounded size; only the cells' totals are summed over a source.
    placed = (
        docs.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("mix_source")))
        .withColumn("mix_order", F.xxhash64("doc_id", "text"))
        .withColumn("mix_cell", F.expr("pmod(mix_order, mix_cells)"))
        .withColumn("mix_size", size)
    )
    cells = placed.groupBy("mix_number", "mix_cell").agg(F.sum("mix_size").alias("chars"))
    earlier = Window.partitionBy("mix_number").orderBy("mix_cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.withColumn("mix_base", F.coalesce(F.sum("chars").over(earlier), F.lit(0)))
    # Each cell gets the steps of the pieces that it meets, so the documents themselves are shuffled only once.
    met = F.explode(F.expr(f"sequence(mix_base div {piece}L, (mix_base + chars - 1) div {piece}L)")).alias("mix_piece")
    steps = cells.select("mix_number", "mix_cell", "mix_base", met).join(schedule, ["mix_number", "mix_piece"])
    steps = steps.groupBy("mix_number", "mix_cell", "mix_base").agg(
        F.expr("transform(array_sort(collect_list(struct(mix_piece, mix_step))), x -> x.mix_step)").alias("mix_steps")
    )
    before = Window.partitionBy("mix_number", "mix_cell").orderBy("mix_order", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    started = placed.withColumn("mix_before", F.coalesce(F.sum("mix_size").over(before), F.lit(0)))
    return started.join(steps, ["mix_number", "mix_cell"]).selectExpr(
        *docs.columns,
        f"(mix_base + mix_before) div {piece}L AS mix_block",
        f"mix_steps[int((mix_base + mix_before) div {piece}L - mix_base div {piece}L)] AS mix_step",
        f"(mix_base + mix_before) % {piece}L AS mix_place",
    ).toDF(*names, "mix_block", "mix_step", "mix_place")
