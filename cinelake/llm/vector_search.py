"""Exact search for the vectors of largest inner product, with two cover trees.

Queries and data are indexed alike: a tree node holds vectors within a radius of its centre, and its children cover
them with smaller radii. The inner product of any pair from two nodes is bounded by their centres and radii, so a
pair of nodes is skipped if the bound is below the worst result that any of its queries has so far.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.llm.common import map_columns

LEAF_SIZE = 64
# Children's radii are at most this share of their parent's.
SHRINK = 0.7
# So many queries are compared with so many vectors at once.
PIECE = 512, 2_048


@dataclass
class Node:
    """A stretch ``start:end`` of the tree's order, all within ``radius`` of ``centre``."""

    centre: np.ndarray
    radius: float
    start: int
    end: int
    children: list[Node] = field(default_factory=list)


def cover_tree(vectors: np.ndarray) -> tuple[Node, np.ndarray]:
    """The root over all rows of ``vectors``, and the order of rows in which each node is one stretch."""
    order = np.arange(len(vectors))

    def build(start: int, end: int, centre: np.ndarray) -> Node:
        own = vectors[order[start:end]]
        away = np.sqrt(((own - centre) ** 2).sum(1))
        node = Node(centre, float(away.max()), start, end)
        if end - start <= LEAF_SIZE or node.radius == 0:
            return node
        # The point farthest from all centres so far becomes the next one, until every point is close to some centre.
        nearest, centres = np.zeros(end - start, np.int64), [centre]
        while away.max() > SHRINK * node.radius:
            centres.append(own[int(away.argmax())])
            distance = np.sqrt(((own - centres[-1]) ** 2).sum(1))
            closer = distance < away
            nearest[closer], away[closer] = len(centres) - 1, distance[closer]
            if len(centres) > (end - start) // 8:  # points too far apart for inner nodes to pay
                return node
        sorted_rows = np.argsort(nearest, kind="stable")
        order[start:end] = order[start:end][sorted_rows]
        edges = start + np.searchsorted(nearest[sorted_rows], np.arange(len(centres) + 1))
        for i, one in enumerate(centres):
            if edges[i] < edges[i + 1]:
                node.children.append(build(int(edges[i]), int(edges[i + 1]), one))
        return node

    return build(0, len(vectors), vectors.mean(0)), order


def best_matches(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, data: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query_id, vec_id, score) of each query's ``k`` largest inner products, of equal ones the smaller vec_id."""
    # Beyond this size sums of products may not be exact as floating-point numbers.
    exact = float(np.abs(queries).max()) * float(np.abs(data).max()) * data.shape[1] < 2**52
    query_root, query_order = cover_tree(queries.astype(float))
    data_root, data_order = cover_tree(data.astype(float))
    kind = float if exact else object
    queries, query_ids = queries[query_order].astype(kind), query_ids[query_order]
    data, ids = data[data_order].astype(kind), ids[data_order]
    none = -np.inf if exact else -(2**200)
    scores = np.full((len(queries), k), none, kind)
    found = np.full((len(queries), k), np.iinfo(np.int64).max)

    def bound(q: Node, d: Node) -> float:
        most = float(q.centre @ d.centre) + q.radius * float(np.linalg.norm(d.centre))
        most += d.radius * float(np.linalg.norm(q.centre)) + q.radius * d.radius
        return most + 1e-9 * abs(most) + 1e-6

    def compare(q: Node, d: Node) -> None:
        """Nodes can be as large as the whole input, so their products are made for a piece of each at a time."""
        for start in range(q.start, q.end, PIECE[0]):
            for at in range(d.start, d.end, PIECE[1]):
                keep_best(slice(start, min(start + PIECE[0], q.end)), slice(at, min(at + PIECE[1], d.end)))

    def keep_best(own: slice, some: slice) -> None:
        products = queries[own] @ data[some].T
        products[query_ids[own, None] == ids[None, some]] = none
        bar = scores[own, -1]
        if products.shape[1] > k:
            bar = np.maximum(bar, np.partition(products, -k, axis=1)[:, -k])
        row, column = np.nonzero(products >= bar[:, None])
        if not len(row):
            return
        every = np.arange(len(products))
        rows = np.concatenate([np.repeat(every, k), row])
        values = np.concatenate([scores[own].ravel(), products[row, column]])
        names = np.concatenate([found[own].ravel(), ids[some][column]])
        order = np.lexsort((names, -values, rows))
        best = order[np.searchsorted(rows[order], every)[:, None] + np.arange(k)]
        scores[own], found[own] = values[best], names[best]

    waiting = [(bound(query_root, data_root), query_root, data_root)]
    while waiting:
        most, q, d = waiting.pop()
        if most < scores[q.start : q.end, -1].min():
            continue
        if not q.children and not d.children:
            compare(q, d)
        elif q.children and (not d.children or q.radius >= d.radius):
            waiting += sorted(((bound(one, d), one, d) for one in q.children), key=lambda pair: pair[0])
        else:
            waiting += sorted(((bound(q, one), q, one) for one in d.children), key=lambda pair: pair[0])
    row, column = np.nonzero(scores > (-np.inf if exact else -(2**199)))
    return query_ids[row], found[row, column], scores[row, column].astype(np.int64)


def top_matches(
    vectors: DataFrame, is_query: str, k: int = 5, scale: int = 256, data_block: int = 16_384, query_block: int = 4_096
) -> DataFrame:
    """Return (query_id, rank, vec_id, score): for each query the ``k`` other vectors of largest inner product.

    Each component x of ``vectors`` (vec_id, embedding) counts as floor(scale * x). Queries are the rows that the
    condition ``is_query`` selects, candidates all rows but the query's own; equal scores rank by vec_id, and a query
    with fewer candidates gets them all. Rows without an id, vectors that are null or empty or hold a null or
    non-finite component take no part, and vectors of different lengths never meet. Of rows that repeat a vec_id one
    counts. Other columns are ignored.

    Both sides are cut into blocks of about the given sizes by a hash of their ids, and every block of queries is
    searched in every block of data; only the best ``k`` of each pair of blocks go on.
    """

    def make(batch: pa.RecordBatch) -> dict[str, object]:
        out: dict[str, list] = {"vec_id": [], "size": [], "vector": []}
        for vec_id, vector in zip(batch.column("vec_id").to_pylist(), batch.column("embedding"), strict=True):
            values = vector.values if vector.is_valid else None
            if vec_id is None or values is None or not len(values) or values.null_count:
                continue
            numbers = np.floor(np.asarray(values, np.float64) * scale)
            if np.isfinite(numbers).all():
                out["vec_id"].append(vec_id)
                out["size"].append(len(numbers))
                out["vector"].append(numbers.astype("<i8").tobytes())
        return out

    coded = map_columns(vectors.select(F.col("vec_id").cast("long"), "embedding"), make, "vec_id long, size int, vector binary")
    coded = coded.groupBy("vec_id").agg(F.min(F.struct("size", "vector")).alias("one")).select("vec_id", "one.*")
    chosen = vectors.where(is_query).select("vec_id")
    total, asked = vectors.count(), chosen.count()
    blocks, query_blocks = total // data_block + 1, asked // query_block + 1
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    query_part = F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)).cast("int")
    data = coded.select("*", block.alias("block"), F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("part"))
    queries = coded.where(is_query).select("*", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), query_part.alias("part"))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if not len(left) or not len(right):
            return pd.DataFrame({name: pd.Series(dtype="int64") for name in ("query_id", "vec_id", "score")})
        q, d = (np.frombuffer(b"".join(side["vector"]), "<i8").reshape(len(side), -1) for side in (left, right))
        return pd.DataFrame(
            dict(zip(("query_id", "vec_id", "score"), best_matches(left["vec_id"].to_numpy(), q, right["vec_id"].to_numpy(), d, k), strict=True))
        )

    keys = ("size", "block", "part")
    found = queries.groupBy(*keys).cogroup(data.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
