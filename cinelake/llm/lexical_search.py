"""Ranked search for many queries at once, with the documents streamed through an index of the queries.

An ordinary search keeps an index of all documents and looks up one query after the other. Here the queries are few and
the documents many, so the index holds the queries' terms. Every document passes through it once, adds its score to the
queries that share a term with it, and is kept only while it is among the best of a query in its task.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.llm.common import as_bytes, map_columns, stored
from cinelake.operators.ranking import top_per_group

# Terms are runs of digits, letters and characters outside ASCII; only A-Z are lower-cased.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
# An index holds about so many entries (a term of a query each); more queries are searched in several passes.
PART_ENTRIES = 1_000_000


def split_terms(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(TERM_BYTES).split()


def query_terms(queries: DataFrame) -> DataFrame:
    """Return (item_id, term), once each; rows with the same item_id are one query."""

    def make(batch: pa.RecordBatch) -> dict[str, object]:
        return {"item_id": batch.column("item_id"), "terms": [list(set(split_terms(x))) for x in as_bytes(batch.column("text"))]}

    kind = queries.schema["item_id"].dataType.simpleString()
    terms = map_columns(queries.select("item_id", "text"), make, f"item_id {kind}, terms array<binary>")
    return terms.select("item_id", F.explode("terms").alias("term")).distinct()


@dataclass
class Statistics:
    documents: int  # those with at least one term
    length: int  # terms of all documents, repeats included
    holding: list[int]  # documents that hold each term of the index


def count_terms(docs: DataFrame, terms: dict[bytes, int]) -> Statistics:
    """Count all of ``docs`` (text), and how many of them hold each term; ``terms`` numbers the terms from zero."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = shared.value
        held = np.zeros(len(numbers) + 2, np.int64)
        for batch in batches:
            for text in as_bytes(batch.column("text")):
                words = split_terms(text)
                if words:
                    held[-2:] += 1, len(words)
                    held[[numbers[term] for term in numbers.keys() & set(words)]] += 1
        seen = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(held[seen])], names=["number", "n"])

    totals = [0] * (len(terms) + 2)
    for number, n in docs.select("text").mapInArrow(count, "number long, n long").groupBy("number").agg(F.sum("n")).collect():
        totals[number] = n
    return Statistics(totals[-2], totals[-1], totals[:-2])


class QueryIndex:
    """For each term its weight and the queries that hold it."""

    def __init__(self, items: list[object], terms: dict[bytes, int], entries: list[list[int]], counted: Statistics) -> None:
        self.items, self.terms, self.counted = items, terms, counted
        self.sizes = np.array([len(x) for x in entries], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.queries = np.array([query for x in entries for query in x], np.int64)
        n = counted.documents
        self.weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * held + 1))) for held in counted.holding], np.int64)

    def scores(self, text: bytes | None) -> np.ndarray | None:
        """The score of a document for each query, or None if it shares no term with any."""
        words = split_terms(text)
        found = Counter(map(self.terms.get, words))
        found.pop(None, None)
        if not found:
            return None
        terms, times = np.array([*found.keys()], np.int64), np.array([*found.values()], np.int64)
        norm = 100 - 90 + 90 * len(words) * self.counted.documents // self.counted.length
        parts = self.weights[terms] * (1_000_000_000 * times // (1000 * times + 8 * norm))
        sizes = self.sizes[terms]
        ends = np.cumsum(sizes)
        places = np.arange(ends[-1]) + np.repeat(self.starts[terms] - ends + sizes, sizes)
        # Sums stay far below 2^53, where doubles are exact integers.
        return np.bincount(self.queries[places], np.repeat(parts, sizes), len(self.items)).astype(np.int64)


class BestDocuments:
    """The ``k`` best documents of each query so far; of equal scores the smaller ids."""

    def __init__(self, queries: int, k: int) -> None:
        self.k = k
        self.heaps: list[list[tuple[int, int]]] = [[] for _ in range(queries)]
        self.least = np.ones(queries, np.int64)  # the score that a further document needs

    def add(self, doc_id: int, scores: np.ndarray) -> None:
        for query in np.flatnonzero(scores >= self.least).tolist():
            heap, entry = self.heaps[query], (int(scores[query]), -doc_id)
            if len(heap) < self.k:
                heapq.heappush(heap, entry)
            else:
                heapq.heappushpop(heap, entry)
            if len(heap) == self.k:
                self.least[query] = heap[0][0]


def search_documents(docs: DataFrame, queries: DataFrame, k: int = 10, part_entries: int = PART_ENTRIES) -> DataFrame:
    """Return (item_id, rank, doc_id, score): for each of ``queries`` (item_id, text) its ``k`` best ``docs`` (doc_id, text).

    A document scores for each distinct term that it shares with the query: more for a rare term, for one that it
    repeats, and if it is short. Only scores above zero count; equal scores are ranked by ascending doc_id. All
    documents count in the statistics, but those without a doc_id, which must be an integer, are not ranked. A repeated
    row is ranked again. Null texts have no terms, and queries without terms or matches have no rows. Rows of
    ``queries`` with the same item_id are one query of all their terms. Other columns are ignored.
    """
    terms = stored(query_terms(queries))
    parts = max(1, math.ceil(terms.count() / part_entries))
    part = F.pmod(F.xxhash64("item_id"), F.lit(parts))
    kind = queries.schema["item_id"].dataType.simpleString()
    best = None
    for number in range(parts):
        some = _search(docs, terms.where(part == number), k, f"item_id {kind}, doc_id long, score long")
        best = some if best is None else best.union(some)
    ranked = top_per_group(best, ["item_id"], [F.desc("score"), F.asc("doc_id")], k)
    return ranked.select("item_id", "rank", "doc_id", "score")


def _search(docs: DataFrame, terms: DataFrame, k: int, schema: str) -> DataFrame:
    """The best documents of each task for the queries of one part."""
    items: dict[object, int] = {}
    numbers: dict[bytes, int] = {}
    entries: list[list[int]] = []
    for item, term in terms.collect():  # bounded by the size of a part
        number = numbers.setdefault(bytes(term), len(numbers))
        if number == len(entries):
            entries.append([])
        entries[number].append(items.setdefault(item, len(items)))
    index = QueryIndex([*items], numbers, entries, count_terms(docs, numbers))
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        best = BestDocuments(len(index.items), k)
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), as_bytes(batch.column("text")), strict=True):
                scores = None if doc_id is None else index.scores(text)
                if scores is not None:
                    best.add(doc_id, scores)
        rows = [(item, -doc, score) for item, heap in zip(index.items, best.heaps, strict=True) for score, doc in heap]
        columns = zip(*rows, strict=True) if rows else ([], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, types, strict=True)], names=["item_id", "doc_id", "score"])

    from pyspark.sql.pandas.types import to_arrow_type

    types = [to_arrow_type(terms.schema["item_id"].dataType), pa.int64(), pa.int64()]
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, schema)
