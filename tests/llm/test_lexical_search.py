"""Ranked search, against scores of all pairs of queries and documents."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pytest

from cinelake.llm.lexical_search import search_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return [re.sub("[A-Z]+", lambda m: m[0].lower(), term) for term in TERM.findall(text or "")]


def expected(docs: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    documents = sum(bool(found) for _, found in counts)
    length = sum(found.total() for _, found in counts)
    holding = Counter(term for _, found in counts for term in found)
    wanted = defaultdict(set)
    for item, text in queries:
        wanted[item] |= set(terms(text))
    out = []
    for item, words in wanted.items():
        scores = []
        for doc_id, found in counts:
            score = 0
            for term in words & found.keys():
                weight = math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[term] + 1)))
                norm = 100 - 90 + 90 * found.total() * documents // length
                score += weight * (1_000_000_000 * found[term] // (1000 * found[term] + 8 * norm))
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        out += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=repr)


def found(docs, queries, **options) -> list[tuple]:
    return sorted(map(tuple, search_documents(docs, queries, **options).collect()), key=repr)


DOCS = [
    (5, "The cat sat on the mat."), (4, "the CAT, the cat"), (3, "The cat sat on the mat."), (3, "The cat sat on the mat."),
    (-2, "dog-house; ÉCOLE école"), (7, None), (8, ""), (9, "?!"), (None, "cat cat cat"), (10, "word " * 50_000 + "cat"),
]
QUERIES = [(1, "Cat mat cat"), (2, "École"), (2, "dog"), (3, None), (4, "nothing here"), (None, "house"), (5, "...")]


@pytest.mark.parametrize("part_entries", [1_000_000, 2])
def test_ranks_equal_those_of_all_pairs(spark, part_entries):
    docs = spark.createDataFrame([(*row, 1) for row in DOCS], "doc_id long, text string, score int").repartition(3)
    queries = spark.createDataFrame([(*row, 1) for row in QUERIES], "item_id long, text string, rank int")
    assert found(docs, queries, k=3, part_entries=part_entries) == expected(DOCS, QUERIES, 3)


def test_stored_tables_and_empty_ones(spark, odd_root):
    docs, queries = (spark.read.parquet(f"{odd_root}/{name}.parquet") for name in ("documents", "benchmark"))
    rows = [[tuple(row) for row in table.collect()] for table in (docs.select("doc_id", "text"), queries.select("item_id", "text"))]
    assert found(docs, queries) == expected(*rows, 10)
    assert found(docs.limit(0), queries) == found(docs, queries.limit(0)) == []
