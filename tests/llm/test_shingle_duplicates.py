"""Near duplicates by shared shingles, against a comparison of all pairs of sets."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from cinelake.llm.shingle_duplicates import shingle_duplicates


def shingles(text: str | None) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1))))


def expected(rows: list[tuple]) -> list[tuple]:
    """All pairs of different sets, then the smallest id that links reach."""
    sets = {shingles(row[1]) for row in rows}
    parent = {one: one for one in sets}

    def find(one: frozenset) -> frozenset:
        while parent[one] is not one:
            one = parent[one]
        return one

    for a, b in combinations([one for one in sets if one], 2):
        if 100 * len(a & b) >= 85 * len(a | b):
            parent[find(a)] = find(b)
    smallest: dict[frozenset, int] = {}
    for doc_id, text, *_ in rows:
        root = find(shingles(text))
        if doc_id is not None and root:
            smallest[root] = min(doc_id, smallest.get(root, doc_id))
    out = []
    for doc_id, text, *_ in rows:
        own = shingles(text)
        component = smallest.get(find(own)) if own else doc_id
        out.append((doc_id, len(own), component, doc_id == component))
    return sorted(out, key=repr)


def near_copies(seed: int) -> list[tuple]:
    """Made-up texts: families of copies with a few words changed each, of very different sizes."""
    rng = random.Random(seed)
    rows = []
    for family in range(12):
        words = [rng.choice("abcdefgh") + str(rng.randrange(300)) for _ in range(rng.choice([6, 40, 150]))]
        for _ in range(rng.choice([1, 2, 3, 60])):
            copy = list(words)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(1000)}"
            rows.append((len(rows), " ".join(copy)))
    rng.shuffle(rows)
    return rows


ODD = [
    (900, None), (901, ""), (902, " \n"), (903, "one two"), (904, "ONE\ttwo"), (905, "one two three"), (None, "one two"),
    (906, "é è ê ë e"), (906, "é è ê ë e"), (907, "É è ê ë e"), (None, "no id at all here"), (None, None), (908, "long words " * 30_000),
]


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_equal_those_of_all_pairs(spark, seed):
    rows = near_copies(seed) + ODD
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], "doc_id long, text string, node int, `group` string")
    assert sorted(map(tuple, shingle_duplicates(docs).collect()), key=repr) == expected(rows)


def test_stored_documents_and_an_empty_table(spark, odd_root):
    docs = spark.read.parquet(f"{odd_root}/documents.parquet")
    rows = [tuple(row) for row in docs.select("doc_id", "text").collect()]
    assert sorted(map(tuple, shingle_duplicates(docs).collect()), key=repr) == expected(rows)
    assert shingle_duplicates(docs.limit(0)).count() == 0
    with pytest.raises(ValueError, match="percent"):
        shingle_duplicates(docs, percent=50)
