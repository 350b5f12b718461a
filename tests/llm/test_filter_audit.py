"""The filter audit, against running the filters in every order."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import permutations

from cinelake.llm.filter_audit import audit_filters


def failures(rows: list[tuple]) -> list[str]:
    smallest: dict[str, int] = {}
    for doc_id, text, _ in rows:
        if doc_id is not None:
            smallest[text or ""] = min(doc_id, smallest.get(text or "", doc_id))
    out = []
    for doc_id, text, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        out.append("".join(letter for letter, fails in {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": re.search("[#$%&*|]", text),
            "E": doc_id is not None and smallest[text] < doc_id,
        }.items() if fails))
    return out


def expected(rows: list[tuple], labels: dict[int, tuple]) -> set[tuple]:
    cells = Counter(
        (lang or "", fails, *(value == 1 for value in labels.get(doc_id, (0, 0))))
        for (doc_id, _, lang), fails in zip(rows, failures(rows), strict=True))
    table, shapley = defaultdict(Counter), Counter()
    for order in map("".join, permutations("ABCDE")):
        for (part, fails, good, toxic), n in cells.items():
            gone = False
            for step, letter in enumerate(order, 1):
                row = table[part, order, step]
                fail = letter in fails
                row["unique"] += n * (fails == letter)
                row["redundant"] += n * (fail and gone)
                if fail and not gone:
                    gone = True
                    row["removed"] += n
                    row["good"] += n * good
                    row["toxic"] += n * toxic
                    shapley[part, letter] += n
                row["kept"] += n * (not gone)
    return {
        (*key, *(row[name] for name in ("kept", "removed", "redundant", "unique", "good", "toxic")), shapley[key[0], key[1][key[2] - 1]])
        for key, row in table.items()}


def check(spark, docs, labels, path: str, **options) -> None:
    docs.write.parquet(path)
    rows = [tuple(row) for row in docs.select("doc_id", "text", "lang").collect()]
    marks = {row.doc_id: (row.quality, row.toxic) for row in labels.where("doc_id is not null").collect()}
    found = audit_filters(spark, path, labels, **options).collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == expected(rows, marks)


def test_copies_in_any_order_of_files(spark, tmp_path):
    long = " ".join(f"w{i}" for i in range(250))
    texts = [long, long + " #", None, "", "SHOUT", "a a a a", "ok", long, "ok", "é" * 40 + "A", "x" * 500_000]
    rows = [(doc_id, texts[doc_id % 11], ["en", "de", None, ""][doc_id % 4], 1) for doc_id in range(80, 0, -1)]
    rows += [(7, texts[7], "en", 1), (None, "ok", "en", 1), (None, "ok", "en", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n int").repartition(6)
    labels = spark.createDataFrame([(i, i % 2, i % 3) for i in range(0, 90, 2)] + [(None, 1, 1)], "doc_id long, quality int, toxic int")
    check(spark, docs, labels, str(tmp_path / "many"), batches=3)
    check(spark, docs.coalesce(1), labels, str(tmp_path / "one"))


def test_stored_documents_and_an_empty_table(spark, odd_root, tmp_path):
    docs, labels = (spark.read.parquet(f"{odd_root}/{name}.parquet") for name in ("documents", "labels"))
    check(spark, docs.repartition(5), labels, str(tmp_path / "odd"))
    check(spark, docs.limit(0), labels, str(tmp_path / "none"))
