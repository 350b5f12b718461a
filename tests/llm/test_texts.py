"""Benchmark passages, toxicity, licences and repeated lines on small made-up rows."""

import random

import numpy as np

from cinelake.llm import decontamination as dc
from cinelake.llm import licenses, line_dedup, toxicity


def test_passages_against_brute_force():
    rng = random.Random(5)
    word = lambda: rng.choice([b"a", b"b", b"c"])
    for window in (3, 4):
        items = [(str(i), [word() for _ in range(rng.randint(0, 9))]) for i in range(12)]
        finder = dc.PassageFinder(items, window)
        for _ in range(200):
            words = [rng.choice([b"a", b"b", b"c", b"x"]) for _ in range(rng.randint(0, 25))]
            hit, found = set(), set()
            for item, own in items:
                size = min(window, len(own))
                for i in range(len(own) - size + 1 if own else 0):
                    for at in range(len(words) - size + 1):
                        if words[at : at + size] == own[i : i + size]:
                            hit.update(range(at, at + size))
                            found.add(item)
            spans, items_found = finder.find(words)
            assert {i for a, b in spans for i in range(a, b)} == hit and items_found == found


def test_passages_are_cut_and_clean_rows_stay(spark):
    item = "the quick brown fox jumps over the lazy dog and runs far away"
    benchmark = spark.createDataFrame([(1, item), (2, None), (None, "")], "item_id long, text string")
    clean = "nothing to see here, " * 10
    rows = [(1, clean + item.upper() + ". The end!", 0), (2, item, 0), (3, clean, 7), (4, None, 0), (5, "", 0), (3, clean, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words long")
    got = sorted(dc.remove_passages(docs, benchmark).collect())
    assert [r.doc_id for r in got] == [1, 3, 3, 4, 5]
    assert got[0].text == clean + ". The end!" and got[1].text == clean and got[3].text is None
    assert dc.find_passages(docs.limit(0), benchmark).count() == 0
    assert dc.find_passages(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_passages_of_a_benchmark_in_parts(spark):
    rng = random.Random(6)
    text = lambda size: " ".join(rng.choice("abcd") for _ in range(size))
    items = spark.createDataFrame([(i, text(rng.randint(1, 60))) for i in range(12)], "item_id long, text string")
    docs = spark.createDataFrame([(i, text(4) + " x " * 9 + text(12) + " y" * 40) for i in range(80)], "doc_id long, text string")
    for act in (dc.find_passages, dc.remove_passages):
        whole, parted = (sorted(map(str, act(docs, items, window=6, part_words=n).collect())) for n in (10_000, 20))
        assert whole == parted and len(whole) > 40


def test_disguised_words_are_restored_and_scored(spark):
    rng = random.Random(2)
    plain = "garden river window yellow morning paper simple travel coffee music".split()
    rows, labels = [], []
    for i in range(600):
        words = [rng.choice(plain) for _ in range(20)]
        if i % 4 == 0:
            words.insert(5, rng.choice(["stupid", "moron"]))  # made-up toxic texts
        rows.append((i, " ".join(words)))
        labels.append((i, int(i % 4 == 0)))
    docs = spark.createDataFrame(rows + [(1000, None), (1001, "")], "doc_id long, text string")
    model = toxicity.learn_toxicity(docs, spark.createDataFrame(labels + [(5000, 1), (1, None)], "doc_id long, toxic int"))
    texts = {"you st00pid": 0, "you stup1d thing": 1, "m0r0n": 1, "m o r o n": 1, "a moooron!!": 1, "s.t.u.p.i.d": 1, "simple music": 0, "": 0, None: 0, "garden " * 50_000: 0, "garden" * 50_000: 0, "m-" + "o" * 50_000 + "-ron": 1}
    del texts["you st00pid"]
    texts |= {"you are a m o r o n": 1, "y o u m o r o n": 1, "mo ron": 1, "moron—absolutely": 1, "so it is": 0}  # made up too
    new = spark.createDataFrame([(t, 1.0) for t in texts], "text string, score double")  # score: a clashing name
    assert {r.text: int(r.score >= 0.5) for r in toxicity.score_toxicity(new, model).collect()} == texts
    unlearned = toxicity.learn_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.score_toxicity(docs.limit(0), unlearned).count() == 0


def test_every_run_of_letters_counts():
    restorer = toxicity.Restorer(toxicity.letter_costs(np.zeros(toxicity.CLASSES**3)))
    assert {"=moron", "=absolutely", "=ass"} <= toxicity.word_terms("moron—absolutely…ass", restorer)


def test_licences(spark):
    texts = {
        "Some text.\nReleased under the MIT License.": ["MIT"],
        "licensed under the\napache license, version 2.0": ["Apache-2.0"],
        " " * 100_000 + "text" + "\n" * 100_000 + "Released under the MIT License": ["MIT"],
        "All rights reserved.": [], "We license nothing.": [], "": [], None: [],
        "\n".join(licenses.SENTENCES[s][0] + ";" for s in ("bsd-grant", "bsd-source", "bsd-binary")): ["BSD-2-Clause"],
        ". ".join(licenses.SENTENCES[s][0] for s in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse")): ["BSD-3-Clause"],
        "Licensed under CC BY-NC 4.0. Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
    }
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, licenses string")
    assert {r.text: r.licenses for r in licenses.scan_licenses(docs).collect()} == texts


def test_licence_notices_wrapped_anywhere(spark):
    gnu = "This program is free software{} you can redistribute it and/or modify it under the terms of the GNU\n * {}General Public License as published by\n * the Free Software Foundation{} either version {} of the License, or\n * (at your option) any later version."
    mit = [licenses.SENTENCES[s][0] for s in ("mit-grant", "mit-notice")]
    texts = {
        "/*\n * " + gnu.format(":", "", ",", 3): ["GPL-3.0-or-later"], gnu.format(";", "", ";", 2): ["GPL-2.0-or-later"],
        gnu.format(";", "Lesser ", ";", 2.1): ["LGPL-2.1-or-later"], gnu.format(":", "Lesser ", ",", 3): ["LGPL-3.0-or-later"],
        gnu.format(":", "Affero ", ",", 3): ["AGPL-3.0-or-later"],
        f"MIT License\n\n{mit[0]}:\n\n{mit[1]}.".replace('(the "Software")', '(the\n"Software")'): ["MIT"],
        "# " + licenses.SENTENCES["mpl2-notice"][0].replace("Mozilla ", "\n# Mozilla ") + ".": ["MPL-2.0"],
        licenses.SENTENCES["isc-grant"][0] + ".": ["ISC"], "A title\nReleased under the MIT License\nAnother line": ["MIT"],
    }
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert {r.text: r.licenses for r in licenses.scan_licenses(docs).collect()} == texts
    own = licenses.scan_licenses(docs.limit(1).selectExpr("'Free: licence of my own.' AS text"), {"own": ["licence of my own"]}, [("Own", "own")])
    assert own.first().licenses == ["Own"]


def test_repeated_lines(spark):
    a = "this line has exactly seven plain words"
    rows = [
        (1, f"{a}\nshort one"), (2, f"{a.upper()}\nshort one"), (3, "this line has exactly eight plain words"),
        (4, "this line has exactly seven very plain words\nthis line has plain seven exactly words"), (5, None), (6, "\n版权所有。\nshort two"), (7, "版权所有。\n\n"), (8, ""), (None, a),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {tuple(r) for r in line_dedup.repeated_lines(docs).collect()}
    assert got == {(2, 0, 1, 0, "exact"), (2, 1, 1, 1, "exact"), (7, 0, 6, 1, "exact"), (3, 0, 1, 0, "near"), (4, 0, 1, 0, "near")}
    texts = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert texts == {1: rows[0][1], 2: "", 3: "", 4: "this line has plain seven exactly words", 5: None, 6: rows[5][1], 7: "\n", 8: "", None: a}
    assert line_dedup.repeated_lines(docs.limit(0)).count() == 0


def test_one_word_apart():
    rng = random.Random(4)
    for _ in range(3000):
        a = [rng.choice("ab") for _ in range(rng.randint(1, 6))]
        b = [rng.choice("ab") for _ in range(rng.randint(1, 6))]
        near = a == b or (len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1)
        near |= any(a[:i] + a[i + 1 :] == b for i in range(len(a))) or any(b[:i] + b[i + 1 :] == a for i in range(len(b)))
        assert line_dedup.within_one_word(" ".join(a), " ".join(b)) == near


def test_bsd_texts_with_any_licensor_have_three_clauses(spark):
    # made-up licensors, one of which ends in a full stop
    clauses = [licenses.SENTENCES[s][0] for s in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse")]
    for name in ("Example LLC", "Example Inc.", "the University of Nowhere,\nits regents", "the copyright holder"):
        text = ".\n\n".join(clauses).replace("the copyright holder", name) + "."
        docs = spark.createDataFrame([(text,)], "text string")
        assert licenses.scan_licenses(docs).first().licenses == ["BSD-3-Clause"], name
    assert licenses.scan_licenses(docs.limit(0)).count() == 0


def test_licences_by_identifier_and_heading(spark):
    texts = {f"#!/bin/sh\n# SPDX-License-Identifier: {name}\n# does this and that\necho": [name] for name, _ in licenses.RULES}
    texts |= {
        "/* spdx-license-identifier: GPL-2.0-only */ int x;": [], "/* SPDX-License-Identifier: GPL-2.0-only */\nint x;": ["GPL-2.0"],
        "SPDX-License-Identifier: LicenseRef-Own": [], "This project is licensed under the MIT license.": ["MIT"],
        "                 Apache License\n           Version 2.0, January 2004\n        http://www.apache.org/licenses/\n\n   TERMS AND CONDITIONS": ["Apache-2.0"],
        "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n Copyright (C) 2007": ["GPL-3.0"],
        "Mozilla Public License Version 2.0\n==================================\n\n1. Definitions": ["MPL-2.0"],
        "MIT License\n\nCopyright (c) 2020 Someone": ["MIT"],
    }
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert {r.text: r.licenses for r in licenses.scan_licenses(docs).collect()} == texts
