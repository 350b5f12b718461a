"""URL rules, mixing, token files, revisits and vector search on small made-up rows."""

import os
import tracemalloc
from collections import Counter
from datetime import datetime, timedelta

import numpy as np

from cinelake.llm import mixing, revisits, token_files, url_rules, vector_search


def test_url_rules(spark):
    rules = spark.createDataFrame([("net", "/", "block"), ("a.net", "/en/", "allow"), ("", "/", "block"), ("org", None, "block")], "host string, path string, verdict string")
    urls = {
        "http://a.net/en/x": ("a.net/en/", "allow"), "http://w.A.net/de": ("net/", "block"), "http://net": (None, "allow"),
        "http://ba.net/en/": ("net/", "block"), "http://x.org?q": ("org", "block"), "nothing": (None, "allow"), None: (None, "allow"), "": (None, "allow"),
        "x://internet/": (None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "v") for i, u in enumerate(urls)] * 2, "page_id long, url string, verdict string")
    for buckets in (1, 512):
        got = Counter((r.page_id, r.rule, r.verdict) for r in url_rules.apply_url_rules(pages, rules, buckets=buckets).collect())
        assert got == Counter({(i, *v): 2 for i, v in enumerate(urls.values())})
    assert url_rules.apply_url_rules(pages.limit(0), rules).count() == 0


def test_schedule_stays_within_one_block():
    for weights in ({"a": 5, "b": 3, "c": 1.5, None: 0.0001}, {i: (i + 1) ** 0.5 for i in range(20)}, {"a": 1}):
        total, size = sum(weights.values()), 30_000
        places = mixing.block_steps(weights, {source: int(size * w / total) + 2 for source, w in weights.items()})
        assert sorted(p for own in places.values() for p in own if p < size) == list(range(size))
        for source, own in places.items():
            got = np.searchsorted(np.array(own), np.arange(size + 1))
            assert np.abs(got - np.arange(size + 1) * weights[source] / total).max() < 1
    ended = mixing.block_steps({"a": 1, "b": 1e-9}, {"a": 3, "b": 3})
    assert list(ended["a"]) == [0, 1, 2] and ended["b"][2] > 1e9


def test_stretches_keep_every_source_within_two_pieces(spark):
    for weights, pieces, length in (
        ([5.0, 3.0, 1.5, 0.001], [4000, 3000, 500, 3], 100), ([(i + 1) ** 0.5 for i in range(20)], [300 + 7 * i for i in range(20)], 64),
        ([1.0], [10], 3), ([1e-9, 1.0, 1e-9], [5, 1, 5], 4), ([0.3, 0.7], [1, 1], 1000),
    ):
        rows = mixing.piece_steps(spark, weights, pieces, length).orderBy("mix_step").collect()
        assert [r.mix_step for r in rows] == list(range(sum(pieces)))
        got, due = np.zeros(len(pieces)), np.zeros(len(pieces))
        for row in rows:
            assert row.mix_piece == got[row.mix_number]
            got[row.mix_number] += 1
            step = 1.0  # shared by weight among the sources that go on, as far as they reach
            while step > 1e-9:
                share = np.where(due < np.array(pieces) - 1e-9, weights, 0)
                part = min(step, min((p - d) * share.sum() / s for p, d, s in zip(pieces, due, share) if s))
                due += part * share / share.sum()
                step -= part
            assert np.abs(got - due).max() < 2


def test_mixing_keeps_every_document_and_the_weights(spark):
    rows = [(i, "a" if i % 3 else "b", "x" * (50 + i % 7)) for i in range(900)] + [(900, None, None), (901, "a", "y" * 5000), (1, "a", "x" * 51)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = mixing.mix_sources(docs, {"a": 1, "b": 1}, block_chars=500, cell_chars=3000).orderBy("mix_step", "mix_place", "doc_id").collect()
    assert Counter(r.doc_id for r in got) == Counter(r[0] for r in rows)
    first = [r for r in got if r.source][:300]
    share = sum(len(r.text) for r in first if r.source == "a") / sum(len(r.text) for r in first)
    assert 0.35 < share < 0.65
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_token_files_round_trip(spark, tmp_path):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["The end.", None, "", "Don't stop, Ångström!\nNow", "w0rd " * 3000, "ΟΔΟΣ <|endoftext|> e\u0301", "The end."]
    rows = [(i if i < 6 else None, t, 1) for i, t in enumerate(texts)]
    token_files.write_token_files(spark.createDataFrame(rows, "doc_id long, text string, part int"), f"{tmp_path}/a", tokenizer)
    got = {r.doc_id: r for r in token_files.read_token_files(spark, f"{tmp_path}/a").collect()}
    whole, at = token_files.WordEncoder(tokenizer).tokenizer, 0
    for doc_id, text, _ in sorted(rows, key=lambda r: -1 if r[0] is None else r[0]):
        want = [*whole.encode(text or "", add_special_tokens=False).ids, 1]
        assert np.frombuffer(got[doc_id].ids, "<u4").tolist() == want and got[doc_id].start == at
        at += len(want)
    token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), f"{tmp_path}/b", tokenizer)
    assert token_files.read_token_files(spark, f"{tmp_path}/b").count() == 0


def test_revisits(spark):
    t = lambda hours: datetime(2026, 1, 1) + timedelta(hours=hours)
    rows = [
        (1, "http://A.com/x", t(0), 200, {"ETag": "1", "Date": "old", "Content-Length": "5"}, "hello"),
        (2, "HTTP://a.com:80/x#f", t(1), 304, {"etag": "1", "Date": "new", "Content-Length": "0"}, None),
        (3, "http://a.com/x", t(90), 304, {"ETag": "2"}, None),
        (4, "http://a.com/x", t(91), 304, None, None),
        (5, "http://b.com", t(1), 304, {}, None), (6, None, t(2), 304, {}, None), (7, "http://b.com/", t(2), 200, {}, "late"),
        (None, "http://b.com/", t(3), 304, {}, None),
    ]
    captures = spark.createDataFrame(rows, "capture_id long, url string, fetched_at timestamp, status int, headers map<string,string>, body string")
    got = {r.capture_id: r for r in revisits.resolve_revisits(captures).collect()}
    assert {k: (r.outcome, r.refers_to, r.body) for k, r in got.items()} == {
        2: ("resolved", 1, "hello"), 3: ("validators differ", 1, None), 4: ("resolved", 1, "hello"),
        5: ("no earlier response", None, None), 6: ("no earlier response", None, None), None: ("no earlier response", None, None),
    }
    assert got[2].headers == {"etag": "1", "date": "new", "content-length": "5"}
    assert revisits.resolve_revisits(captures.limit(0)).count() == 0


def test_vector_search(spark):
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(6, 8))
    data = (centres[rng.integers(0, 6, 1500)] + 0.05 * rng.normal(size=(1500, 8))).round(2)
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [(2000, None), (2050, [1.0, None]), (2100, [float("inf")]), (2150, []), (2200, [1.0]), (None, [1.0]), (3, data[3].tolist())]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = sorted(map(tuple, vector_search.top_matches(vectors, "vec_id % 50 = 0", data_block=400, query_block=10).collect()))
    whole = np.floor(data * 256).astype(int)
    want = []
    for q in range(0, 1500, 50):
        scores = whole @ whole[q]
        best = [int(i) for i in np.lexsort((np.arange(1500), -scores)) if i != q][:5]
        want += [(q, n, i, int(scores[i])) for n, i in enumerate(best, 1)]
    assert got == want
    huge = spark.createDataFrame([(0, [1e10, 3.0]), (1, [1e7, 1.0]), (2, [1e7, 1.0])], "vec_id long, embedding array<double>")
    assert [r.vec_id for r in vector_search.top_matches(huge, "vec_id = 0", scale=1).orderBy("rank").collect()] == [1, 2]
    assert vector_search.top_matches(vectors.limit(0), "vec_id = 0").count() == 0


def test_memory_of_a_vector_search_is_far_below_one_number_per_pair():
    rng = np.random.default_rng(7)
    queries, data = rng.integers(-256, 256, (2_000, 16)), rng.integers(-256, 256, (10_000, 16))
    tracemalloc.start()
    query_ids, ids, scores = vector_search.best_matches(np.arange(2_000), queries, np.arange(10_000), data, 3)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 80e6 < 8 * len(queries) * len(data)
    products = queries[:50] @ data.T
    for query in range(50):
        products[query, query] = -(2**40)
        best = np.lexsort((np.arange(10_000), -products[query]))[:3]
        assert sorted(zip(-scores[query_ids == query], ids[query_ids == query])) == [(-products[query, i], i) for i in best]
