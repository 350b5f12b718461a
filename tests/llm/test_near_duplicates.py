"""Fingerprints, close pairs and components against brute force."""

import random

import numpy as np
from xxhash import xxh64_intdigest

from cinelake.llm import near_duplicates as nd
from cinelake.operators.components import connected_components


def slow_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_of_odd_texts():
    for text in [None, "", " \n\t", "One", "one two", "ONE two three", "É é É é É", "a b c a b c a b c", "x\u00a0y z\x0bw", "w " * 40_000]:
        assert nd.fingerprint(text and text.encode()) == slow_fingerprint(text)


def test_every_segment_decodes_to_a_codeword_within_three_bits():
    values = np.random.default_rng(1).integers(0, 1 << 23, 5000)
    index = nd.codeword_index(values)
    upper, _ = nd._decoding_tables()
    codewords = index << 11 | upper[index]
    assert (np.bitwise_count(codewords ^ values) <= 3).all()


def test_close_pairs_and_components(spark):
    rng = random.Random(3)
    values = [0, -1, 1, 3, 7, 1 << 62]
    for _ in range(150):
        one = rng.getrandbits(64) - (1 << 63)
        values += [one] + [one ^ sum(1 << b for b in rng.sample(range(63), rng.randint(1, 4))) for _ in range(3)]
    values = sorted(set(values))
    for bits in (0, 1, 2):
        want = {(a, b) for a in values for b in values if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= bits}
        got = {tuple(r) for r in nd.close_pairs(spark.createDataFrame([(v,) for v in values], "fp long"), bits).collect()}
        assert got == want


def test_components_of_chains_stars_and_rings(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(200, 201), (201, 202), (202, 200), (5, 5), (1, 0)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 160), 100), **dict.fromkeys(range(200, 203), 200)}


def test_groups_keep_odd_rows(spark):
    same = "one two three four five six"
    rows = [(1, same, "x"), (2, same, "y"), (2, same, "y"), (3, None, None), (4, "", "z"), (None, same, "n"), (5, "quite another text here", "q")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp string")  # fp: a clashing name
    got = sorted(((r.doc_id, r.component_id) for r in nd.near_duplicates(docs).collect()), key=str)
    assert got == sorted([(1, 1), (2, 1), (2, 1), (3, 3), (4, 3), (None, 1), (5, 5)], key=str)
    kept = nd.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == sorted([1, 3, 5, None], key=str)
    assert nd.near_duplicates(docs.limit(0)).count() == 0
