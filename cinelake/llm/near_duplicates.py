"""Near-duplicate documents by SimHash fingerprints, compared through the binary Golay code.

A fingerprint sums up a text's word shingles in 64 bits; texts that share most shingles differ in few bits. To find
all pairs within two bits without comparing all pairs, each fingerprint is cut into three segments. Two differing
bits leave some segment equal whose next segment differs in one bit at most. The Golay code of length 23 assigns
every segment its nearest codeword, and a segment one bit away decodes to one of at most six codewords nearby. So
an equal segment plus a shared codeword index is a join key that no pair within two bits escapes.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cinelake.llm.common import as_bytes, cut_lineage, map_columns
from cinelake.operators.components import connected_components

# Generator polynomial of the binary Golay code of length 23: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
GOLAY_POLYNOMIAL = 0b101011100011
# (lowest bit, width) of the three segments of a fingerprint.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
HASH_SEED = 42


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """64-bit SimHash of a UTF-8 text: a bit is set if it is set in over half of the shingle hashes.

    A-Z are lower-cased and words end at ASCII white space. A text with fewer words than a shingle is one shingle;
    a text without words, or none at all, gives zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        return xxh64_intdigest(b" ".join(words), HASH_SEED)
    total = len(words) - shingle_words + 1
    counts = np.zeros(64, np.int64)
    for start in range(0, total, 1 << 14):
        part = words[start : min(start + (1 << 14), total) + shingle_words - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(shingle_words)), strict=False))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int32)
    return int(np.packbits(2 * counts > total, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return (doc_id, fp) of every row of ``docs``, the fingerprint as a signed 64-bit integer."""

    def make(batch: pa.RecordBatch) -> dict[str, object]:
        values = [fingerprint(text, shingle_words) for text in as_bytes(batch.column("text"))]
        return {"doc_id": batch.column("doc_id"), "fp": np.array(values, np.uint64).view(np.int64)}

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_columns(docs.select("doc_id", "text"), make, f"doc_id {kind}, fp long")


@lru_cache(1)
def _decoding_tables() -> tuple[np.ndarray, np.ndarray]:
    """Remainders of the upper 12 bits by the generator, and the error pattern of each remainder."""

    def remainder(value: int) -> int:
        for bit in range(22, 10, -1):
            if value >> bit & 1:
                value ^= GOLAY_POLYNOMIAL << (bit - 11)
        return value

    upper = np.array([remainder(i << 11) for i in range(4096)], np.int64)
    errors = np.zeros(2048, np.int64)
    for weight in (1, 2, 3):
        for bits in combinations(range(23), weight):
            pattern = sum(1 << b for b in bits)
            errors[remainder(pattern)] = pattern
    return upper, errors


def codeword_index(segment: np.ndarray) -> np.ndarray:
    """12-bit index of the codeword nearest to each 23-bit value; every value is within three bits of just one."""
    upper, errors = _decoding_tables()
    return (segment ^ errors[upper[segment >> 11] ^ (segment & 0x7FF)]) >> 11


def segment_keys(values: np.ndarray, nearby: bool) -> tuple[np.ndarray, np.ndarray]:
    """Join keys of fingerprints, as (row, key).

    A key joins one whole segment to the codeword index of the next one: of its own codeword, or, with ``nearby``,
    of each codeword that the next segment decodes to when up to one of its bits changes.
    """
    values = values.view(np.uint64)
    parts = [(values >> np.uint64(low) & np.uint64((1 << width) - 1)).astype(np.int64) for low, width in SEGMENTS]
    rows, keys = [], []
    for i, anchor in enumerate(parts):
        j = (i + 1) % len(parts)
        flips = [0, *(1 << b for b in range(SEGMENTS[j][1]))] if nearby else [0]
        found = np.sort(np.stack([codeword_index(parts[j] ^ flip) for flip in flips], axis=1), axis=1)
        fresh = np.ones(found.shape, bool)
        fresh[:, 1:] = found[:, 1:] != found[:, :-1]
        row, column = np.nonzero(fresh)
        rows.append(row)
        keys.append((i << 34 | anchor[row] << 12) | found[row, column])
    return np.concatenate(rows), np.concatenate(keys)


def close_pairs(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Return (a, b), a < b, for all distinct fingerprints ``fp`` that differ in at most ``max_bits`` (0 to 2) bits."""
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2: the keys guarantee no more")

    def keyed(nearby: bool, name: str) -> DataFrame:
        def make(batch: pa.RecordBatch) -> dict[str, object]:
            values = batch.column("fp").to_numpy(zero_copy_only=False).astype(np.int64)
            rows, keys = segment_keys(values, nearby)
            return {name: values[rows], "key": keys}

        return map_columns(prints.select("fp"), make, f"{name} long, key long", rows=20_000)

    close = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    right = keyed(False, "b").withColumnRenamed("key", "key_b")
    return keyed(True, "a").join(right, (F.col("key") == F.col("key_b")) & close).select("a", "b").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) for every row of ``docs`` (doc_id, text).

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked, and a component is what links
    reach; its id is its smallest doc_id. Equal fingerprints are joined before pairs are sought, so a group of exact
    copies costs no more than one text. Null and empty texts have fingerprint zero and are linked like any other.
    Repeated rows come back as often as given; a null doc_id keeps its row and never names a component unless all
    of its members lack one. Other columns are ignored.
    """
    prints = cut_lineage(fingerprints(docs, shingle_words))
    groups = cut_lineage(prints.groupBy("fp").agg(F.min("doc_id").alias("low")))
    roots = connected_components(close_pairs(groups, max_bits))
    rooted = groups.join(roots, groups.fp == roots.node, "left").select(
        "fp", "low", F.coalesce("root", "fp").alias("root")
    )
    named = rooted.groupBy("root").agg(F.min("low").alias("component_id"))
    names = rooted.select("fp", "root").join(named, "root").select("fp", "component_id")
    return prints.join(names, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` without near duplicates: of each component the row with the smallest doc_id stays.

    Rows that repeat that doc_id are dropped too. Rows without a doc_id cannot be told apart by it and all stay. Other
    columns may have any name.
    """
    names = docs.columns
    docs = docs.toDF(*[name if name in ("doc_id", "text") else f"c{i}" for i, name in enumerate(names)])
    found = cut_lineage(near_duplicates(docs, shingle_words, max_bits).where("doc_id is not null"))
    extra = found.where("doc_id <> component_id").select("doc_id").distinct()
    kept = docs.join(extra, "doc_id", "left_anti").select(docs.columns)
    repeated = found.groupBy("doc_id").count().where("count > 1").select("doc_id")
    if not repeated.isEmpty():
        once = kept.join(repeated, "doc_id", "left_anti").select(docs.columns)
        kept = once.union(kept.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"]))
    return kept.toDF(*names)
