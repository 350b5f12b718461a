"""Near-duplicate documents by the Jaccard similarity of their word shingles, found with min-max hashing.

Each permutation of the shingles gives two values of a signature, its smallest and its largest hash, so half as many
permutations are needed as with minima alone. Bands of the signature put similar texts into common buckets. What shares
a bucket is then compared exactly: every text of a bucket is described by how its set of shingles differs from the set
of one typical text there, and two such differences tell how far the two texts are apart. Near copies differ little, so
the comparison moves little data, and a group of near copies is linked without writing down its pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest, xxh64_intdigest

from cinelake.llm.common import as_bytes, map_columns, stored
from cinelake.operators.components import connected_components
from cinelake.operators.joins import bounded_broadcast

# Texts at 0.85 similarity share no band with a probability of 2e-8; BAND_VALUES values make a band.
BANDS, BAND_VALUES = 24, 4
PERMUTATIONS = BANDS * BAND_VALUES // 2
# One bit of each signature value makes a sketch; texts at 0.85 similarity differ in over so many bits with a
# probability of about 1e-8.
SKETCH_BITS = 24
# The links of the first bands join most of a group; the other bands are then searched between groups only.
FIRST_BANDS = 3
MULTIPLIERS, OFFSETS = np.random.default_rng(85).integers(1, 1 << 63, (2, PERMUTATIONS), np.uint64) | np.uint64(1)
MIX = np.uint64(0x9E3779B97F4A7C15)
# So many document ids are broadcast at most; more are joined by a shuffle.
MAX_BROADCAST = 1_000_000


def shingle_set(text: bytes | None, shingle_words: int = 5) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles; a text with fewer words is one shingle, one without words none."""
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i : len(words) - size + 1 + i] for i in range(size)), strict=True))
    return np.unique(np.fromiter(map(xxh64_intdigest, shingles), np.uint64))


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of smallest and largest hashes under each permutation for every set; sets must not be empty."""
    values = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    out = np.empty((len(sets), 2 * PERMUTATIONS), np.uint64)
    for i, (multiplier, offset) in enumerate(zip(MULTIPLIERS, OFFSETS, strict=True)):
        hashes = values * multiplier + offset
        hashes ^= hashes >> np.uint64(32)
        hashes *= MIX
        out[:, 2 * i] = np.minimum.reduceat(hashes, starts)
        out[:, 2 * i + 1] = np.maximum.reduceat(hashes, starts)
    return out


def band_keys(signature: np.ndarray) -> np.ndarray:
    """A 64-bit key for each band of each signature; the number of the band is part of the key."""
    values = signature.reshape(len(signature), BANDS, BAND_VALUES)
    keys = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(signature), 1))
    for i in range(BAND_VALUES):
        keys = (keys ^ values[:, :, i]) * MIX
        keys ^= keys >> np.uint64(29)
    return keys.view(np.int64)


def sketches(signature: np.ndarray) -> np.ndarray:
    """One bit of each signature value, as two 64-bit integers."""
    bits = np.zeros((len(signature), 128), np.uint8)
    bits[:, : signature.shape[1]] = signature >> np.uint64(20) & np.uint64(1)
    return np.packbits(bits, axis=1).view(np.int64)


def described(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return (doc_id, n_shingles, node, bands, low, high) for every row; ``node`` stands for the set of shingles."""

    def make(batch: pa.RecordBatch) -> dict[str, object]:
        sets = [shingle_set(text, shingle_words) for text in as_bytes(batch.column("text"))]
        filled = [i for i, one in enumerate(sets) if len(one)]
        out: dict[str, list] = {name: [None] * len(sets) for name in ("node", "bands", "low", "high")}
        if filled:
            signature = signatures([sets[i] for i in filled])
            keys, bits = band_keys(signature), sketches(signature)
            for row, i in enumerate(filled):
                out["node"][i] = xxh3_128_digest(sets[i].tobytes())
                out["bands"][i], out["low"][i], out["high"][i] = keys[row], int(bits[row, 0]), int(bits[row, 1])
        return {"doc_id": batch.column("doc_id"), "n_shingles": [len(one) for one in sets], **out}

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_shingles long, node binary, bands array<long>, low long, high long"
    return map_columns(docs.select("doc_id", "text"), make, schema, rows=500)


def neighbours(texts: DataFrame) -> DataFrame:
    """Return (key, band, node) where a text whose sketch is close shares the band's key."""
    rows = texts.select("node", "low", "high", F.posexplode("bands").alias("band", "key"))
    other = rows.select(*[F.col(name).alias(f"other_{name}") for name in ("key", "node", "low", "high")])
    distance = sum(F.bit_count(F.col(name).bitwiseXOR(F.col(f"other_{name}"))) for name in ("low", "high"))
    close = (F.col("key") == F.col("other_key")) & (F.col("node") != F.col("other_node")) & (distance <= SKETCH_BITS)
    return rows.join(other, close, "left_semi").select("key", "band", "node")


def with_pivots(near: DataFrame) -> DataFrame:
    """Add to each row the ``pivot`` of its key: the text that meets most others over all of its keys."""
    sizes = near.groupBy("key").agg(F.count("node").alias("met"))
    typical = near.join(sizes, "key").groupBy("node").agg(F.sum("met").alias("met"))
    pivots = near.join(typical, "node").groupBy("key").agg(F.max(F.struct("met", "node"))["node"].alias("pivot"))
    return near.join(pivots, "key")


def shingles_of(docs: DataFrame, texts: DataFrame, nodes: DataFrame, shingle_words: int) -> DataFrame:
    """Return (node, shingles) for all ``nodes``, from one document of each."""

    def make(batch: pa.RecordBatch) -> dict[str, object]:
        sets = [shingle_set(text, shingle_words) for text in as_bytes(batch.column("text"))]
        return {"node": [xxh3_128_digest(one.tobytes()) for one in sets], "shingles": [one.view(np.int64) for one in sets]}

    ids = texts.join(nodes, "node", "left_semi").select(F.col("first_id").alias("id")).distinct()
    chosen = docs.select("doc_id", "text").join(bounded_broadcast(ids, MAX_BROADCAST), F.col("doc_id").eqNullSafe(F.col("id")), "left_semi")
    found = map_columns(chosen, make, "node binary, shingles array<long>", rows=500)
    return found.join(nodes, "node", "left_semi").dropDuplicates(["node"])


def is_link(total: Column, apart: Column, percent: int) -> Column:
    """Whether two sets of ``total`` elements together, ``apart`` of them in one set only, are similar enough."""
    return (100 + percent) * apart <= (100 - percent) * total


def links(rows: DataFrame, percent: int) -> DataFrame:
    """Return (a, b) for similar texts of different groups that share a key, as the names of their groups.

    ``rows`` has (key, group, n, delta); ``delta`` is what sets a text apart from the pivot of the key.
    """
    several = rows.groupBy("key").agg(F.min("group").alias("x"), F.max("group").alias("y")).where("x <> y").select("key")
    left = rows.join(several, "key", "left_semi")
    right = left.select(*[F.col(name).alias(f"other_{name}") for name in left.columns])
    size, other_size = F.size("delta"), F.size("other_delta")
    total = F.col("n") + F.col("other_n")
    apart = size + other_size - 2 * F.size(F.array_intersect("delta", "other_delta"))
    similar = is_link(total, F.abs(size - other_size), percent) & is_link(total, apart, percent)
    pairs = left.join(right, (F.col("key") == F.col("other_key")) & (F.col("group") < F.col("other_group")) & similar)
    return pairs.select(F.col("group").alias("a"), F.col("other_group").alias("b")).distinct()


def shingle_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 85) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, kept) for every row of ``docs`` (doc_id, text).

    Words end at ASCII white space and A-Z are lower-cased. Texts are linked if the shingles they share are at least
    ``percent`` (85 to 99) of those that either has; a text of fewer words than a shingle is one shingle. A component is
    what links reach. Its id is its smallest doc_id, and only the document of that id is ``kept``. Null texts and texts
    without words are linked with nothing. Equal sets are one node of the search, so a group of copies costs no more
    than one text. Repeated rows come back as often as given; a row without doc_id names no component, and is kept only
    if no row of its component has one. Other columns are ignored.
    """
    if not 85 <= percent < 100:
        raise ValueError("percent must be 85 to 99: the bands may miss texts that are less alike")
    every = stored(described(docs, shingle_words))
    texts = stored(every.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("first_id"), *[F.any_value(name).alias(name) for name in ("n_shingles", "bands", "low", "high")]))
    near = stored(with_pivots(stored(neighbours(texts))))
    sets = stored(shingles_of(docs, texts, near.select("node").distinct(), shingle_words))
    pivots = sets.select(F.col("node").alias("pivot"), F.col("shingles").alias("typical"))
    deltas = stored(near.select("node", "pivot").distinct().join(sets, "node").join(pivots, "pivot").select(
        "node", "pivot", F.size("shingles").alias("n"), F.size("typical").alias("pivot_n"),
        F.concat(F.array_except("shingles", "typical"), F.array_except("typical", "shingles")).alias("delta")))

    found = deltas.where(is_link(F.col("n") + F.col("pivot_n"), F.size("delta"), percent)).select(
        F.col("node").alias("a"), F.col("pivot").alias("b"))
    groups = stored(connected_components(found))
    for bands in (f"band < {FIRST_BANDS}", f"band >= {FIRST_BANDS}"):
        rows = near.where(bands).join(deltas, ["node", "pivot"]).join(groups, "node", "left").select(
            "key", F.coalesce("root", "node").alias("group"), "n", "delta")
        more = stored(links(rows, percent))
        groups = stored(connected_components(more.union(groups.select("node", "root"))))

    rooted = texts.select("node", "first_id").join(groups, "node", "left").select(
        "node", "first_id", F.coalesce("root", "node").alias("root"))
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    names = rooted.join(named, "root").select("node", "component_id")
    linked = every.join(names, "node", "left").withColumn(
        "component_id", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")))
    return linked.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
