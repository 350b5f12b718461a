"""Lines that repeat across documents, exactly or with one word changed, added or left out.

Two lines are one word apart if leaving out one word makes them equal: the same word's place in both, or one word of
the longer only. So each line is stored under hashes of all its variants with one word left out, and lines that meet
under a hash are compared. Most lines have no such neighbour, so variants are made only for lines that share half of
their words, at the start or at the end, with another line: one change leaves one of the halves intact. The shared
halves are marked in a bitmap of fixed size, which lets a few other lines pass but misses none.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cinelake.llm.common import cut_lineage, map_columns, stored

MODULUS, BASE = (1 << 61) - 1, 1_000_003


def half_keys(words: list[bytes]) -> set[int]:
    """Hashes of the first and last words of a line that survive a change of one word in the other half."""
    found = set()
    for half in {len(words) // 2, (len(words) + 1) // 2}:
        for tag, part in ((0, words[:half]), (1, words[-half:])):
            found.add(xxh64_intdigest(b" ".join(part), 2 * half + tag) >> 1)
    return found


def variants(words: list[bytes]) -> list[tuple[int, str]]:
    """Keys of a line, each with its kind.

    ``same``: one word left out, with its place, so lines of equal length meet if they differ in that word alone.
    ``long``: one word left out; ``short``: the whole line. Under these a line meets those with one word more.
    """
    codes = [xxh64_intdigest(word) % MODULUS for word in words]
    before = list(accumulate(codes, lambda total, code: (total * BASE + code) % MODULUS, initial=7))
    found = {(before[-1], "short")}
    after, power = 0, 1
    for place in range(len(words) - 1, -1, -1):
        left = (before[place] * power + after) % MODULUS
        found.add((left, "long"))
        found.add(((left * BASE + 1 + place) % MODULUS, "same"))
        after, power = (after + codes[place] * power) % MODULUS, power * BASE % MODULUS
    return sorted(found)


def within_one_word(a: str, b: str) -> bool:
    """Whether one word changed, added or left out turns ``a`` into ``b``."""
    a, b = sorted((a.split(), b.split()), key=len)
    if len(b) - len(a) > 1:
        return False
    start = next((i for i, word in enumerate(a) if word != b[i]), len(a))
    return a[start + (len(a) == len(b)) :] == b[start + 1 :]


def repeated_lines(docs: DataFrame, min_words: int = 5, bitmap_bits: int = 26) -> DataFrame:
    """Return (doc_id, line, first_doc, first_line, kind) of every line that an earlier line makes redundant.

    Lines are what line breaks separate, numbered from 0, and compared by their words in lower case. ``kind`` is
    ``exact``, or ``near`` if an earlier line is one word apart; earlier is a smaller doc_id, then a smaller number.
    Every line with a word takes part; those of fewer than ``min_words`` words are redundant only if repeated exactly,
    as one word is much of what they say. Null and empty texts have no such lines, and rows without a doc_id take no
    part. Rows that repeat a doc_id count as one document. The bitmap of shared halves has
    two to the power ``bitmap_bits`` bits; more bits save work on very large inputs and change no result.
    """
    docs = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    lines = stored(_line_table(docs, min_words))
    firsts = lines.groupBy("hash").agg(F.min(F.struct("doc_id", "line")).alias("first"))
    near = cut_lineage(_near_lines(_lines_with_neighbours(docs, lines, min_words, bitmap_bits)))
    found = lines.select("doc_id", "line", "hash").join(firsts, "hash").join(near, "hash", "left")
    original = F.coalesce("earlier", "first")
    return found.where("earlier IS NOT NULL OR struct(doc_id, line) <> first").select(
        "doc_id", "line", original["doc_id"].alias("first_doc"), original["line"].alias("first_line"),
        F.when(F.col("earlier").isNotNull(), "near").otherwise("exact").alias("kind"),
    ).distinct()


def _lines(batch: pa.RecordBatch, min_words: int = 1) -> Iterator[tuple[object, int, list[bytes]]]:
    for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
        for number, line in enumerate((text or "").lower().encode().split(b"\n")):
            words = line.split()
            if len(words) >= min_words:
                yield doc_id, number, words


def _line_hash(words: list[bytes]) -> int:
    return xxh64_intdigest(b" ".join(words)) - (1 << 63)


def _line_table(docs: DataFrame, min_words: int) -> DataFrame:
    """(doc_id, line, hash, halves) of each line with a word; only lines of ``min_words`` words have halves."""

    def make(batch: pa.RecordBatch) -> dict[str, object]:
        rows = [
            (doc, number, _line_hash(words), sorted(half_keys(words)) if len(words) >= min_words else [])
            for doc, number, words in _lines(batch)
        ]
        return {name: [row[i] for row in rows] for i, name in enumerate(("doc_id", "line", "hash", "halves"))}

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_columns(docs, make, f"doc_id {kind}, line int, hash long, halves array<long>", rows=500)


def _lines_with_neighbours(docs: DataFrame, lines: DataFrame, min_words: int, bitmap_bits: int) -> DataFrame:
    """(hash, place, text) of the first of each different line that shares a half with another one."""
    halves = lines.select("hash", F.explode("halves").alias("half")).groupBy("half").agg(F.min("hash").alias("a"), F.max("hash").alias("b"))
    bit = F.expr(f"(half & {(1 << bitmap_bits) - 1}L) + 1")
    parts = halves.where("a <> b").groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")
    )
    bitmap = bytearray(max(1 << bitmap_bits >> 3, 4096))
    for part, bits in parts.collect():
        bitmap[(part - 1) * 4096 : part * 4096] = bits
    shared = docs.sparkSession.sparkContext.broadcast(bytes(bitmap))

    def make(batch: pa.RecordBatch) -> dict[str, object]:
        marks, mask = shared.value, (1 << bitmap_bits) - 1
        out: dict[str, list] = {"hash": [], "place": [], "text": []}
        for doc_id, number, words in _lines(batch, min_words):
            if any(marks[(half & mask) >> 3] >> (half & 7) & 1 for half in half_keys(words)):
                out["hash"].append(_line_hash(words))
                out["place"].append({"doc_id": doc_id, "line": number})
                out["text"].append(b" ".join(words).decode())
        return out

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = map_columns(docs, make, f"hash long, place struct<doc_id: {kind}, line: int>, text string", rows=500)
    return cut_lineage(found.groupBy("hash").agg(F.min(F.struct("place", "text")).alias("one")).select("hash", "one.*"))


def _near_lines(lines: DataFrame) -> DataFrame:
    """(hash, earlier): for lines that have one, the earliest line one word apart that comes before them."""
    place = lines.schema["place"].dataType.simpleString()

    def make(batch: pa.RecordBatch) -> dict[str, object]:
        out: dict[str, list] = {"key": [], "kind": [], "place": []}
        for own, text in zip(batch.column("place").to_pylist(), batch.column("text").to_pylist(), strict=True):
            found = variants(text.encode().split())
            out["key"] += [key for key, _ in found]
            out["kind"] += [kind for _, kind in found]
            out["place"] += [own] * len(found)
        return out

    keyed = map_columns(lines.select("place", "text"), make, f"key long, kind string, place {place}", rows=200)
    # All lines under a key that complement each other are one word apart, so the earliest of them is enough.
    lowest = keyed.groupBy("key").agg(*[F.min(F.when(F.col("kind") == kind, F.col("place"))).alias(kind) for kind in ("same", "long", "short")])
    partner = F.when(F.col("kind") == "same", F.col("same")).when(F.col("kind") == "long", F.col("short")).otherwise(F.col("long"))
    met = keyed.join(lowest.where("same IS NOT NULL OR (long IS NOT NULL AND short IS NOT NULL)"), "key")
    pairs = met.select("place", partner.alias("earlier")).where("earlier < place").distinct()
    others = lines.select(F.col("place").alias("earlier"), F.col("text").alias("other_text"))

    def verify(batch: pa.RecordBatch) -> dict[str, object]:
        both = zip(batch.column("text").to_pylist(), batch.column("other_text").to_pylist(), strict=True)
        keep = pa.array([within_one_word(*pair) for pair in both], pa.bool_())
        return {name: batch.column(name).filter(keep) for name in ("hash", "earlier")}

    rows = pairs.join(lines, "place").join(others, "earlier").select("hash", "earlier", "text", "other_text")
    return map_columns(rows, verify, f"hash long, earlier {place}").groupBy("hash").agg(F.min("earlier").alias("earlier"))


def drop_repeated_lines(docs: DataFrame, min_words: int = 5) -> DataFrame:
    """``docs`` with redundant lines taken out of ``text``, and ``dropped_lines``, the sorted numbers they had."""
    docs = docs.drop("dropped_lines")
    found = repeated_lines(docs, min_words).groupBy(F.col("doc_id").alias("repeating_doc")).agg(F.sort_array(F.collect_set("line")).alias("dropped_lines"))
    joined = docs.join(found.hint("shuffle_hash"), F.col("doc_id") == F.col("repeating_doc"), "left").drop("repeating_doc")
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("dropped_lines", i)), "\n")
    return joined.select(
        *[F.when(F.col("dropped_lines").isNull(), F.col("text")).otherwise(kept).alias(name) if name == "text" else F.col(f"`{name}`") for name in docs.columns],
        F.coalesce("dropped_lines", F.array().cast("array<int>")).alias("dropped_lines"),
    )
