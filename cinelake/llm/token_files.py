"""Token ids of documents as flat binary files that training jobs map into memory.

A folder holds, for each part, ``<part>.bin`` (all ids, unsigned integers, little-endian), ``<part>.idx`` (where each
document starts in it and where the last one ends, unsigned 64-bit) and ``<part>.ids`` (the doc_ids, signed 64-bit).
The table ``parts`` beside them lists the parts in order, with their counts, the width of an id and ``base``: how many
ids all earlier parts hold. A document's place in the whole corpus is its part's base plus its start in the part.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.llm.common import bound_batches, returning_memory

# Stands for a null doc_id in the .ids files.
NO_ID = -(2**63)


# How byte-level vocabularies write a byte: as its Latin-1 character if that is visible, else as one from U+0100 on.
_HIDDEN = [*range(33), *range(127, 161), 173]
BYTE_CHARACTERS = {byte: 256 + i for i, byte in enumerate(_HIDDEN)}


class WordEncoder:
    """Encodes texts word by word, for vocabularies whose tokens never hold or cross white space.

    Words repeat, so their ids are kept: in two generations of about ``keep`` words each, of which the older is
    dropped when the younger is full. Memory is bounded and frequent words stay.
    """

    def __init__(self, tokenizer_file: str, keep: int = 80_000) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.packed = [number.tobytes() for number in np.arange(self.tokenizer.get_vocab_size(), dtype=self.dtype)]
        self.merge = self.tokenizer.model.tokenize
        self.keep, self.young, self.old = keep, {}, {}
        # Lower-case words of letters alone can go to the vocabulary's merges directly, if it treats them as one piece.
        self.direct = all(self._merged(word) == self._whole(word) for word in ("the", "naïve", "straße", "слово", "語"))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian bytes; a null text has none."""
        split = [(text or "").replace("\n", " ").split(" ") for text in texts]
        known = self.young
        for word in set().union(*split).difference(known):
            known[word] = self.old.get(word) or self._learn(word)
        coded = [b"".join(map(known.__getitem__, part)) for part in split]
        if len(known) > self.keep:
            self.young, self.old = {}, known
        return coded

    def _learn(self, word: str) -> bytes:
        stem = word[:-1] if word[-1:] in (".", ",") else word
        lower = stem.lower()
        composed = stem.isascii() or (is_normalized("NFC", stem) and "Σ" not in stem)
        if not (self.direct and composed and lower.isalpha()):
            return self._whole(word)
        ids = self.young.get(lower) or self.old.get(lower)
        if ids is None:
            ids = self.young[lower] = self._merged(lower)
        return ids if stem is word else ids + self._mark(word[-1])

    def _mark(self, mark: str) -> bytes:
        if mark not in self.young:
            self.young[mark] = self._whole(mark)
        return self.young[mark]

    def _whole(self, word: str) -> bytes:
        return b"".join([self.packed[i] for i in self.tokenizer.encode(word, add_special_tokens=False).ids])

    def _merged(self, word: str) -> bytes:
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(BYTE_CHARACTERS)
        return b"".join([self.packed[token.id] for token in self.merge(word)])


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 1, order: tuple[str, ...] = ("doc_id",)
) -> DataFrame:
    """Encode all texts of ``docs`` (doc_id, text) into token files under ``folder`` and return its table of parts.

    Documents are laid out in ascending ``order``, nulls first; each ends with ``end_id``, so a null or empty text
    is that id alone. Repeated rows are written as often as given; an empty table gives no part.
    ``folder`` is a new folder that all executors reach, as a path or URI. Every attempt of a task writes files of
    its own name, and the table of parts lists those of finished tasks only, so lost executors leave no gap.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = WordEncoder(tokenizer_file), TaskContext.get().partitionId()
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        name = f"part-{part:06d}-{uuid.uuid4().hex}"
        end = np.array([end_id], encoder.dtype).tobytes()
        total = count = 0
        with (
            store.open_output_stream(f"{path}/{name}.bin") as ids,
            store.open_output_stream(f"{path}/{name}.idx") as starts,
            store.open_output_stream(f"{path}/{name}.ids") as names,
        ):
            starts.write(np.zeros(1, "<u8").tobytes())
            for batch in batches:
                for at in range(0, batch.num_rows, 1000):
                    rows = batch.slice(at, 1000)
                    coded = encoder.encode(rows.column("text").to_pylist())
                    for one in coded:
                        ids.write(one + end)
                    sizes = np.array([len(one) // encoder.dtype.itemsize + 1 for one in coded], np.uint64)
                    starts.write((np.cumsum(sizes) + np.uint64(total)).astype("<u8").tobytes())
                    names.write(np.array(rows.column("doc_id").fill_null(NO_ID), "<i8").tobytes())
                    total, count = total + int(sizes.sum()), count + rows.num_rows
        if count:
            yield pa.RecordBatch.from_pylist(
                [{"part": part, "name": name, "n_docs": count, "n_tokens": total, "width": encoder.dtype.itemsize}]
            )

    bound_batches(docs.sparkSession)
    laid = docs.select(F.col("doc_id").cast("long"), "text", *[F.col(c).alias(f"order_{i}") for i, c in enumerate(order)])
    keys = [f"order_{i}" for i in range(len(order))]
    parts = (
        laid.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .select("doc_id", "text")
        .mapInArrow(returning_memory(write), "part long, name string, n_docs long, n_tokens long, width long")
    )
    spark = docs.sparkSession
    parts.write.parquet(f"{folder}/parts-written")
    # One row a file, so a running sum over all of them is small.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    spark.read.parquet(f"{folder}/parts-written").withColumn(
        "base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0))
    ).write.parquet(f"{folder}/parts")
    return spark.read.parquet(f"{folder}/parts")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return (doc_id, start, n_tokens, ids) of every document in ``folder``.

    ``start`` counts the ids of all documents before it; ``ids`` holds its own as little-endian unsigned 32-bit
    integers. Files are mapped into memory where the store allows it, and read in ranges elsewhere.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)

        def opened(name: str) -> pa.NativeFile:
            if isinstance(store, fs.LocalFileSystem):
                return pa.memory_map(f"{path}/{name}")
            return store.open_input_file(f"{path}/{name}")

        for row in (row for batch in batches for row in batch.to_pylist()):
            with opened(row["name"] + ".bin") as data, opened(row["name"] + ".idx") as idx, opened(row["name"] + ".ids") as names:
                starts = np.frombuffer(idx.read(), "<u8").astype(np.int64)
                doc_ids = np.frombuffer(names.read(), "<i8")
                for at in range(0, row["n_docs"], 500):
                    own = starts[at : at + 501]
                    first, last = int(own[0]), int(own[-1])
                    data.seek(first * row["width"])
                    raw = np.frombuffer(data.read((last - first) * row["width"]), f"<u{row['width']}").astype("<u4")
                    ids = [raw[a - first : b - first].tobytes() for a, b in zip(own[:-1].tolist(), own[1:].tolist(), strict=True)]
                    part = doc_ids[at : at + 500]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(part, pa.int64(), mask=part == NO_ID),
                            pa.array(own[:-1] + row["base"], pa.int64()),
                            pa.array(np.diff(own), pa.int64()),
                            pa.array(ids, pa.binary()),
                        ],
                        names=["doc_id", "start", "n_tokens", "ids"],
                    )

    parts = spark.read.parquet(f"{folder}/parts").select("part", "name", "n_docs", "base", "width")
    return parts.repartition(max(1, parts.count())).mapInArrow(returning_memory(read), "doc_id long, start long, n_tokens long, ids binary")
