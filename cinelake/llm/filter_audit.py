"""How text filters interact: what each removes at each place of every order in which they may run.

The documents are read as a stream, a part of the files at a time. Four filters judge a text by itself. The fifth removes
repeats of a text, and which document comes first is known only when all have been seen. So the stream keeps each text's
smallest id so far; when a smaller one arrives, what was counted for the earlier document is taken back and counted anew.
The counts by filters failed are few, and all orders follow from them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import permutations

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from xxhash import xxh3_128_digest

from cinelake.llm.common import as_bytes, map_columns, shared_dir
from cinelake.sources.streams import stream_parquet

FILTERS = "ABCDE"
CAPITALS, SPECIAL = bytes(range(65, 91)), b"#$%&*|"
CONTINUATION = bytes(range(128, 192))  # bytes that begin no character
# The ids of about so many bytes of documents are kept together as one state of the stream.
GROUP_BYTES = 16 << 20
CELL = ["part", "fails", "good", "toxic"]


def failed_filters(text: bytes | None) -> str:
    """The letters of the filters that a text fails by itself.

    A: fewer than 200 words. B: under half of the words are distinct. C: over 3 % of the characters are capitals A-Z.
    D: it holds one of # $ % & * |. Words end at ASCII white space; a null text is an empty one.
    """
    text = text or b""
    words = text.split()
    capitals = len(text) - len(text.translate(None, CAPITALS))
    characters = len(text.translate(None, CONTINUATION))
    failed = (
        len(words) < 200,
        100 * len(set(words)) < 50 * len(words),
        100 * capitals > 3 * characters,
        len(text.translate(None, SPECIAL)) < len(text),
    )
    return "".join(letter for letter, fails in zip(FILTERS, failed, strict=False) if fails)


def judged(docs: DataFrame, labels: DataFrame, groups: int) -> DataFrame:
    """Each document as (bucket, text_id, doc_id, part, fails, good, toxic, n), with n = 1.

    Documents without an id repeat no other, so they all share one entry of their own.
    """

    def make(batch: pa.RecordBatch) -> dict[str, object]:
        texts = as_bytes(batch.column("text"))
        ids = [xxh3_128_digest(text or b"") for text in texts]
        return {"doc_id": batch.column("doc_id"), "part": batch.column("lang"), "fails": [failed_filters(x) for x in texts],
                "text_id": ids, "bucket": [int.from_bytes(x[:8], "little") % groups for x in ids]}

    rows = map_columns(docs.select(F.col("doc_id").cast("long"), "text", "lang"), make,
                       "doc_id long, part string, fails string, text_id binary, bucket int")
    marks = labels.where("doc_id is not null").groupBy(F.col("doc_id").alias("labelled")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    no_id = F.col("doc_id").isNull()
    return rows.join(marks, F.col("doc_id") == F.col("labelled"), "left").select(
        F.when(no_id, 0).otherwise(F.col("bucket")).alias("bucket"),
        F.when(no_id, F.lit(b"")).otherwise(F.col("text_id")).alias("text_id"),
        F.coalesce("doc_id", F.lit(0)).alias("doc_id"),
        F.coalesce("part", F.lit("")).alias("part"), "fails",
        F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic"),
        F.lit(1).cast("long").alias("n"))


def is_later(rows: pd.DataFrame) -> pd.Series:
    """Whether a smaller doc_id holds the same text."""
    return rows["doc_id"] > rows.groupby("text_id")["doc_id"].transform("min")


def combined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The same documents in fewer rows: of the repeats in a batch only their number is kept, with the smallest id."""
    for rows in batches:
        keys = ["bucket", "text_id", "later", *CELL]
        few = rows.assign(later=is_later(rows)).groupby(keys, as_index=False).agg(doc_id=("doc_id", "min"), n=("n", "sum"))
        yield few[rows.columns]


def settle(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Count new documents as the first with their text or as later ones, and move earlier firsts that no longer are.

    The state holds the first documents of all texts of a bucket.
    """
    new = pd.concat(batches)[["text_id", "doc_id", *CELL, "n"]].assign(counted=0)
    old = [pa.ipc.open_stream(state.get[0]).read_pandas().assign(counted=1)] if state.exists else []
    rows = pd.concat([new, *old], ignore_index=True)
    later = is_later(rows)
    first = rows[~later].groupby(["text_id", "doc_id", *CELL], as_index=False)["n"].sum()
    table = pa.Table.from_pandas(first, preserve_index=False)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    state.update((sink.getvalue().to_pybytes(),))
    # A document that was counted as first and stays so changes nothing.
    rows["first"] = rows["n"] * ((~later).astype(int) - rows["counted"])
    rows["later"] = rows["n"] * later
    yield rows.groupby(CELL, as_index=False)[["first", "later"]].sum()


def count_failures(spark: SparkSession, path: str, labels: DataFrame, batches: int = 4) -> DataFrame:
    """Return (part, fails, good, toxic, n): how many documents of the table at ``path`` fail which filters.

    The files are read in about ``batches`` parts; their number and order change no result. Progress, state and counts
    are kept in the shared folder, so a lost executor costs the running part at most.
    """
    docs = spark.read.parquet(path)
    files = docs.inputFiles()
    file = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    size = file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(file).getLength()
    stream = stream_parquet(spark, path, docs.schema, max(1, -(-len(files) // batches)))
    rows = judged(stream, labels, max(64, size // GROUP_BYTES))
    counts = "part string, fails string, good boolean, toxic boolean, first long, later long"
    changes = rows.mapInPandas(combined, rows.schema).groupBy("bucket").applyInPandasWithState(
        settle, counts, "firsts binary", "append", GroupStateTimeout.NoTimeout)
    folder = f"{shared_dir(spark)}/audit-{uuid.uuid4().hex}"
    query = changes.writeStream.format("parquet").option("path", f"{folder}/counts").option(
        "checkpointLocation", f"{folder}/progress").trigger(availableNow=True).start()
    query.awaitTermination()
    totals = spark.read.schema(counts).parquet(f"{folder}/counts").groupBy(*CELL).agg(F.sum("first").alias("first"), F.sum("later").alias("later"))
    return totals.select("part", "good", "toxic", F.inline(F.array(
        F.struct("fails", F.col("first").alias("n")), F.struct(F.concat("fails", F.lit("E")).alias("fails"), F.col("later").alias("n")),
    ))).where("n > 0").select(*CELL, "n")


def order_report(failures: DataFrame) -> DataFrame:
    """What happens at each step of every order of the filters, from the counts of ``count_failures``.

    Per part, order and step: documents ``kept`` after it, ``removed`` by it, ``redundant`` (they fail it, but an earlier
    step removed them), ``unique_fails`` (they fail no other filter), those removed that are labelled good or toxic, and
    ``shapley``: what the step's filter removes, summed over all orders.
    """
    orders = F.explode(F.lit(["".join(order) for order in permutations(FILTERS)])).alias("filter_order")
    steps = failures.select("*", orders).select("*", F.explode(F.lit([1, 2, 3, 4, 5])).alias("step"))
    steps = steps.withColumns({"letter": F.expr("substring(filter_order, step, 1)"), "before": F.expr("substring(filter_order, 1, step - 1)")})
    fails, gone = "contains(fails, letter)", "translate(before, fails, '') <> before"
    counted = {
        "kept": f"NOT {fails} AND NOT {gone}", "removed": f"{fails} AND NOT {gone}", "redundant": f"{fails} AND {gone}",
        "unique_fails": "fails = letter", "good_lost": f"{fails} AND NOT {gone} AND good", "toxic_lost": f"{fails} AND NOT {gone} AND toxic",
    }
    rows = steps.groupBy("part", "filter_order", "step", "letter").agg(
        *[F.expr(f"sum(if({condition}, n, 0))").alias(name) for name, condition in counted.items()])
    return rows.withColumn("shapley", F.expr("sum(removed) OVER (PARTITION BY part, letter)")).select(
        "part", "filter_order", F.col("step").cast("int").alias("step"), *counted, "shapley")


def audit_filters(spark: SparkSession, path: str, labels: DataFrame, batches: int = 4) -> DataFrame:
    """Report every order of five filters over the documents (doc_id, text, lang) stored at ``path``.

    ``labels`` (doc_id, quality, toxic) tell good and toxic documents; unlabelled ones are neither. A part is a value of
    ``lang``, with null as the empty string. Filters A to D are those of ``failed_filters``; a document fails E if a smaller
    doc_id of the table has the same text. Documents without a doc_id repeat nothing, and rows that repeat a doc_id with
    its text count one by one. An empty table has no rows. Other columns are ignored.
    """
    return order_report(count_failures(spark, path, labels, batches))
