"""Keep the enrichment table current from the landing areas with Structured Streaming.

Both landing tables are read as file streams and merged into one stream of
answers. Each micro-batch (``foreachBatch``) adds its answers to two state
tables - the newest usable resolve answer per title and the newest usable
details answer per (title, kind) - recomputes the entries of the titles it
touched from that state, and adds them to the target table. All three are
``ChangeTable``s: a batch reads the buckets of its titles and writes only what
it changed.

Versions are ordered by (fetched_at, response_id), never by arrival, so a late
older answer cannot override a newer one, a details answer that lands before
its resolve answer waits in the state until the resolve answer arrives, and
repeats are applied once. Hence the final table equals the batch upsert over
the whole input whatever the micro-batch boundaries.

Durability: Spark's checkpoint records which input files each batch read and
which batches committed. Every batch names its changes by the batch id and
reads those of earlier batches only, so a batch re-run after a crash
recomputes the same output, and a restarted query resumes after the last
committed batch. Nothing is kept in memory
between batches and no executor holds state of its own.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cinelake.plans import enrichment as enr
from cinelake.schemas import DETAIL_BODY, DETAIL_RESPONSES, ENRICHMENT, FIND_BODY, FIND_RESPONSES
from cinelake.session import join_path
from cinelake.sources.streams import stream_parquet
from cinelake.streaming.change_table import ChangeTable

ANSWER_COLUMNS = ["source", "response_id", "tconst", "kind", "remote_id", "http_status", "fetched_at", "landed_at",
                  "body"]


def answers_stream(spark: SparkSession, find_path: str, detail_path: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Both landing areas as one stream of answers with a ``source`` column."""
    find = stream_parquet(spark, find_path, FIND_RESPONSES, max_files_per_trigger).select(
        F.lit("find").alias("source"), "response_id", "tconst", F.lit(None).cast("string").alias("kind"),
        F.lit(None).cast("bigint").alias("remote_id"), "http_status", "fetched_at", "landed_at", "body")
    detail = stream_parquet(spark, detail_path, DETAIL_RESPONSES, max_files_per_trigger).select(F.lit("detail").alias("source"), *ANSWER_COLUMNS[1:])
    return find.unionByName(detail)


def newest() -> list[Column]:
    return [F.desc("fetched_at"), F.desc("response_id")]


# An entry of the target; a title that has none is marked, as it may have had one before.
ENTRY = StructType([*ENRICHMENT.fields]).add("present", "boolean")


def _target(spark: SparkSession, out_root: str) -> ChangeTable:
    return ChangeTable(spark, join_path(out_root, "target"), ENTRY, ["tconst"])


class EnrichmentMerger:
    """The ``foreachBatch`` function: fold one micro-batch into state and target tables under ``out_root``."""

    def __init__(self, base: DataFrame, out_root: str):
        spark = base.sparkSession
        self.base = base.select(*enr.ENRICHMENT_COLUMNS)
        self.finds = ChangeTable(spark, join_path(out_root, "state_find"), FIND_RESPONSES, ["tconst"], newest())
        self.details = ChangeTable(spark, join_path(out_root, "state_detail"), DETAIL_RESPONSES, ["tconst", "kind"], newest())
        self.target = _target(spark, out_root)
        self.quarantine_root = join_path(out_root, "quarantine")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        find_new = batch.filter(F.col("source") == "find").select(*FIND_RESPONSES.fieldNames())
        detail_new = batch.filter(F.col("source") == "detail").select(*DETAIL_RESPONSES.fieldNames())

        quarantine = enr.response_quarantine(find_new, detail_new)
        quarantine.write.mode("errorifexists").parquet(
            join_path(self.quarantine_root, f"batch={batch_id:015d}-{uuid.uuid4().hex[:8]}"))
        self.finds.write(enr.slimmed(find_new, FIND_BODY), batch_id)
        self.details.write(enr.slimmed(detail_new, DETAIL_BODY), batch_id)

        # Titles this batch touched: their entry is recomputed from the new state.
        touched = batch.select("tconst").distinct()
        near = self.target.buckets_of(touched)
        finds, details = (table.read(batch_id + 1, near).join(touched, "tconst", "left_semi") for table in (self.finds, self.details))
        entries = enr.normalise_responses(finds, details).select(*enr.ENRICHMENT_COLUMNS, F.lit(True).alias("present"))
        # One without an entry falls back to its row in the original table.
        self.target.write(touched.join(entries, "tconst", "left").withColumn("present", F.coalesce("present", F.lit(False))), batch_id)
        batch.unpersist()


def _last_batch(spark: SparkSession, folder: str, prefix: str) -> int:
    """The highest batch number that names an entry of ``folder``, or -1."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in fs.listStatus(path)] if fs.exists(path) else []
    numbers = [name.removeprefix(prefix).split("-")[0] for name in names if name.startswith(prefix)]
    return max((int(number) for number in numbers if number.isdigit()), default=-1)


def stream_key(*parts: str) -> str:
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]


def run_enrichment_stream(spark: SparkSession, find_path: str, detail_path: str, base: DataFrame, out_root: str,
                          checkpoint: str | None = None, max_files_per_trigger: int | None = None,
                          merger: EnrichmentMerger | None = None) -> DataFrame:
    """Process every answer available now, then return the target table.

    ``checkpoint`` holds the progress, by default beside the tables under ``out_root``, so that neither is lost
    without the other. A rerun resumes after the last committed batch; with a checkpoint that does not belong to the
    tables it raises a ValueError. ``merger`` may do more with each batch than keep the enrichment table.
    """
    checkpoint = checkpoint or join_path(out_root, "progress")
    done = _last_batch(spark, join_path(checkpoint, "commits"), "")
    written = _last_batch(spark, join_path(out_root, "target"), "v=")
    # A run that was cut off may have written one batch that it did not commit.
    if not done <= written <= done + 1:
        raise ValueError(f"{checkpoint} ends with batch {done}, but the tables under {out_root} with batch {written}")
    merger = merger or EnrichmentMerger(base, out_root)
    query = (
        answers_stream(spark, find_path, detail_path, max_files_per_trigger)
        .writeStream.foreachBatch(merger)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return current_target(spark, out_root, base)


def current_target(spark: SparkSession, out_root: str, base: DataFrame) -> DataFrame:
    """``base`` with all entries that the stream has changed so far."""
    changed = _target(spark, out_root).read(1 << 62)
    entries = changed.where("present").select(*enr.ENRICHMENT_COLUMNS)
    return base.select(*enr.ENRICHMENT_COLUMNS).join(entries.select("tconst"), "tconst", "left_anti").unionByName(entries)


def quarantined(spark: SparkSession, out_root: str) -> DataFrame:
    """All quarantined answers seen by the stream so far, once per (source, response_id)."""
    schema = "source string, response_id bigint, tconst string, http_status int, reason string"
    return spark.read.schema(schema).option("recursiveFileLookup", "true") \
        .parquet(join_path(out_root, "quarantine")).dropDuplicates(["source", "response_id"])
