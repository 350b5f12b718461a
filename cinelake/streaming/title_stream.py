"""Keep the published catalogue and its money tables current while enrichment answers land.

The wide table is built and written once. Each micro-batch then takes the titles whose answers it holds, replaces their
enrichment columns and adds these rows to a ``ChangeTable``; no source is joined again. The money tables are derived
from the merged titles after each batch, so they always agree with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.plans.finances import money_by_year, roi_table
from cinelake.plans.titles import ENRICHED, build_titles
from cinelake.session import join_path
from cinelake.sources.sinks import latest_version, read_latest, write_version
from cinelake.sources.tables import Sources
from cinelake.streaming.change_table import ChangeTable
from cinelake.streaming.enrichment_stream import EnrichmentMerger, run_enrichment_stream

MONEY_TABLES = {"roi_table": roi_table, "money_by_year": money_by_year}


class TitleRefresher(EnrichmentMerger):
    """The ``foreachBatch`` function: after the enrichment, update the titles touched and publish the money tables."""

    def __init__(self, enrichment: DataFrame, titles: DataFrame, out_root: str):
        super().__init__(enrichment, out_root)
        self.titles, self.out_root = titles, out_root
        self.changed = ChangeTable(titles.sparkSession, join_path(out_root, "title_changes"), titles.schema, ["tconst"])

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        super().__call__(batch, batch_id)
        touched = batch.select("tconst").distinct()
        entries = self.target.read(batch_id + 1, self.target.buckets_of(touched)).join(touched, "tconst", "left_semi")
        new = entries.selectExpr("tconst", "present", f"struct({', '.join(f'{value} AS {name}' for name, value in ENRICHED.items())}) AS new")
        rows = self.titles.join(new, "tconst").withColumns(
            {name: F.when(F.col("present"), F.col(f"new.{name}")).otherwise(F.col(name)) for name in ENRICHED})
        self.changed.write(rows.select(self.titles.columns), batch_id)
        self.publish(batch_id + 1)

    def current(self, before: int = 1 << 62) -> DataFrame:
        """All titles as batches before ``before`` left them."""
        changed = self.changed.read(before)
        return self.titles.join(changed.select("tconst"), "tconst", "left_anti").unionByName(changed)

    def publish(self, before: int) -> None:
        for name, derive in MONEY_TABLES.items():
            write_version(derive(self.current(before)), join_path(self.out_root, name))


def run_title_stream(src: Sources, find_path: str, detail_path: str, out_root: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every answer available now, then return the published titles.

    Tables and progress are kept under ``out_root``. A rerun resumes after the last committed batch; a batch that was
    cut off runs again and gives the same rows.
    """
    spark, base = src.spark, join_path(out_root, "first_titles")
    if latest_version(spark, base) is None:
        write_version(build_titles(src), base)
    refresher = TitleRefresher(src.enrichment, read_latest(spark, base), out_root)
    if latest_version(spark, join_path(out_root, list(MONEY_TABLES)[-1])) is None:
        refresher.publish(0)
    run_enrichment_stream(spark, find_path, detail_path, src.enrichment, out_root,
                          max_files_per_trigger=max_files_per_trigger, merger=refresher)
    return refresher.current()
