"""Batch jobs write every table as a new version with the rows of the defining question."""

import os
import tempfile

from cinelake import queries
from cinelake.plans import jobs
from cinelake.sources.sinks import latest_version


def test_prepare_all_uses_upserted_enrichment(spark, small_root):
    out = tempfile.mkdtemp(prefix="refresh-")
    report = {r.table_name: r.n_rows for r in queries.prepare_all(spark, small_root, out).collect()}
    assert len(report) == 3 + 19 + 4
    assert report["enrichment"] == queries.enrichment_upsert(spark, small_root).count()
    titles = spark.read.parquet(latest_version(spark, os.path.join(out, jobs.DEFAULT_FOLDER, "titles")))
    assert report["titles"] == titles.count() == queries.build_titles(spark, small_root).count()
    assert report["excerpt"] == titles.filter("Type = 'Movies' AND IMDBVotes >= 10000").count()
