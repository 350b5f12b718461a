"""The streaming upsert ends in the same table as the batch upsert, across batches and restarts."""

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cinelake.plans import enrichment
from cinelake.plans.titles import build_titles
from cinelake.sources.sinks import read_latest
from cinelake.sources.tables import Sources
from cinelake.streaming.enrichment_stream import current_target, quarantined, run_enrichment_stream
from cinelake.streaming.title_stream import MONEY_TABLES, run_title_stream


def _land_in_chunks(spark, df, folder, n_chunks, first, last):
    """Write rows ordered by landed_at into numbered files ``first``..``last - 1`` of ``n_chunks``."""
    pdf = df.orderBy("landed_at", "response_id").toPandas()
    size = -(-len(pdf) // n_chunks)
    os.makedirs(folder, exist_ok=True)
    for i in range(first, last):
        part = pdf.iloc[i * size:(i + 1) * size].copy()
        for c in ("fetched_at", "landed_at"):
            part[c] = part[c].astype("datetime64[us]")
        pq.write_table(pa.Table.from_pandas(part, preserve_index=False), os.path.join(folder, f"chunk-{i:03d}.parquet"))


def _same(a, b):
    return sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))


def test_stream_equals_batch_with_restart(spark, small_root):
    src = Sources(spark, small_root)
    work = tempfile.mkdtemp(prefix="stream-test-")
    find_dir, detail_dir = os.path.join(work, "find"), os.path.join(work, "detail")
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    # first run sees the first half of the landed files, in several micro-batches
    _land_in_chunks(spark, src.find_responses, find_dir, 6, 0, 3)
    _land_in_chunks(spark, src.detail_responses, detail_dir, 6, 0, 3)
    run_enrichment_stream(spark, find_dir, detail_dir, src.enrichment, out, ckpt, max_files_per_trigger=1)
    # the rest lands while the job is stopped; a restart resumes from the checkpoint
    _land_in_chunks(spark, src.find_responses, find_dir, 6, 3, 6)
    _land_in_chunks(spark, src.detail_responses, detail_dir, 6, 3, 6)
    got = run_enrichment_stream(spark, find_dir, detail_dir, src.enrichment, out, ckpt, max_files_per_trigger=2)
    expected = enrichment.enrichment_upsert(src.enrichment, src.find_responses, src.detail_responses)
    assert _same(got, expected)
    # a further restart with no new input changes nothing
    again = run_enrichment_stream(spark, find_dir, detail_dir, src.enrichment, out, ckpt)
    assert _same(again, expected)
    assert _same(current_target(spark, out, src.enrichment), expected)
    q = sorted(quarantined(spark, out).collect())
    assert q == sorted(enrichment.response_quarantine(src.find_responses, src.detail_responses).collect())

    # progress that belongs to other tables is refused, and tables without their progress too
    with pytest.raises(ValueError):
        run_enrichment_stream(spark, find_dir, detail_dir, src.enrichment, os.path.join(work, "new"), ckpt)
    with pytest.raises(ValueError):
        run_enrichment_stream(spark, find_dir, detail_dir, src.enrichment, out, os.path.join(work, "new"))


def test_stream_query_entry(spark, small_root):
    from cinelake import queries
    src = Sources(spark, small_root)
    got = queries.enrichment_stream_upsert(spark, small_root, out=tempfile.mkdtemp(prefix="stream-q-"))
    assert _same(got, enrichment.enrichment_upsert(src.enrichment, src.find_responses, src.detail_responses))


def test_title_stream_equals_a_new_build_after_a_restart(spark, small_root, tmp_path):
    src = Sources(spark, small_root)
    folders = [f"{tmp_path}/find", f"{tmp_path}/detail"]
    for first, last in ((0, 2), (2, 4)):
        for folder, landed in zip(folders, (src.find_responses, src.detail_responses), strict=True):
            _land_in_chunks(spark, landed, folder, 4, first, last)
        got = run_title_stream(src, *folders, f"{tmp_path}/out", max_files_per_trigger=1 + first)
    want = build_titles(src.replace(enrichment=enrichment.enrichment_upsert(src.enrichment, src.find_responses, src.detail_responses)))
    assert _same(got, want)
    for name, derive in MONEY_TABLES.items():
        assert _same(read_latest(spark, f"{tmp_path}/out/{name}"), derive(got))
    assert _same(run_title_stream(src, *folders, f"{tmp_path}/out"), want)
