"""Allow and block rules for URLs, matched by one sorted sweep instead of a lookup per rule.

A host's labels are reversed, so that a host and all its subdomains form one interval of the sorted keys. Rules open
when the sweep reaches their host and close when it leaves their interval; since intervals nest, the open rules are
a stack, and only these are compared with a page's path.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.llm.common import map_columns

ASCII_LOWER = {c: c + 32 for c in range(65, 91)}
LABEL_END, KEY_END, ABOVE_ALL = "\x01", "\x00", "\U0010ffff"


def split_url(url: str | None) -> tuple[str, str]:
    """Host, lower-cased in A-Z, and path of a URL; both are empty without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    before = rest.partition("#")[0].partition("?")[0]
    host, slash, path = before.partition("/")
    return host.translate(ASCII_LOWER), slash + path


def host_key(host: str) -> str:
    """The host's labels from the last to the first, each closed, so that subdomains' keys start with it."""
    return "".join(label + LABEL_END for label in reversed(host.split(".")))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow", buckets: int = 512, sample: int = 16_384
) -> DataFrame:
    """Return (page_id, host, path, rule, verdict) for every row of ``pages`` (page_id, url).

    ``rules`` (host, path, verdict) fit a host and its subdomains where the page's path starts with theirs; the
    longest wins, and without any the verdict is ``default`` and the rule null. A rule without a host fits nothing; a
    null path fits all paths; of equal rules with different verdicts the alphabetically last counts. Pages without a
    URL have an empty host and path. Repeated rows come back as often as given.

    Sorted keys are cut into ``buckets`` at the quantiles of about ``sample`` pages; the sample sets only how even the
    buckets are. Each page's key ends in a checksum of its id, so even one URL on many rows is spread. A rule goes to
    every bucket that its interval meets.
    """
    pages = pages.select("page_id", "url")
    kind = pages.schema["page_id"].dataType.simpleString()

    def key(page_id: object, host: str, path: str) -> str:
        return f"{host_key(host)}{KEY_END}{path}{KEY_END}{crc32(str(page_id).encode()):08x}"

    share = int(1_000_000 * min(1.0, sample / max(1, pages.count()))) + 1
    some = pages.where(F.pmod(F.xxhash64("page_id", "url"), F.lit(1_000_000)) < share).limit(4 * sample).collect()
    keys = sorted(key(page_id, *split_url(url)) for page_id, url in some)
    bounds = sorted({keys[len(keys) * i // buckets] for i in range(1, buckets)}) if keys else []
    row = f"bucket int, key string, page_id {kind}, host string, path string, verdict string"

    def place_pages(batch: pa.RecordBatch) -> dict[str, object]:
        ids, split = batch.column("page_id").to_pylist(), [split_url(url) for url in batch.column("url").to_pylist()]
        keys = [key(page_id, *parts) for page_id, parts in zip(ids, split, strict=True)]
        return {
            "bucket": [bisect_right(bounds, one) for one in keys], "key": keys, "page_id": batch.column("page_id"),
            "host": [host for host, _ in split], "path": [path for _, path in split], "verdict": [None] * len(ids),
        }

    def place_rules(batch: pa.RecordBatch) -> dict[str, object]:
        out: dict[str, list] = {name: [] for name in ("bucket", "key", "page_id", "host", "path", "verdict")}
        for rule in batch.to_pylist():
            start = host_key(rule["host"])
            for bucket in range(bisect_right(bounds, start), bisect_right(bounds, start + ABOVE_ALL) + 1):
                for name, value in {**rule, "bucket": bucket, "key": start, "page_id": None}.items():
                    out[name].append(value)
        return out

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, open_rules = None, []  # the stack: (key, host, path, verdict)
        for batch in batches:
            rows, found = [], []
            for i, one in enumerate(batch.to_pylist()):
                if one["bucket"] != bucket:
                    bucket, open_rules = one["bucket"], []
                while open_rules and not one["key"].startswith(open_rules[-1][0]):
                    open_rules.pop()
                if one["verdict"] is not None:
                    open_rules.append((one["key"], one["host"], one["path"], one["verdict"]))
                    continue
                fits = [(len(h) + len(p), len(h), v, h + p) for _, h, p, v in open_rules if one["path"].startswith(p)]
                best = max(fits, default=(0, 0, default, None))
                rows.append(i)
                found.append((best[3], best[2]))
            kept = batch.select(["page_id", "host", "path"]).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, *(pa.array([x[i] for x in found], pa.string()) for i in (0, 1))],
                names=["page_id", "host", "path", "rule", "verdict"],
            )

    known = rules.where("host <> '' and verdict is not null").select(
        F.expr("lower(host)").alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict"
    )
    both = map_columns(pages, place_pages, row).union(map_columns(known, place_rules, row))
    return (
        both.repartition("bucket")
        .sortWithinPartitions("bucket", "key", F.col("verdict").isNull())
        .mapInArrow(sweep, f"page_id {kind}, host string, path string, rule string, verdict string")
    )
