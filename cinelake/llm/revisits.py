"""Archived "not modified" responses, completed from the full response they refer to.

A crawler that gets status 304 stores no body. The body is that of the latest earlier full response for the same
canonical URL, provided that the validators of both agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Header fields that a 304 response may update in the stored response.
UPDATED_HEADERS = ("cache-control", "content-location", "date", "etag", "expires", "vary")


def canonical_url(url: F.Column) -> F.Column:
    """Scheme and host in lower case, without fragment and default port, and with a path."""
    url = F.regexp_replace(F.trim(url), "#.*$", "")
    head = F.lower(F.regexp_extract(url, r"^([A-Za-z][\w+.-]*://[^/?]*)", 1))
    rest = url.substr(F.length(head) + 1, F.length(url))
    head = F.regexp_replace(F.regexp_replace(head, r"^(http://.*):80$", "$1"), r"^(https://.*):443$", "$1")
    return F.concat(head, F.when(rest.startswith("/"), rest).otherwise(F.concat(F.lit("/"), rest)))


def lower_names(headers: str) -> F.Column:
    """A header map with lower-case names; of names that then repeat, the last counts."""
    return F.expr(
        f"map_from_entries(filter(transform(map_entries({headers}), e -> struct(lower(e.key) AS key, e.value AS value)),"
        f" (e, i) -> NOT exists(slice(map_entries({headers}), i + 2, size({headers})), later -> lower(later.key) = e.key)))"
    )


def resolve_revisits(captures: DataFrame, slice_seconds: int = 86_400) -> DataFrame:
    """Return (capture_id, url, fetched_at, outcome, refers_to, headers, body) of every capture with status 304.

    ``captures`` has (capture_id, url, fetched_at, status, headers, body); full responses have status 200 and a body.
    ``outcome`` is ``resolved``, ``no earlier response``, or ``validators differ`` when ETag or Last-Modified is
    given on both sides and not equal; only resolved rows have a body, and headers merged from both. Of responses at
    the same time the one with the smaller capture_id is earlier. Captures without id, URL or time are never referred to,
    and such revisits have no earlier response. Repeated rows come back as often as given.

    One URL may hold a large share of all captures: they are searched in slices of time, and only each slice's
    last full response is carried on to later ones.
    """
    rows = captures.select(
        "capture_id", "url", "fetched_at", "status", "body", lower_names("headers").alias("headers"),
        canonical_url(F.col("url")).alias("page"),
        F.floor(F.unix_seconds(F.col("fetched_at").cast("timestamp")) / slice_seconds).alias("slice"),
    )
    full = (F.col("status") == 200) & F.col("body").isNotNull() & F.expr("capture_id IS NOT NULL AND page IS NOT NULL AND fetched_at IS NOT NULL")
    light = rows.where(full | (F.col("status") == 304)).select(
        "capture_id", "page", "slice", "fetched_at", "status",
        F.when(full, F.struct("fetched_at", "capture_id")).alias("response"),
    )
    slices = light.groupBy("page", "slice").agg(F.max("response").alias("latest"))
    earlier = Window.partitionBy("page").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.select("page", "slice", F.last("latest", ignorenulls=True).over(earlier).alias("carried"))
    in_slice = Window.partitionBy("page", "slice").orderBy("fetched_at", "capture_id").rowsBetween(Window.unboundedPreceding, -1)
    asked = light.withColumn("near", F.last("response", ignorenulls=True).over(in_slice)).where("status = 304")
    before = (
        asked.join(carried, ["page", "slice"])
        .select("capture_id", F.coalesce("near", "carried")["capture_id"].alias("refers_to"))
        .where("refers_to IS NOT NULL")
        .dropDuplicates(["capture_id"])
    )
    originals = rows.where(full).select(
        F.col("capture_id").alias("refers_to"), F.col("headers").alias("old_headers"), F.col("body").alias("old_body"),
        F.xxhash64("capture_id").alias("share"),
    ).dropDuplicates(["refers_to", "share"])
    # Revisits that refer to nothing share a null key; a second key, a hash of what else they have, deals them out.
    own = F.when(F.col("refers_to").isNull(), F.xxhash64("capture_id", "page", "fetched_at")).otherwise(F.xxhash64("refers_to"))
    asking = rows.where("status = 304").drop("body").join(before, "capture_id", "left").withColumn("share", own)
    joined = asking.join(originals, ["refers_to", "share"], "left")
    differ = " OR ".join(f"coalesce(headers['{name}'] <> old_headers['{name}'], false)" for name in ("etag", "last-modified"))
    names = ", ".join(f"'{name}'" for name in UPDATED_HEADERS)
    merged = F.expr(
        f"map_concat(map_filter(old_headers, (k, v) -> NOT (k IN ({names}) AND array_contains(map_keys(coalesce(headers, map())), k))),"
        f" map_filter(coalesce(headers, map()), (k, v) -> k IN ({names})))"
    )
    outcome = F.when(F.col("refers_to").isNull(), "no earlier response").when(F.expr(differ), "validators differ").otherwise("resolved")
    resolved = F.col("outcome") == "resolved"
    return joined.withColumn("outcome", outcome).select(
        "capture_id", "url", "fetched_at", "outcome", "refers_to",
        F.when(resolved, merged).otherwise(F.col("headers")).alias("headers"), F.when(resolved, F.col("old_body")).alias("body"),
    )
