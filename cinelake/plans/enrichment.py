"""Enrichment: which titles still need fetching, how landed answers become entries, and the keyed upsert.

The enrichment client resolves a title (find call), then fetches the details
of the resolved kind. Its answers land as rows with a JSON body. Here they
are validated, de-duplicated, versioned by (fetched_at, response_id) - never
by arrival order - and normalised into one entry per title, which then
replaces the title's row in the enrichment table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cinelake.operators.upsert import keyed_upsert, latest_per_key
from cinelake.schemas import DETAIL_BODY, FIND_BODY

ENRICHMENT_COLUMNS = ["tconst", "originalLanguage", "originCountry", "Budget", "Revenue", "TMDBVotes", "TMDBRating"]
# Every title fetched costs two calls at the client's limit of 30 calls per second.
SECONDS_PER_TITLE = 2 / 30
MIN_WORK_VOTES = 100


def _newest_first() -> list[Column]:
    return [F.desc("fetched_at"), F.desc("response_id")]


def is_complete_object(body: Column) -> Column:
    """True when ``body`` is one complete JSON object (cut-off, non-object or trailing text is not).

    Blanks around it and repeated keys are fine. As the only item of a list and
    as the only value of an object, text that closes the wrapping early or
    leaves it open fails one of the two parses.
    """
    items = F.json_array_length(F.concat(F.lit("["), body, F.lit("]")))
    keys = F.size(F.json_object_keys(F.concat(F.lit('{"body":'), body, F.lit("}"))))
    return body.rlike(r"^\s*\{") & F.coalesce((items == 1) & (keys == 1), F.lit(False))


def unusable_reason(status: Column, body: Column) -> Column:
    """Why a landed answer cannot be used (first that applies), or null when it can."""
    return (
        F.when(status == F.lit(429), F.lit("rate_limited"))
        .when(body.isNull(), F.lit("null_body"))
        .when(~is_complete_object(body), F.lit("bad_json"))
    )


def response_quarantine(find: DataFrame, detail: DataFrame) -> DataFrame:
    """Every landed answer that cannot be used, once per (source, response_id), with the reason."""
    parts = []
    for source, df in (("find", find), ("detail", detail)):
        parts.append(df.select(
            F.lit(source).alias("source"), "response_id", "tconst", "http_status",
            unusable_reason(F.col("http_status"), F.col("body")).alias("reason"),
        ).dropDuplicates(["response_id"]).filter(F.col("reason").isNotNull()))
    return parts[0].unionByName(parts[1])


def _parsed(responses: DataFrame, body: StructType) -> DataFrame:
    """Distinct answers that can be used, their bodies parsed into ``j``: repeats of a response_id count once.

    Bodies are parsed first, as whole ones are large to shuffle.
    """
    reason = unusable_reason(F.col("http_status"), F.col("body"))
    parsed = responses.withColumns({"j": F.from_json("body", body), "reason": reason}).drop("body")
    return parsed.dropDuplicates(["response_id"]).filter(F.col("reason").isNull())


def slimmed(responses: DataFrame, body: StructType) -> DataFrame:
    """The usable answers, their bodies cut down to the fields of ``body``."""
    return _parsed(responses, body).withColumn("body", F.coalesce(F.to_json("j"), F.lit("{}"))).select(responses.columns)


def latest_find(find: DataFrame) -> DataFrame:
    """The newest usable resolve answer per title, parsed: tconst, http_status, kind, result.

    ``kind`` is movie, tv or episode by priority (null when unresolved: a
    non-200 status or no result at all); ``result`` is the first entry of that
    kind's list.
    """
    parsed = latest_per_key(_parsed(find, FIND_BODY), "tconst", _newest_first())
    movie, tv, ep = (F.coalesce(F.size(F.col(f"j.{k}")), F.lit(-1)) > 0
                     for k in ("movie_results", "tv_results", "tv_episode_results"))
    ok = F.col("http_status") == F.lit(200)
    kind = (F.when(ok & movie, F.lit("movie")).when(ok & tv, F.lit("tv")).when(ok & ep, F.lit("episode")))
    first = F.struct(
        F.when(ok & movie, F.get(F.col("j.movie_results"), 0)["id"])
        .when(ok & tv, F.get(F.col("j.tv_results"), 0)["id"])
        .when(ok & ep, F.get(F.col("j.tv_episode_results"), 0)["id"]).alias("id"),
        F.when(ok & ~movie & ~tv & ep, F.get(F.col("j.tv_episode_results"), 0)["show_id"]).alias("show_id"),
        F.when(ok & ~movie & ~tv & ep, F.get(F.col("j.tv_episode_results"), 0)["season_number"])
        .alias("season_number"),
        F.when(ok & ~movie & ~tv & ep, F.get(F.col("j.tv_episode_results"), 0)["episode_number"])
        .alias("episode_number"),
    )
    return parsed.select("tconst", "http_status", "fetched_at", "response_id", kind.alias("kind"),
                         first.alias("result"))


def latest_detail(detail: DataFrame) -> DataFrame:
    """The newest usable details answer per (title, kind), parsed into the enrichment fields."""
    newest = latest_per_key(_parsed(detail, DETAIL_BODY), ["tconst", "kind"], _newest_first())
    return newest.select("tconst", "kind", "http_status", "fetched_at", "response_id", F.col("j").alias("d"))


def entries_from(find_latest: DataFrame, detail_latest: DataFrame) -> DataFrame:
    """Normalised entries from the newest resolve answer per title and newest details per (title, kind)."""
    empty = F.array().cast("array<string>")
    unresolved = find_latest.filter(F.col("kind").isNull()).select(
        "tconst",
        F.lit(None).cast("string").alias("originalLanguage"), empty.alias("originCountry"),
        F.lit(None).cast("bigint").alias("Budget"), F.lit(None).cast("bigint").alias("Revenue"),
        F.lit(None).cast("bigint").alias("TMDBVotes"), F.lit(None).cast("float").alias("TMDBRating"),
    )
    resolved = find_latest.filter(F.col("kind").isNotNull()).select("tconst", "kind") \
        .join(detail_latest, ["tconst", "kind"])
    ok = F.col("http_status") == F.lit(200)
    detailed = resolved.select(
        "tconst",
        F.when(ok, F.col("d.original_language")).alias("originalLanguage"),
        F.when(ok, F.coalesce(F.col("d.origin_country"), empty)).otherwise(empty).alias("originCountry"),
        F.when(ok, F.col("d.budget")).alias("Budget"),
        F.when(ok, F.col("d.revenue")).alias("Revenue"),
        F.when(ok, F.col("d.vote_count")).alias("TMDBVotes"),
        F.when(ok, F.col("d.vote_average").cast("float")).alias("TMDBRating"),
    )
    return unresolved.unionByName(detailed)


def normalise_responses(find: DataFrame, detail: DataFrame) -> DataFrame:
    """One enrichment entry per fetched title, following the client's priority and failure rules."""
    return entries_from(latest_find(find), latest_detail(detail))


def request_manifest(find: DataFrame) -> DataFrame:
    """The details request each resolved title needs: kind, remote id and resource path."""
    f = latest_find(find).filter(F.col("kind").isNotNull())
    remote = F.when(F.col("kind") == F.lit("episode"), F.col("result.show_id")).otherwise(F.col("result.id"))
    path = (
        F.when(F.col("kind") == F.lit("movie"), F.concat(F.lit("movie/"), F.col("result.id").cast("string")))
        .when(F.col("kind") == F.lit("tv"), F.concat(F.lit("tv/"), F.col("result.id").cast("string")))
        .otherwise(F.concat(
            F.lit("tv/"), F.col("result.show_id").cast("string"),
            F.lit("/season/"), F.col("result.season_number").cast("string"),
            F.lit("/episode/"), F.col("result.episode_number").cast("string")))
    )
    return f.select("tconst", "kind", remote.cast("bigint").alias("remote_id"), path.alias("path"))


def enrichment_work_list(ratings: DataFrame, enrichment: DataFrame, min_votes: int = MIN_WORK_VOTES) -> DataFrame:
    """Rated titles above the threshold that have no enrichment row yet (an all-null row counts as done)."""
    floor = max(int(min_votes), MIN_WORK_VOTES)
    wanted = ratings.filter(F.col("numVotes") >= F.lit(floor)).select("tconst", "numVotes")
    return wanted.join(enrichment.select("tconst"), "tconst", "left_anti")


def missing_enrichment(ratings: DataFrame, enrichment: DataFrame, min_votes: int = MIN_WORK_VOTES) -> DataFrame:
    """Rated titles that still lack data, with the reason: no row at all ('missing'), or one that holds nothing."""
    wanted = ratings.filter(F.col("numVotes") >= F.lit(max(int(min_votes), MIN_WORK_VOTES))).select("tconst", "numVotes")
    values = [F.col(c).isNull() for c in ENRICHMENT_COLUMNS if c not in ("tconst", "originCountry")]
    nothing = F.coalesce(F.size("originCountry"), F.lit(0)) <= 0
    for value in values:
        nothing = nothing & value
    rows = enrichment.groupBy("tconst").agg(F.min(nothing).alias("empty"))
    reason = F.when(F.col("empty").isNull(), F.lit("missing")).when(F.col("empty"), F.lit("empty"))
    return wanted.join(rows, "tconst", "left").select("tconst", "numVotes", reason.alias("reason")).filter("reason IS NOT NULL")


def work_list_report(work_list: DataFrame) -> DataFrame:
    """Size of a work list and the estimated fetch time in whole seconds."""
    return work_list.agg(F.count(F.lit(1)).alias("n")).select(
        "n", F.round(F.col("n") * F.lit(2) / F.lit(30)).cast("bigint").alias("estimated_seconds"))


def enrichment_upsert(enrichment: DataFrame, find: DataFrame, detail: DataFrame) -> DataFrame:
    """The enrichment table with every normalised entry replacing its title's row (idempotent)."""
    entries = normalise_responses(find, detail)
    return keyed_upsert(enrichment.select(*ENRICHMENT_COLUMNS), entries.select(*ENRICHMENT_COLUMNS), "tconst")


# -- check SQL (DuckDB) over views named after the source tables ---------------------------------------------

_VALID = "(json_valid({b}) AND trim({b}) LIKE '{{%' AND trim({b}) LIKE '%}}')"


def _usable_sql(table: str, part_by: str) -> str:
    valid = _VALID.format(b="body")
    return f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY {part_by} ORDER BY fetched_at DESC, response_id DESC) AS rn
  FROM (SELECT DISTINCT * FROM {table}) WHERE http_status <> 429 AND body IS NOT NULL AND {valid})
WHERE rn = 1
"""


_LATEST_FIND_SQL = f"""
SELECT tconst, http_status,
  CASE WHEN http_status <> 200 THEN NULL
       WHEN json_array_length(body, '$.movie_results') > 0 THEN 'movie'
       WHEN json_array_length(body, '$.tv_results') > 0 THEN 'tv'
       WHEN json_array_length(body, '$.tv_episode_results') > 0 THEN 'episode' END AS kind,
  body
FROM ({_usable_sql('find_responses', 'tconst')})
"""

NORMALISE_RESPONSES_SQL = f"""
WITH f AS ({_LATEST_FIND_SQL}), d AS ({_usable_sql('detail_responses', 'tconst, kind')})
SELECT tconst, NULL::VARCHAR AS originalLanguage, []::VARCHAR[] AS originCountry, NULL::BIGINT AS Budget,
  NULL::BIGINT AS Revenue, NULL::BIGINT AS TMDBVotes, NULL::FLOAT AS TMDBRating
FROM f WHERE kind IS NULL
UNION ALL
SELECT f.tconst,
  CASE WHEN d.http_status = 200 THEN d.body ->> '$.original_language' END,
  CASE WHEN d.http_status = 200 THEN coalesce(CAST(d.body -> '$.origin_country' AS VARCHAR[]), []::VARCHAR[])
       ELSE []::VARCHAR[] END,
  CASE WHEN d.http_status = 200 THEN CAST(d.body ->> '$.budget' AS BIGINT) END,
  CASE WHEN d.http_status = 200 THEN CAST(d.body ->> '$.revenue' AS BIGINT) END,
  CASE WHEN d.http_status = 200 THEN CAST(d.body ->> '$.vote_count' AS BIGINT) END,
  CASE WHEN d.http_status = 200 THEN CAST(CAST(d.body ->> '$.vote_average' AS DOUBLE) AS FLOAT) END
FROM f JOIN d ON d.tconst = f.tconst AND d.kind = f.kind
"""

RESPONSE_QUARANTINE_SQL = """
SELECT DISTINCT source, response_id, tconst, http_status,
  CASE WHEN http_status = 429 THEN 'rate_limited' WHEN body IS NULL THEN 'null_body' ELSE 'bad_json' END AS reason
FROM (SELECT 'find' AS source, response_id, tconst, http_status, body FROM find_responses
      UNION ALL SELECT 'detail', response_id, tconst, http_status, body FROM detail_responses)
WHERE http_status = 429 OR body IS NULL
   OR NOT (json_valid(body) AND trim(body) LIKE '{%' AND trim(body) LIKE '%}')
"""

REQUEST_MANIFEST_SQL = f"""
WITH f AS ({_LATEST_FIND_SQL})
SELECT tconst, kind,
  CAST(CASE kind WHEN 'movie' THEN body ->> '$.movie_results[0].id' WHEN 'tv' THEN body ->> '$.tv_results[0].id'
       ELSE body ->> '$.tv_episode_results[0].show_id' END AS BIGINT) AS remote_id,
  CASE kind WHEN 'movie' THEN 'movie/' || (body ->> '$.movie_results[0].id')
            WHEN 'tv' THEN 'tv/' || (body ->> '$.tv_results[0].id')
            ELSE 'tv/' || (body ->> '$.tv_episode_results[0].show_id') || '/season/'
              || (body ->> '$.tv_episode_results[0].season_number') || '/episode/'
              || (body ->> '$.tv_episode_results[0].episode_number') END AS path
FROM f WHERE kind IS NOT NULL
"""

ENRICHMENT_WORK_LIST_SQL = """
SELECT r.tconst, r.numVotes FROM title_ratings r
WHERE r.numVotes >= 100 AND r.tconst NOT IN (SELECT tconst FROM enrichment)
"""

ENRICHMENT_UPSERT_SQL = f"""
WITH e AS ({NORMALISE_RESPONSES_SQL})
SELECT * FROM enrichment WHERE tconst NOT IN (SELECT tconst FROM e)
UNION ALL SELECT * FROM e
"""
