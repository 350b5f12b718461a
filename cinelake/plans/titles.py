"""The canonical wide ``titles`` table and its building blocks.

``titles`` has one nested row per rated title: catalogue facts, ratings, six
lists of credited people and the enrichment fields. Every input is keyed by
``tconst`` and joined on it, so the ratings, catalogue, people and enrichment
sides are hash-partitioned once on the same key and the join chain needs no
further shuffle. The people and enrichment sides are aggregated per
``tconst`` first; Spark then knows they are unique on the key and drops those
joins entirely from questions that use none of their columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.functions.text import missing_sql, plain_int_sql, split_list_sql, sql_string
from cinelake.operators.joins import hot_key_join
from cinelake.schemas import (
    EXCLUDED_TYPES,
    ROLE_CATEGORIES,
    ROLES,
    TITLES_COLUMNS,
    TYPE_MAP,
)
from cinelake.session import stored
from cinelake.sources.tables import Sources

# Prefix of the public title page; the link column is this text followed by tconst.
DEFAULT_LINK_PREFIX = "https://www.imdb.com/title/"
EMPTY_LIST = "CAST(array() AS array<string>)"
# The columns of ``titles`` that come from the enrichment table, each with its expression.
ENRICHED = {
    "OriginalLanguage": "originalLanguage",
    "OriginCountry": f"coalesce(originCountry, {EMPTY_LIST})",
    "Budget": "CAST(Budget AS DOUBLE)",
    "Revenue": "CAST(Revenue AS DOUBLE)",
    "TMDBRating": "CAST(TMDBRating AS DOUBLE)",
    "TMDBVotes": "CAST(TMDBVotes AS BIGINT)",
}


def display_type_sql(name: str) -> str:
    """SQL: raw catalogue type to display type (exact, case-sensitive); null when unmapped."""
    cases = " ".join(f"WHEN {sql_string(src)} THEN {sql_string(dst)}" for src, dst in TYPE_MAP.items())
    return f"CASE `{name}` {cases} END"


def display_type(raw: str) -> Column:
    return F.expr(display_type_sql(raw))


def clean_basics(basics: DataFrame) -> DataFrame:
    """Catalogue rows with typed columns; rows whose raw type does not map are dropped."""
    return basics.selectExpr(
        "tconst",
        f"{missing_sql('primaryTitle')} AS PrimaryTitle",
        f"{missing_sql('originalTitle')} AS OriginalTitle",
        f"{display_type_sql('titleType')} AS Type",
        f"{plain_int_sql('startYear')} AS StartYear",
        f"{plain_int_sql('endYear')} AS EndYear",
        f"{split_list_sql('genres')} AS Genres",
        f"{plain_int_sql('runtimeMinutes')} AS Runtime",
        f"{plain_int_sql('isAdult')} AS Adult",
    ).filter("Type IS NOT NULL")


def people_credits(principals: DataFrame, names: DataFrame, categories: list[str] | None = None) -> DataFrame:
    """Six per-title name lists pivoted from the credits.

    One row per tconst having a credit whose nconst is a known person (any
    category, or only ``categories`` when given). Each list holds the names of
    that role's credits sorted by code point, repeats kept, null names skipped,
    ``[]`` when none. The credit-to-person join splits off hot people (one
    person may hold a large share of all credits) so no task receives a hot
    key's whole share; the pivot itself groups by title, whose credits are few.
    """
    credits = principals.select("tconst", "nconst", "category")
    if categories is not None:
        credits = credits.filter(F.col("category").isin(categories))
    people = names.select("nconst", "primaryName")
    named = hot_key_join(credits, people, "nconst")
    lists = [
        F.expr(f"array_sort(collect_list(CASE WHEN category = {sql_string(cat)} THEN primaryName END)) AS {role}")
        for role, cat in ROLE_CATEGORIES
    ]
    return named.groupBy("tconst").agg(*lists)


def enrichment_by_title(enrichment: DataFrame) -> DataFrame:
    """Enrichment fields keyed by tconst, one row per title (the largest row wins on a repeat)."""
    cols = ["originalLanguage", "originCountry", "Budget", "Revenue", "TMDBVotes", "TMDBRating"]
    return (
        enrichment.groupBy("tconst")
        .agg(F.expr(f"max(struct({', '.join(cols)})) AS _e"))
        .selectExpr("tconst", *[f"_e.{c} AS {c}" for c in cols])
    )


def build_titles(src: Sources, min_votes: int = 100, link_prefix: str = DEFAULT_LINK_PREFIX) -> DataFrame:
    """The canonical wide table: one row per rated title with at least ``min_votes`` votes.

    Titles whose raw type is not one of the mapped catalogue types are left out
    (see ``title_type_audit`` for the accounting).
    """
    ratings = src.title_ratings.filter(F.col("numVotes") >= F.lit(min_votes)).select(
        "tconst", F.col("averageRating").alias("IMDBRating"), F.col("numVotes").alias("IMDBVotes")
    )
    basics = clean_basics(src.title_basics)
    # Credits of other titles go before names are joined; most of the largest table drops out here.
    credits = src.title_principals.join(ratings.select("tconst"), "tconst", "left_semi")
    people = people_credits(credits, src.name_basics, [c for _, c in ROLE_CATEGORIES])
    enrich = enrichment_by_title(src.enrichment)
    joined = (
        ratings.join(basics, "tconst")
        .join(people, "tconst", "left")
        .join(enrich, "tconst", "left")
    )
    out = {
        "Link": f"concat({sql_string(link_prefix)}, tconst)",
        **ENRICHED,
        "IMDBRating": "CAST(IMDBRating AS DOUBLE)",
        "IMDBVotes": "CAST(IMDBVotes AS BIGINT)",
        **{role: f"coalesce({role}, {EMPTY_LIST})" for role in ROLES},
    }
    return joined.selectExpr(*[f"{out.get(name, name)} AS {name}" for name, _ in TITLES_COLUMNS])


def movie_excerpt(titles: DataFrame, min_votes: int = 10000) -> DataFrame:
    """Well-known movies: the rows the learning jobs and the excerpt table use."""
    return titles.filter((F.col("Type") == F.lit("Movies")) & (F.col("IMDBVotes") >= F.lit(min_votes)))


def stored_movies(src: Sources, min_votes: int = 10000, below: int | None = None) -> DataFrame:
    """The movies of ``build_titles`` with ``min_votes`` or more and fewer than ``below``, for jobs that read them often.

    Credits and enrichment of all other titles, most of the rows, are left out before anything is joined or grouped.
    """
    kinds = [raw for raw, shown in TYPE_MAP.items() if shown == "Movies"]
    movies = src.title_basics.filter(F.col("titleType").isin(kinds)).select("tconst")
    wanted = src.title_ratings.filter(F.col("numVotes") >= F.lit(min_votes))
    if below is not None:
        wanted = wanted.filter(F.col("numVotes") < F.lit(below))
    ratings = stored(wanted.join(movies, "tconst", "left_semi"))
    keys = ratings.select("tconst")
    credits = src.title_principals.filter(F.col("category").isin([c for _, c in ROLE_CATEGORIES])).select("tconst", "nconst", "category")
    titles = build_titles(src.replace(
        title_ratings=ratings, title_principals=stored(credits.join(keys, "tconst", "left_semi")),
        enrichment=src.enrichment.join(keys, "tconst", "left_semi")), min_votes=min_votes)
    return stored(titles.filter("Type = 'Movies'"))


def title_type_audit(src: Sources, min_votes: int = 100) -> DataFrame:
    """Every rated title above the vote floor, counted by raw type and what the build does with it."""
    rated = src.title_ratings.filter(F.col("numVotes") >= F.lit(min_votes)).select("tconst")
    typed = rated.join(src.title_basics.select("tconst", "titleType"), "tconst", "left")
    kept = list(TYPE_MAP)
    outcome = (
        F.when(F.col("raw_type").isin(kept), F.lit("kept"))
        .when(F.col("raw_type").isin(EXCLUDED_TYPES), F.lit("excluded"))
        .otherwise(F.lit("unmapped"))
    )
    return (
        typed.groupBy(F.col("titleType").alias("raw_type"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select("raw_type", outcome.alias("outcome"), "n")
    )


def column_profile(titles: DataFrame) -> DataFrame:
    """Type, filled count and empty-list count of every column of ``titles``, in one scan."""
    aggs = []
    for name, dtype in TITLES_COLUMNS:
        aggs.append(F.count(F.col(name)).alias(f"nn_{name}"))
        if dtype.startswith("array"):
            aggs.append(F.count_if(F.size(F.col(name)) == 0).alias(f"ne_{name}"))
    wide = titles.agg(*aggs)
    rows = []
    for pos, (name, dtype) in enumerate(TITLES_COLUMNS, start=1):
        n_empty = F.col(f"ne_{name}") if dtype.startswith("array") else F.lit(None).cast("bigint")
        rows.append(F.struct(
            F.lit(name).alias("column_name"), F.lit(dtype).alias("data_type"), F.lit(pos).alias("position"),
            F.col(f"nn_{name}").alias("n_non_null"), n_empty.alias("n_empty"),
        ))
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def role_entries(titles: DataFrame, roles: list[str], keep: list[str]) -> DataFrame:
    """One row per element of each role list: (keep..., Role, Person). Repeats are kept.

    A single generator pass: the role lists are stacked into an array of
    (role, names) structs and exploded twice, so the table is scanned once
    for all roles.
    """
    stacked = F.array(*[F.struct(F.lit(r).alias("Role"), F.col(r).alias("names")) for r in roles])
    per_role = titles.select(*keep, F.explode(stacked).alias("_r"))
    return per_role.select(*keep, F.col("_r.Role").alias("Role"), F.explode(F.col("_r.names")).alias("Person"))


def distinct_people_approx(titles: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct names per role list, with fixed memory per role (HyperLogLog++)."""
    entries = role_entries(titles, ROLES, [])
    per_role = entries.groupBy("Role").agg(F.approx_count_distinct("Person", rsd).alias("_n"))
    roles = titles.sparkSession.range(1).select(F.explode(F.array(*[F.lit(r) for r in ROLES])).alias("Role"))
    return roles.join(F.broadcast(per_role), "Role", "left").select(
        "Role", F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("n_people"))


# Check SQL (DuckDB) for ``build_titles`` at default parameters, over views
# named after the source tables; the other questions' SQL reads it as ``titles``.
TITLES_SQL = r"""
SELECT r.tconst,
  'https://www.imdb.com/title/' || r.tconst AS Link,
  nullif(b.primaryTitle, '\N') AS PrimaryTitle,
  nullif(b.originalTitle, '\N') AS OriginalTitle,
  e.originalLanguage AS OriginalLanguage,
  coalesce(e.originCountry, []::VARCHAR[]) AS OriginCountry,
  CASE b.titleType WHEN 'movie' THEN 'Movies' WHEN 'tvMovie' THEN 'Movies'
    WHEN 'tvSeries' THEN 'Series' WHEN 'tvMiniSeries' THEN 'Series'
    WHEN 'short' THEN 'Shorts' WHEN 'tvShort' THEN 'Shorts'
    WHEN 'tvEpisode' THEN 'Episodes' WHEN 'videoGame' THEN 'Games' END AS Type,
  CASE WHEN regexp_full_match(b.startYear, '-?[0-9]+') THEN TRY_CAST(b.startYear AS INTEGER) END AS StartYear,
  CASE WHEN regexp_full_match(b.endYear, '-?[0-9]+') THEN TRY_CAST(b.endYear AS INTEGER) END AS EndYear,
  string_split(coalesce(nullif(b.genres, '\N'), ''), ',') AS Genres,
  CASE WHEN regexp_full_match(b.runtimeMinutes, '-?[0-9]+') THEN TRY_CAST(b.runtimeMinutes AS INTEGER) END AS Runtime,
  CAST(e.Budget AS DOUBLE) AS Budget,
  CAST(e.Revenue AS DOUBLE) AS Revenue,
  CASE WHEN regexp_full_match(b.isAdult, '-?[0-9]+') THEN TRY_CAST(b.isAdult AS INTEGER) END AS Adult,
  CAST(r.averageRating AS DOUBLE) AS IMDBRating,
  CAST(r.numVotes AS BIGINT) AS IMDBVotes,
  CAST(e.TMDBRating AS DOUBLE) AS TMDBRating,
  CAST(e.TMDBVotes AS BIGINT) AS TMDBVotes,
  coalesce(p.Directors, []::VARCHAR[]) AS Directors,
  coalesce(p.Writers, []::VARCHAR[]) AS Writers,
  coalesce(p.Actors, []::VARCHAR[]) AS Actors,
  coalesce(p.Actresses, []::VARCHAR[]) AS Actresses,
  coalesce(p.Cinematographers, []::VARCHAR[]) AS Cinematographers,
  coalesce(p.Composers, []::VARCHAR[]) AS Composers
FROM title_ratings r
JOIN title_basics b ON b.tconst = r.tconst
LEFT JOIN (
  SELECT tp.tconst,
    list_sort(list(nb.primaryName) FILTER (WHERE tp.category = 'director' AND nb.primaryName IS NOT NULL)) AS Directors,
    list_sort(list(nb.primaryName) FILTER (WHERE tp.category = 'writer' AND nb.primaryName IS NOT NULL)) AS Writers,
    list_sort(list(nb.primaryName) FILTER (WHERE tp.category = 'actor' AND nb.primaryName IS NOT NULL)) AS Actors,
    list_sort(list(nb.primaryName) FILTER (WHERE tp.category = 'actress' AND nb.primaryName IS NOT NULL)) AS Actresses,
    list_sort(list(nb.primaryName) FILTER (WHERE tp.category = 'cinematographer' AND nb.primaryName IS NOT NULL)) AS Cinematographers,
    list_sort(list(nb.primaryName) FILTER (WHERE tp.category = 'composer' AND nb.primaryName IS NOT NULL)) AS Composers
  FROM title_principals tp JOIN name_basics nb ON nb.nconst = tp.nconst
  GROUP BY tp.tconst
) p ON p.tconst = r.tconst
LEFT JOIN enrichment e ON e.tconst = r.tconst
WHERE r.numVotes >= 100
  AND b.titleType IN ('movie', 'tvMovie', 'tvSeries', 'tvMiniSeries', 'short', 'tvShort', 'tvEpisode', 'videoGame')
"""

PEOPLE_CREDITS_SQL = r"""
SELECT tp.tconst,
  coalesce(list_sort(list(nb.primaryName) FILTER (WHERE tp.category = 'director' AND nb.primaryName IS NOT NULL)), []::VARCHAR[]) AS Directors,
  coalesce(list_sort(list(nb.primaryName) FILTER (WHERE tp.category = 'writer' AND nb.primaryName IS NOT NULL)), []::VARCHAR[]) AS Writers,
  coalesce(list_sort(list(nb.primaryName) FILTER (WHERE tp.category = 'actor' AND nb.primaryName IS NOT NULL)), []::VARCHAR[]) AS Actors,
  coalesce(list_sort(list(nb.primaryName) FILTER (WHERE tp.category = 'actress' AND nb.primaryName IS NOT NULL)), []::VARCHAR[]) AS Actresses,
  coalesce(list_sort(list(nb.primaryName) FILTER (WHERE tp.category = 'cinematographer' AND nb.primaryName IS NOT NULL)), []::VARCHAR[]) AS Cinematographers,
  coalesce(list_sort(list(nb.primaryName) FILTER (WHERE tp.category = 'composer' AND nb.primaryName IS NOT NULL)), []::VARCHAR[]) AS Composers
FROM title_principals tp JOIN name_basics nb ON nb.nconst = tp.nconst
GROUP BY tp.tconst
"""

TITLE_TYPE_AUDIT_SQL = r"""
SELECT b.titleType AS raw_type,
  CASE WHEN b.titleType IN ('movie', 'tvMovie', 'tvSeries', 'tvMiniSeries', 'short', 'tvShort', 'tvEpisode', 'videoGame') THEN 'kept'
       WHEN b.titleType IN ('video', 'tvSpecial') THEN 'excluded' ELSE 'unmapped' END AS outcome,
  count(*) AS n
FROM title_ratings r LEFT JOIN title_basics b ON b.tconst = r.tconst
WHERE r.numVotes >= 100
GROUP BY b.titleType
"""

COLUMN_PROFILE_SQL = r"""
SELECT * FROM (VALUES
  ('tconst', 'string', 1), ('Link', 'string', 2), ('PrimaryTitle', 'string', 3), ('OriginalTitle', 'string', 4),
  ('OriginalLanguage', 'string', 5), ('OriginCountry', 'array<string>', 6), ('Type', 'string', 7),
  ('StartYear', 'int', 8), ('EndYear', 'int', 9), ('Genres', 'array<string>', 10), ('Runtime', 'int', 11),
  ('Budget', 'double', 12), ('Revenue', 'double', 13), ('Adult', 'int', 14), ('IMDBRating', 'double', 15),
  ('IMDBVotes', 'bigint', 16), ('TMDBRating', 'double', 17), ('TMDBVotes', 'bigint', 18),
  ('Directors', 'array<string>', 19), ('Writers', 'array<string>', 20), ('Actors', 'array<string>', 21),
  ('Actresses', 'array<string>', 22), ('Cinematographers', 'array<string>', 23), ('Composers', 'array<string>', 24)
) v(column_name, data_type, position)
JOIN (
  UNPIVOT (SELECT
    count(tconst) AS tconst, count(Link) AS Link, count(PrimaryTitle) AS PrimaryTitle, count(OriginalTitle) AS OriginalTitle,
    count(OriginalLanguage) AS OriginalLanguage, count(OriginCountry) AS OriginCountry, count(Type) AS Type,
    count(StartYear) AS StartYear, count(EndYear) AS EndYear, count(Genres) AS Genres, count(Runtime) AS Runtime,
    count(Budget) AS Budget, count(Revenue) AS Revenue, count(Adult) AS Adult, count(IMDBRating) AS IMDBRating,
    count(IMDBVotes) AS IMDBVotes, count(TMDBRating) AS TMDBRating, count(TMDBVotes) AS TMDBVotes,
    count(Directors) AS Directors, count(Writers) AS Writers, count(Actors) AS Actors, count(Actresses) AS Actresses,
    count(Cinematographers) AS Cinematographers, count(Composers) AS Composers
  FROM titles) ON COLUMNS(*) INTO NAME column_name VALUE n_non_null
) nn USING (column_name)
LEFT JOIN (
  UNPIVOT (SELECT
    count_if(len(OriginCountry) = 0) AS OriginCountry, count_if(len(Genres) = 0) AS Genres,
    count_if(len(Directors) = 0) AS Directors, count_if(len(Writers) = 0) AS Writers,
    count_if(len(Actors) = 0) AS Actors, count_if(len(Actresses) = 0) AS Actresses,
    count_if(len(Cinematographers) = 0) AS Cinematographers, count_if(len(Composers) = 0) AS Composers
  FROM titles) ON COLUMNS(*) INTO NAME column_name VALUE n_empty
) ne USING (column_name)
"""
