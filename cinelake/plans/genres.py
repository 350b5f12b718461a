"""Genre questions: the genre mart, genre mixes per type, country and year, and ratings by genre.

The genre mart has one row per title and distinct genre. Shares use
denominators computed as their own small aggregates (per country, per year)
and joined on their key; frequency orders are ranks over one row per genre.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.operators.counting import counts, with_share
from cinelake.operators.joins import lookup
from cinelake.operators.ranking import rank_small
from cinelake.operators.stats import BOX_COLUMNS, box_stats, median_by
from cinelake.plans.ratings import box_sql, top_country_codes

# Show-like genres left out of the genre shares and genre ratings.
BLOCKED_GENRES = ["Game-Show", "Reality-TV", "Talk-Show", "Adult", "Short"]


def genre_titles(titles: DataFrame) -> DataFrame:
    """One row per non-episode title and distinct genre, the empty genre left out."""
    rows = titles.filter(F.col("Type") != F.lit("Episodes")).select(
        "tconst", F.explode(F.array_distinct(F.col("Genres"))).alias("Genre"),
        "Type", "StartYear", "IMDBRating", "IMDBVotes", "OriginCountry",
    )
    return rows.filter(F.col("Genre").isNotNull() & (F.col("Genre") != F.lit("")))


def shown_genre_rows(titles: DataFrame) -> DataFrame:
    """Genre rows without the blocked show-like genres."""
    return genre_titles(titles).filter(~F.col("Genre").isin(BLOCKED_GENRES))


def genre_order(genre_rows: DataFrame, name: str = "genre_rank") -> DataFrame:
    """(Genre, rank): genres by number of genre rows, descending, ties by Genre."""
    per = counts(genre_rows, ["Genre"], "_rows")
    return rank_small(per, [F.desc("_rows"), F.asc("Genre")], name).select("Genre", name)


def genres_by_type(titles: DataFrame) -> DataFrame:
    """Genre rows per (Genre, Type), with genres ranked by their total frequency."""
    rows = genre_titles(titles)
    per = counts(rows, ["Genre", "Type"])
    ranked = rank_small(
        per.groupBy("Genre").agg(F.sum("n").alias("_total")), [F.desc("_total"), F.asc("Genre")], "genre_rank"
    )
    return per.join(ranked.select("Genre", "genre_rank"), "Genre").select("Genre", "Type", "n", "genre_rank")


def top_countries(titles: DataFrame, k: int = 25) -> DataFrame:
    """The k origin countries with most titles over all types (Episodes included)."""
    return top_country_codes(titles, k).select("code", "n", F.col("country_rank").cast("int"))


def genre_share_by_country(titles: DataFrame, countries: DataFrame, k: int = 25) -> DataFrame:
    """Share of each top country's titles in each (shown) genre.

    The denominator is the country's title count over all types, the
    numerator leaves out Episodes and blocked genres, so shares need not sum to 1.
    """
    top = top_countries(titles, k)
    rows = shown_genre_rows(titles)
    pairs = rows.select("tconst", "Genre", F.explode(F.array_distinct(F.col("OriginCountry"))).alias("code"))
    per = counts(pairs.join(F.broadcast(top.select("code")), "code", "left_semi"), ["code", "Genre"], "_pairs")
    shares = per.join(F.broadcast(top), "code").withColumn("share", F.col("_pairs") / F.col("n"))
    named = lookup(shares, "code", countries, "country_name")
    return named.join(genre_order(rows), "Genre").select(
        "code", "Genre", "share", "country_name", "country_rank", "genre_rank")


def genre_mean_share(titles: DataFrame, countries: DataFrame, k: int = 25) -> DataFrame:
    """Mean share of each genre over the top countries where the genre was observed."""
    shares = genre_share_by_country(titles, countries, k)
    return shares.groupBy("Genre", "genre_rank").agg(F.avg("share").alias("mean_share")) \
        .select("Genre", "mean_share", "genre_rank")


def country_specialisation(titles: DataFrame, countries: DataFrame, k: int = 25) -> DataFrame:
    """Root-mean-square deviation of each top country's genre shares from the genre means."""
    shares = genre_share_by_country(titles, countries, k)
    means = shares.groupBy("Genre").agg(F.avg("share").alias("mean_share"))
    dev = shares.join(means, "Genre").withColumn("_sq", F.pow(F.col("share") - F.col("mean_share"), 2))
    return dev.groupBy("code", "country_name").agg(
        F.sqrt(F.avg("_sq")).alias("score"), F.count(F.lit(1)).alias("n_genres"),
    ).select("code", "country_name", "score", "n_genres")


def rating_median_by_genre(titles: DataFrame) -> DataFrame:
    """Median rating per shown genre, ranked from highest to lowest."""
    med = median_by(shown_genre_rows(titles), ["Genre"], "IMDBRating")
    return rank_small(med, [F.desc("median"), F.asc("Genre")], "median_rank") \
        .select("Genre", "median", "n", "median_rank")


def rating_box_by_genre(titles: DataFrame) -> DataFrame:
    """Box statistics of ratings per shown genre."""
    return box_stats(shown_genre_rows(titles), ["Genre"], "IMDBRating").select("Genre", *BOX_COLUMNS)


def genre_rank_ends(titles: DataFrame) -> DataFrame:
    """The first, second, last and next-to-last genres by median rating."""
    ranked = rating_median_by_genre(titles).withColumn("_max", F.max("median_rank").over(Window.partitionBy()))
    r, last = F.col("median_rank"), F.col("_max")
    positions = F.array(
        F.when(r == 1, F.lit("first")), F.when(r == 2, F.lit("second")),
        F.when(r == last, F.lit("last")), F.when(r == last - 1, F.lit("next_to_last")),
    )
    return ranked.select(F.explode(F.filter(positions, lambda p: p.isNotNull())).alias("position"),
                         "Genre", "median")


def genre_share_by_year(titles: DataFrame, genres: Sequence[str] | None = None) -> DataFrame:
    """Each shown genre's share of the year's genre rows; ``genres`` filters the output only."""
    rows = shown_genre_rows(titles).filter(F.col("StartYear").isNotNull())
    per = with_share(counts(rows, ["Genre", "StartYear"]), within=["StartYear"])
    if genres is not None:
        per = per.filter(F.col("Genre").isin(list(genres)))
    return per.select("Genre", "StartYear", "share", "n")


# -- check SQL (DuckDB) over ``titles`` at default parameters ------------------------------------------------

GENRE_TITLES_SQL = """
SELECT DISTINCT tconst, unnest(Genres) AS Genre, Type, StartYear, IMDBRating, IMDBVotes, OriginCountry
FROM titles WHERE Type <> 'Episodes'
"""
_GENRE_ROWS = f"(SELECT * FROM ({GENRE_TITLES_SQL}) WHERE Genre <> '')"
_SHOWN_ROWS = (f"(SELECT * FROM {_GENRE_ROWS} WHERE Genre NOT IN "
               "('Game-Show', 'Reality-TV', 'Talk-Show', 'Adult', 'Short'))")

GENRE_TITLES_MART_SQL = f"SELECT * FROM {_GENRE_ROWS}"

GENRES_BY_TYPE_SQL = f"""
WITH c AS (SELECT Genre, Type, count(*) AS n FROM {_GENRE_ROWS} GROUP BY ALL),
r AS (SELECT Genre, CAST(row_number() OVER (ORDER BY sum(n) DESC, Genre) AS INTEGER) AS genre_rank
      FROM c GROUP BY Genre)
SELECT Genre, Type, n, genre_rank FROM c JOIN r USING (Genre)
"""

TOP_COUNTRIES_SQL = """
WITH e AS (SELECT DISTINCT tconst, unnest(OriginCountry) AS code FROM titles)
SELECT code, count(*) AS n, CAST(row_number() OVER (ORDER BY count(*) DESC, code) AS INTEGER) AS country_rank
FROM e WHERE code IS NOT NULL GROUP BY code ORDER BY n DESC, code LIMIT 25
"""

GENRE_SHARE_BY_COUNTRY_SQL = f"""
WITH top AS ({TOP_COUNTRIES_SQL}),
p AS (SELECT DISTINCT tconst, Genre, unnest(OriginCountry) AS code FROM {_SHOWN_ROWS}),
c AS (SELECT code, Genre, count(*) AS k FROM p WHERE code IN (SELECT code FROM top) GROUP BY ALL),
g AS (SELECT Genre, CAST(row_number() OVER (ORDER BY count(*) DESC, Genre) AS INTEGER) AS genre_rank
      FROM {_SHOWN_ROWS} GROUP BY Genre)
SELECT c.code, c.Genre, k / top.n AS share, coalesce(cn.name, c.code) AS country_name, top.country_rank, g.genre_rank
FROM c JOIN top ON top.code = c.code JOIN g ON g.Genre = c.Genre LEFT JOIN countries cn ON cn.code = c.code
"""

GENRE_MEAN_SHARE_SQL = f"""
SELECT Genre, avg(share) AS mean_share, genre_rank FROM ({GENRE_SHARE_BY_COUNTRY_SQL}) GROUP BY Genre, genre_rank
"""

COUNTRY_SPECIALISATION_SQL = f"""
WITH s AS ({GENRE_SHARE_BY_COUNTRY_SQL}),
m AS (SELECT Genre, avg(share) AS mean_share FROM s GROUP BY Genre)
SELECT code, country_name, sqrt(avg((share - mean_share) * (share - mean_share))) AS score, count(*) AS n_genres
FROM s JOIN m USING (Genre) GROUP BY code, country_name
"""

RATING_MEDIAN_BY_GENRE_SQL = f"""
SELECT Genre, quantile_cont(IMDBRating, 0.5) AS median, count(*) AS n,
  CAST(row_number() OVER (ORDER BY quantile_cont(IMDBRating, 0.5) DESC, Genre) AS INTEGER) AS median_rank
FROM {_SHOWN_ROWS} GROUP BY Genre
"""

GENRE_RANK_ENDS_SQL = f"""
WITH r AS ({RATING_MEDIAN_BY_GENRE_SQL}), mx AS (SELECT max(median_rank) AS m FROM r)
SELECT 'first' AS position, Genre, median FROM r WHERE median_rank = 1
UNION ALL SELECT 'second', Genre, median FROM r WHERE median_rank = 2
UNION ALL SELECT 'last', Genre, median FROM r, mx WHERE median_rank = mx.m
UNION ALL SELECT 'next_to_last', Genre, median FROM r, mx WHERE median_rank = mx.m - 1
"""

GENRE_SHARE_BY_YEAR_SQL = f"""
WITH c AS (SELECT Genre, StartYear, count(*) AS n FROM {_SHOWN_ROWS} WHERE StartYear IS NOT NULL GROUP BY ALL)
SELECT Genre, StartYear, n / sum(n) OVER (PARTITION BY StartYear) AS share, n FROM c
"""

RATING_BOX_BY_GENRE_SQL = box_sql(f"SELECT * FROM {_SHOWN_ROWS}", "Genre", "IMDBRating")
