"""Rating questions: histograms, summaries, top and bottom lists, box statistics, medians, trends.

Quantile-based questions reduce rows to per-group histograms of distinct
rating values before the exact percentile (ratings have one decimal, so a
group's state is at most about a hundred values however many titles it has).
The country questions restrict to the ten most frequent origin countries
through a broadcast semi-join on a k-row table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.operators.counting import counts
from cinelake.operators.joins import lookup
from cinelake.operators.ranking import rank_small, top_rows
from cinelake.operators.stats import (
    BOX_COLUMNS,
    approx_quartiles,
    box_stats,
    describe,
    median_by,
    narrowed_quantiles,
    value_histogram,
)
from cinelake.plans.basics import country_entries
from cinelake.schemas import DISPLAY_TYPES

RUNTIME_TYPES = ["Movies", "Episodes", "Shorts"]
SOURCE_MEASURES = ["IMDBVotes", "TMDBVotes", "IMDBRating", "TMDBRating"]


def _selected(titles: DataFrame, types: Sequence[str], min_votes: int):
    return F.col("Type").isin(list(types)) & (F.col("IMDBVotes") >= F.lit(min_votes))


def rating_hist(titles: DataFrame, types: Sequence[str] = DISPLAY_TYPES, min_votes: int = 100) -> DataFrame:
    """Titles per rating step of one tenth (the nearest integer to 10 x rating)."""
    sel = titles.filter(_selected(titles, types, min_votes))
    tenths = F.round(F.col("IMDBRating") * F.lit(10)).cast("int")
    return counts(sel.select(tenths.alias("rating_tenths")), ["rating_tenths"])


def rating_describe(titles: DataFrame, types: Sequence[str] = DISPLAY_TYPES, min_votes: int = 100) -> DataFrame:
    """Summary of ratings for the selected titles, all titles and titles with at least 20000 votes."""
    subsets = [
        ("selected", _selected(titles, types, min_votes)),
        ("all", F.lit(True)),
        ("votes_20k", F.col("IMDBVotes") >= F.lit(20000)),
    ]
    return describe(titles, "IMDBRating", subsets)


def _ranked(titles, types, min_votes, limit, ascending: bool) -> DataFrame:
    sel = titles.filter(_selected(titles, types, min_votes))
    rating = F.asc("IMDBRating") if ascending else F.desc("IMDBRating")
    top = top_rows(sel, [rating, F.asc("tconst")], limit)
    return top.select(F.col("rank").cast("int"), "tconst", "PrimaryTitle", "Link", "Type", "IMDBRating", "IMDBVotes")


def rating_top(titles: DataFrame, types: Sequence[str] = DISPLAY_TYPES, min_votes: int = 100,
               limit: int = 50) -> DataFrame:
    """Best-rated titles among the chosen types (ties by tconst)."""
    return _ranked(titles, types, min_votes, limit, ascending=False)


def rating_bottom(titles: DataFrame, types: Sequence[str] = DISPLAY_TYPES, min_votes: int = 100,
                  limit: int = 50) -> DataFrame:
    """Worst-rated titles among the chosen types (ties by tconst)."""
    return _ranked(titles, types, min_votes, limit, ascending=True)


def rating_box_by_type(titles: DataFrame) -> DataFrame:
    """Box statistics of ratings per type, with the types ranked by median (descending)."""
    box = box_stats(titles, ["Type"], "IMDBRating")
    ranked = rank_small(box, [F.desc("median"), F.asc("Type")], "median_rank")
    return ranked.select("Type", "median_rank", *BOX_COLUMNS)


def top_country_codes(titles: DataFrame, k: int) -> DataFrame:
    """The k origin codes with most titles (each distinct code of a title counts once), ties by code."""
    per_code = counts(country_entries(titles.select("tconst", "OriginCountry")), ["code"])
    return top_rows(per_code, [F.desc("n"), F.asc("code")], k, "country_rank")


def country_rating_rows(titles: DataFrame, k: int = 10) -> DataFrame:
    """(title, country, rating) rows for the k most frequent origin countries."""
    top = F.broadcast(top_country_codes(titles, k).select("code"))
    rows = country_entries(titles.select("tconst", "OriginCountry", "IMDBRating")).join(top, "code", "left_semi")
    return rows.select("tconst", F.col("code").alias("OriginCountry"), "IMDBRating")


def rating_median_by_country(titles: DataFrame, countries: DataFrame, k: int = 10) -> DataFrame:
    """Median rating of each top origin country, named and ranked by median."""
    rows = country_rating_rows(titles, k).withColumnRenamed("OriginCountry", "code")
    med = median_by(rows, ["code"], "IMDBRating")
    named = lookup(med, "code", countries, "country_name")
    return rank_small(named, [F.desc("median"), F.asc("code")], "median_rank") \
        .select("code", "country_name", "median", "median_rank")


def rating_box_by_country(titles: DataFrame, countries: DataFrame, k: int = 10) -> DataFrame:
    """Box statistics of ratings for each top origin country."""
    rows = country_rating_rows(titles, k).withColumnRenamed("OriginCountry", "code")
    box = lookup(box_stats(rows, ["code"], "IMDBRating"), "code", countries, "country_name")
    return box.select("code", "country_name", *BOX_COLUMNS)


def rating_box_by_decade(titles: DataFrame) -> DataFrame:
    """Box statistics of ratings per type and release decade: how each type's rating spread moved over time."""
    dated = titles.filter(F.col("StartYear").isNotNull()).withColumn(
        "decade", (F.floor(F.col("StartYear") / 10) * 10).cast("int"))
    return box_stats(dated, ["Type", "decade"], "IMDBRating").select("Type", "decade", *BOX_COLUMNS)


def rating_by_year(titles: DataFrame) -> DataFrame:
    """Mean rating per type and release year."""
    return titles.filter(F.col("StartYear").isNotNull()).groupBy("Type", "StartYear").agg(
        F.avg("IMDBRating").alias("mean_rating"), F.count(F.lit(1)).alias("n"))


def rating_by_runtime(titles: DataFrame, max_runtime: int = 240,
                      types: Sequence[str] = RUNTIME_TYPES) -> DataFrame:
    """Mean rating per runtime minute for the chosen types up to ``max_runtime``."""
    sel = titles.filter(F.col("Type").isin(list(types)) & (F.col("Runtime") <= F.lit(max_runtime)))
    return sel.groupBy("Type", "Runtime").agg(F.avg("IMDBRating").alias("mean_rating"),
                                              F.count(F.lit(1)).alias("n"))


def source_measures(titles: DataFrame) -> DataFrame:
    """(measure, value): the votes and ratings of both sources, one row each."""
    stacked = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"))
                        for m in SOURCE_MEASURES])
    return titles.select(F.inline(stacked))


def rating_sources_compare(titles: DataFrame) -> DataFrame:
    """Coverage and exact medians of votes and ratings from the two rating sources, in one scan of the sources."""
    found = narrowed_quantiles(value_histogram(source_measures(titles), ["measure"], "value"), ["measure"], [0.5])

    def of(measure: str, column: Column) -> Column:
        return F.max(F.when(F.col("measure") == measure, column))
    return found.agg(
        *[F.coalesce(of(f"{source}Rating", F.col("n")), F.lit(0)).alias(f"n_{source.lower()}") for source in ("IMDB", "TMDB")],
        *[of(f"{source}{kind}", F.col("q")[0]).alias(f"median_{source.lower()}_{kind.lower()}")
          for kind in ("Votes", "Rating") for source in ("IMDB", "TMDB")])


def rating_sources_box(titles: DataFrame) -> DataFrame:
    """Box statistics of the four vote and rating measures; a measure without values has n = 0."""
    box = box_stats(source_measures(titles), ["measure"], "value", wide=True)
    measures = titles.sparkSession.range(1).select(
        F.explode(F.array(*[F.lit(m) for m in SOURCE_MEASURES])).alias("measure"))
    return measures.join(F.broadcast(box), "measure", "left").select(
        "measure", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        *[c for c in BOX_COLUMNS if c != "n"])


def rating_quantiles_approx(titles: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate rating quartiles per type in one fixed-memory pass (rank error ~1/accuracy)."""
    return approx_quartiles(titles, ["Type"], "IMDBRating", accuracy)


# -- check SQL (DuckDB) over ``titles`` at default parameters ------------------------------------------------

def box_sql(source: str, groups: str, value: str) -> str:
    """Check SQL for box statistics of ``value`` per ``groups`` over the relation ``source``."""
    gsel = f"{groups}, " if groups else ""
    return f"""
WITH v AS (SELECT {gsel}CAST({value} AS DOUBLE) AS x FROM ({source}) s WHERE {value} IS NOT NULL),
q AS (SELECT {gsel}count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
      quantile_cont(x, 0.75) AS q3 FROM v {'GROUP BY ' + groups if groups else ''})
SELECT {''.join(f'q.{g.strip()}, ' for g in groups.split(',')) if groups else ''}n, q1, median, q3,
  min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1) AND x <= q3 + 1.5 * (q3 - q1)) AS whisker_low,
  max(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1) AND x <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
  count_if(x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM q {'JOIN v USING (' + groups + ')' if groups else ', v'}
GROUP BY ALL
"""


RATING_HIST_SQL = """
SELECT CAST(round(IMDBRating * 10) AS INTEGER) AS rating_tenths, count(*) AS n FROM titles GROUP BY 1
"""

RATING_DESCRIBE_SQL = """
WITH s AS (SELECT 'selected' AS subset, IMDBRating AS x FROM titles
           UNION ALL SELECT 'all', IMDBRating FROM titles
           UNION ALL SELECT 'votes_20k', IMDBRating FROM titles WHERE IMDBVotes >= 20000),
k AS (SELECT * FROM (VALUES ('selected'), ('all'), ('votes_20k')) t(subset))
SELECT k.subset, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
  quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max
FROM k LEFT JOIN s USING (subset) GROUP BY k.subset
"""

RATING_TOP_SQL = """
SELECT CAST(row_number() OVER (ORDER BY IMDBRating DESC, tconst) AS INTEGER) AS rank, tconst, PrimaryTitle, Link,
  Type, IMDBRating, IMDBVotes FROM titles ORDER BY IMDBRating DESC, tconst LIMIT 50
"""

RATING_BOTTOM_SQL = """
SELECT CAST(row_number() OVER (ORDER BY IMDBRating, tconst) AS INTEGER) AS rank, tconst, PrimaryTitle, Link,
  Type, IMDBRating, IMDBVotes FROM titles ORDER BY IMDBRating, tconst LIMIT 50
"""

RATING_BOX_BY_TYPE_SQL = f"""
WITH b AS ({box_sql('SELECT * FROM titles', 'Type', 'IMDBRating')})
SELECT Type, CAST(row_number() OVER (ORDER BY median DESC, Type) AS INTEGER) AS median_rank,
  n, q1, median, q3, whisker_low, whisker_high, n_outliers FROM b
"""

_COUNTRY_ROWS_SQL = """
SELECT DISTINCT tconst, unnest(OriginCountry) AS code, IMDBRating FROM titles
"""

COUNTRY_RATING_ROWS_SQL = f"""
WITH e AS ({_COUNTRY_ROWS_SQL}),
top AS (SELECT code FROM e WHERE code IS NOT NULL GROUP BY code ORDER BY count(*) DESC, code LIMIT 10)
SELECT tconst, code AS OriginCountry, IMDBRating FROM e WHERE code IN (SELECT code FROM top)
"""

RATING_MEDIAN_BY_COUNTRY_SQL = f"""
WITH r AS ({COUNTRY_RATING_ROWS_SQL}),
m AS (SELECT OriginCountry AS code, quantile_cont(IMDBRating, 0.5) AS median FROM r GROUP BY 1)
SELECT m.code, coalesce(c.name, m.code) AS country_name, median,
  CAST(row_number() OVER (ORDER BY median DESC, m.code) AS INTEGER) AS median_rank
FROM m LEFT JOIN countries c ON c.code = m.code
"""

RATING_BOX_BY_COUNTRY_SQL = f"""
WITH b AS ({box_sql(f'SELECT OriginCountry AS code, IMDBRating FROM ({COUNTRY_RATING_ROWS_SQL})', 'code',
                    'IMDBRating')})
SELECT b.code, coalesce(c.name, b.code) AS country_name, n, q1, median, q3, whisker_low, whisker_high, n_outliers
FROM b LEFT JOIN countries c ON c.code = b.code
"""

RATING_BY_YEAR_SQL = """
SELECT Type, StartYear, avg(IMDBRating) AS mean_rating, count(*) AS n FROM titles
WHERE StartYear IS NOT NULL GROUP BY ALL
"""

RATING_BY_RUNTIME_SQL = """
SELECT Type, Runtime, avg(IMDBRating) AS mean_rating, count(*) AS n FROM titles
WHERE Type IN ('Movies', 'Episodes', 'Shorts') AND Runtime <= 240 GROUP BY ALL
"""

RATING_SOURCES_COMPARE_SQL = """
SELECT count(IMDBRating) AS n_imdb, count(TMDBRating) AS n_tmdb,
  quantile_cont(CAST(IMDBVotes AS DOUBLE), 0.5) AS median_imdb_votes,
  quantile_cont(CAST(TMDBVotes AS DOUBLE), 0.5) AS median_tmdb_votes,
  quantile_cont(IMDBRating, 0.5) AS median_imdb_rating, quantile_cont(TMDBRating, 0.5) AS median_tmdb_rating
FROM titles
"""

RATING_SOURCES_BOX_SQL = f"""
WITH long AS (
  SELECT 'IMDBVotes' AS measure, CAST(IMDBVotes AS DOUBLE) AS value FROM titles
  UNION ALL SELECT 'TMDBVotes', CAST(TMDBVotes AS DOUBLE) FROM titles
  UNION ALL SELECT 'IMDBRating', IMDBRating FROM titles
  UNION ALL SELECT 'TMDBRating', TMDBRating FROM titles),
b AS ({box_sql('SELECT * FROM long', 'measure', 'value')}),
k AS (SELECT * FROM (VALUES ('IMDBVotes'), ('TMDBVotes'), ('IMDBRating'), ('TMDBRating')) t(measure))
SELECT k.measure, coalesce(n, 0) AS n, q1, median, q3, whisker_low, whisker_high, n_outliers
FROM k LEFT JOIN b USING (measure)
"""

RATING_BOX_BY_DECADE_SQL = box_sql(
    "SELECT Type, CAST(floor(StartYear / 10) * 10 AS INTEGER) AS decade, IMDBRating FROM titles "
    "WHERE StartYear IS NOT NULL", "Type, decade", "IMDBRating")
