"""Catalogue basics: title mix, release years, origins, vote ranges and runtimes.

Every function takes the canonical ``titles`` DataFrame and returns a small
aggregated DataFrame; filters sit directly above the scan so Catalyst pushes
them into the Parquet reader, and only the referenced columns are read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.functions.bins import floor_bin, vote_bin, vote_label
from cinelake.operators.counting import counts, with_share
from cinelake.operators.joins import bounded_broadcast, lookup
from cinelake.operators.ranking import rank_small, top_rows

EXCERPT_TYPES = ["Movies", "Series", "Shorts"]


def catalogue_excerpt(titles: DataFrame, limit: int = 50, min_votes: int = 10000,
                      types: Sequence[str] = EXCERPT_TYPES) -> DataFrame:
    """The best-rated well-known titles, numbered by rank (ties by tconst)."""
    cand = titles.filter(F.col("Type").isin(list(types)) & (F.col("IMDBVotes") >= F.lit(min_votes)))
    top = top_rows(cand, [F.desc("IMDBRating"), F.asc("tconst")], limit)
    return top.select(
        F.col("rank").cast("int"), "tconst", "PrimaryTitle", "Type", "StartYear", "IMDBRating", "IMDBVotes",
        "Genres", "Directors", "Actors",
    )


def title_mix(titles: DataFrame, min_votes: int = 100) -> DataFrame:
    """Titles per type above a vote threshold and each type's share of them."""
    per_type = counts(titles.filter(F.col("IMDBVotes") >= F.lit(min_votes)), ["Type"])
    return with_share(per_type).select("Type", "n", "share")


def titles_per_year(titles: DataFrame, width: int = 1) -> DataFrame:
    """Stacked histogram of release years by type, ``width`` years per bin."""
    dated = titles.filter(F.col("StartYear").isNotNull())
    return counts(dated.withColumn("year_start", floor_bin("StartYear", width)), ["year_start", "Type"]) \
        .select("year_start", "Type", "n")


def country_entries(titles: DataFrame) -> DataFrame:
    """One row per title and distinct non-null origin code."""
    return titles.select("*", F.explode(F.array_distinct(F.col("OriginCountry"))).alias("code")) \
        .filter(F.col("code").isNotNull())


def titles_by_country(titles: DataFrame, countries: DataFrame, min_votes: int = 100) -> DataFrame:
    """Titles per origin country (each distinct code of a title counts once), with names and shares."""
    rows = country_entries(titles.filter(F.col("IMDBVotes") >= F.lit(min_votes)).select("tconst", "OriginCountry"))
    per_code = with_share(counts(rows, ["code"]))
    return lookup(per_code, "code", countries, "country_name").select("code", "country_name", "n", "share")


def titles_by_language(titles: DataFrame, languages: DataFrame, min_votes: int = 100) -> DataFrame:
    """Titles per original language, with names and shares of titles with a known language."""
    known = titles.filter((F.col("IMDBVotes") >= F.lit(min_votes)) & F.col("OriginalLanguage").isNotNull())
    per_code = with_share(counts(known.select(F.col("OriginalLanguage").alias("code")), ["code"]))
    return lookup(per_code, "code", languages, "language_name").select("code", "language_name", "n", "share")


def vote_slider(titles: DataFrame, countries: DataFrame, languages: DataFrame, step: int = 100, top: int = 20000) -> DataFrame:
    """Titles by type, country and language above every threshold ``step``, 2 * ``step``, ... ``top``, in one pass.

    A title is counted once, at the highest threshold that it meets; sums from the highest threshold down give all
    others. Beside each count stand its share of the facet's counts, all titles, and those with a value in the facet.
    """
    meets = F.least(F.floor(F.col("IMDBVotes") / step) * step, F.lit(top)).cast("int")
    rows = titles.where(F.col("IMDBVotes") >= step).select(meets.alias("threshold"), F.array(
        F.struct(F.lit("type").alias("facet"), F.array("Type").alias("found")),
        F.struct(F.lit("country").alias("facet"), F.array_distinct("OriginCountry").alias("found")),
        F.struct(F.lit("language").alias("facet"), F.array("OriginalLanguage").alias("found"))).alias("facets"))
    found = rows.select("threshold", F.inline("facets")).withColumn("found", F.filter("found", lambda value: value.isNotNull()))
    # Each value of a title counts; so do, for the facet, the title itself and whether it has a value at all.
    marks = F.expr("concat(transform(found, x -> struct('value' AS kind, x AS value)), "
                   "if(size(found) > 0, array(struct('known' AS kind, '' AS value)), array()), array(struct('all' AS kind, '' AS value)))")
    per_step = found.select("threshold", "facet", F.inline(marks)).groupBy("facet", "kind", "value", "threshold").agg(F.count("kind").alias("n"))
    from_top = Window.partitionBy("facet", "kind", "value").orderBy(F.desc("threshold"))
    # The sum holds down to the next threshold at which further titles come in.
    summed = per_step.select("facet", "kind", "value", "threshold", F.sum("n").over(from_top).alias("n"),
                             F.lead("threshold", 1, 0).over(from_top).alias("next"))
    sums = summed.select("facet", "kind", "value", "n", F.explode(F.sequence(F.col("next") + step, "threshold", F.lit(step))).alias("min_votes"))
    totals = sums.where("kind <> 'value'").groupBy("facet", "min_votes").agg(
        F.max(F.when(F.col("kind") == "all", F.col("n"))).alias("n_titles"), F.max(F.when(F.col("kind") == "known", F.col("n"))).alias("n_known"))
    names = countries.select(F.lit("country").alias("facet"), F.col("code").alias("value"), "name").union(
        languages.select(F.lit("language"), "code", "name"))
    values = with_share(sums.where("kind = 'value'"), within=["facet", "min_votes"])
    named = values.join(bounded_broadcast(names, 10_000), ["facet", "value"], "left").join(totals, ["facet", "min_votes"])
    return named.select("min_votes", "facet", "value", F.coalesce("name", "value").alias("value_name"), "n", "share", "n_titles", "n_known")


def origin_coverage(titles: DataFrame, min_votes: int = 100) -> DataFrame:
    """How many titles above the threshold have a known origin country and a known language."""
    sel = titles.filter(F.col("IMDBVotes") >= F.lit(min_votes))
    return sel.agg(
        F.count(F.lit(1)).alias("n_titles"),
        F.count_if(F.size(F.col("OriginCountry")) > 0).alias("n_with_country"),
        F.count(F.col("OriginalLanguage")).alias("n_with_language"),
    )


def vote_bins(titles: DataFrame) -> DataFrame:
    """Titles per labelled vote range (right-closed ranges; exactly 100 votes is in none)."""
    binned = titles.select(vote_bin("IMDBVotes").alias("bin_order"))
    return counts(binned, ["bin_order"]).select(
        F.col("bin_order").cast("int"), vote_label("bin_order").alias("label"), "n")


def vote_bin_type_share(titles: DataFrame) -> DataFrame:
    """Per vote range, titles per type and their proportion within the range."""
    binned = titles.select(vote_bin("IMDBVotes").alias("bin_order"), "Type")
    per = with_share(counts(binned, ["bin_order", "Type"]), share="proportion", within=["bin_order"])
    return per.select(F.col("bin_order").cast("int"), vote_label("bin_order").alias("label"), "Type", "n",
                      "proportion")


def runtime_hist(titles: DataFrame, max_runtime: int = 240, width: int = 1) -> DataFrame:
    """Stacked histogram of runtimes up to ``max_runtime`` by type."""
    sel = titles.filter(F.col("Runtime") <= F.lit(max_runtime))
    return counts(sel.withColumn("runtime_start", floor_bin("Runtime", width)), ["runtime_start", "Type"]) \
        .select("runtime_start", "Type", "n")


def runtime_mean_by_year(titles: DataFrame, max_runtime: int = 240) -> DataFrame:
    """Mean runtime per type and release year over titles up to ``max_runtime``."""
    sel = titles.filter((F.col("Runtime") <= F.lit(max_runtime)) & F.col("StartYear").isNotNull())
    return sel.groupBy("Type", "StartYear").agg(
        F.avg("Runtime").alias("mean_runtime"), F.count(F.lit(1)).alias("n"))


def palette_slots(titles: DataFrame, n_colors: int = 10) -> DataFrame:
    """A stable colour slot per title type: position in sorted type order, modulo the palette size."""
    types = titles.select("Type").distinct()
    ranked = rank_small(types, [F.asc("Type")], "_pos")
    return ranked.select("Type", ((F.col("_pos") - 1) % F.lit(n_colors)).cast("int").alias("slot"))


# Check SQL (DuckDB) over ``titles`` at default parameters.
CATALOGUE_EXCERPT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY IMDBRating DESC, tconst) AS INTEGER) AS rank, tconst, PrimaryTitle, Type,
  StartYear, IMDBRating, IMDBVotes, Genres, Directors, Actors
FROM titles WHERE Type IN ('Movies', 'Series', 'Shorts') AND IMDBVotes >= 10000
ORDER BY IMDBRating DESC, tconst LIMIT 50
"""

TITLE_MIX_SQL = """
SELECT Type, count(*) AS n, count(*) / sum(count(*)) OVER () AS share
FROM titles WHERE IMDBVotes >= 100 GROUP BY Type
"""

TITLES_PER_YEAR_SQL = """
SELECT StartYear AS year_start, Type, count(*) AS n FROM titles WHERE StartYear IS NOT NULL GROUP BY ALL
"""

TITLES_BY_COUNTRY_SQL = """
WITH e AS (SELECT DISTINCT tconst, unnest(OriginCountry) AS code FROM titles WHERE IMDBVotes >= 100),
c AS (SELECT code, count(*) AS n FROM e WHERE code IS NOT NULL GROUP BY code)
SELECT c.code, coalesce(k.name, c.code) AS country_name, n, n / sum(n) OVER () AS share
FROM c LEFT JOIN countries k ON k.code = c.code
"""

TITLES_BY_LANGUAGE_SQL = """
WITH c AS (SELECT OriginalLanguage AS code, count(*) AS n FROM titles
           WHERE IMDBVotes >= 100 AND OriginalLanguage IS NOT NULL GROUP BY 1)
SELECT c.code, coalesce(l.name, c.code) AS language_name, n, n / sum(n) OVER () AS share
FROM c LEFT JOIN languages l ON l.code = c.code
"""

ORIGIN_COVERAGE_SQL = """
SELECT count(*) AS n_titles, count_if(len(OriginCountry) > 0) AS n_with_country,
  count(OriginalLanguage) AS n_with_language
FROM titles WHERE IMDBVotes >= 100
"""

_VOTE_BIN_SQL = """
CASE WHEN IMDBVotes > 100 AND IMDBVotes <= 1000 THEN 1 WHEN IMDBVotes > 1000 AND IMDBVotes <= 2000 THEN 2
  WHEN IMDBVotes > 2000 AND IMDBVotes <= 3000 THEN 3 WHEN IMDBVotes > 3000 AND IMDBVotes <= 4000 THEN 4
  WHEN IMDBVotes > 4000 AND IMDBVotes <= 5000 THEN 5 WHEN IMDBVotes > 5000 AND IMDBVotes <= 10000 THEN 6
  WHEN IMDBVotes > 10000 AND IMDBVotes <= 15000 THEN 7 WHEN IMDBVotes > 15000 AND IMDBVotes <= 20000 THEN 8
  WHEN IMDBVotes > 20000 AND IMDBVotes <= 25000 THEN 9 WHEN IMDBVotes > 25000 THEN 10 END
"""
_VOTE_LABEL_SQL = """['100-1000', '1000-2000', '2000-3000', '3000-4000', '4000-5000', '5000-10000',
  '10000-15000', '15000-20000', '20000-25000', '>25k'][bin_order]"""

VOTE_BINS_SQL = f"""
WITH b AS (SELECT CAST({_VOTE_BIN_SQL} AS INTEGER) AS bin_order FROM titles)
SELECT bin_order, {_VOTE_LABEL_SQL} AS label, count(*) AS n FROM b WHERE bin_order IS NOT NULL GROUP BY bin_order
"""

VOTE_BIN_TYPE_SHARE_SQL = f"""
WITH b AS (SELECT CAST({_VOTE_BIN_SQL} AS INTEGER) AS bin_order, Type FROM titles),
c AS (SELECT bin_order, Type, count(*) AS n FROM b WHERE bin_order IS NOT NULL GROUP BY ALL)
SELECT bin_order, {_VOTE_LABEL_SQL} AS label, Type, n, n / sum(n) OVER (PARTITION BY bin_order) AS proportion FROM c
"""

RUNTIME_HIST_SQL = """
SELECT Runtime AS runtime_start, Type, count(*) AS n FROM titles WHERE Runtime <= 240 GROUP BY ALL
"""

RUNTIME_MEAN_BY_YEAR_SQL = """
SELECT Type, StartYear, avg(Runtime) AS mean_runtime, count(*) AS n
FROM titles WHERE Runtime <= 240 AND StartYear IS NOT NULL GROUP BY ALL
"""

PALETTE_SLOTS_SQL = """
SELECT Type, CAST((row_number() OVER (ORDER BY Type) - 1) % 10 AS INTEGER) AS slot FROM (SELECT DISTINCT Type FROM titles)
"""

VOTE_SLIDER_SQL = """
WITH steps AS (SELECT CAST(unnest(range(100, 20001, 100)) AS INTEGER) AS min_votes),
e AS (SELECT tconst, IMDBVotes, 'type' AS facet, Type AS value FROM titles
      UNION ALL SELECT DISTINCT tconst, IMDBVotes, 'country', unnest(OriginCountry) FROM titles
      UNION ALL SELECT tconst, IMDBVotes, 'language', OriginalLanguage FROM titles),
c AS (SELECT min_votes, facet, value, count(*) AS n FROM steps JOIN e ON IMDBVotes >= min_votes
      WHERE value IS NOT NULL GROUP BY ALL),
k AS (SELECT min_votes, facet, count(DISTINCT tconst) AS n_known FROM steps JOIN e ON IMDBVotes >= min_votes
      WHERE value IS NOT NULL GROUP BY ALL),
t AS (SELECT min_votes, count(*) AS n_titles FROM steps JOIN titles ON IMDBVotes >= min_votes GROUP BY ALL),
names AS (SELECT 'country' AS facet, code AS value, name FROM countries UNION ALL SELECT 'language', code, name FROM languages)
SELECT min_votes, facet, value, coalesce(name, value) AS value_name, n,
  n / sum(n) OVER (PARTITION BY min_votes, facet) AS share, n_titles, n_known
FROM c JOIN k USING (min_votes, facet) JOIN t USING (min_votes) LEFT JOIN names USING (facet, value)
"""
