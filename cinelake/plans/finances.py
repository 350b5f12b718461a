"""Money questions over popular movies with a usable budget and revenue.

``roi_table`` is the base: movies above a vote threshold whose budget and
revenue are both at least ``min_money``, with return on investment and profit.
Everything else aggregates it; display texts are built with native format
functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.functions.bins import floor_bin
from cinelake.functions.text import decimal_text, money_text
from cinelake.operators.counting import counts
from cinelake.operators.ranking import rank_small, top_per_group, top_rows
from cinelake.plans.titles import role_entries

MONEY_METRICS = ["Budget", "Revenue", "ROI"]
MONEY_ROLES = ["Directors", "Actors", "Actresses"]
# Minimum distinct titles per role for the money leaderboards.
MONEY_MIN_COUNT = {"Directors": 2, "Actors": 5, "Actresses": 5}


def _popular_movies(titles: DataFrame, min_votes: int) -> DataFrame:
    return titles.filter((F.col("Type") == F.lit("Movies")) & (F.col("IMDBVotes") >= F.lit(min_votes)))


def roi_table(titles: DataFrame, min_votes: int = 10000, min_money: float = 1000) -> DataFrame:
    """Popular movies with budget and revenue of at least ``min_money``, with ROI and profit."""
    usable = _popular_movies(titles, min_votes).filter(
        (F.col("Budget") >= F.lit(min_money)) & (F.col("Revenue") >= F.lit(min_money)))
    return usable.select(
        "tconst", "PrimaryTitle", "Budget", "Revenue", "StartYear", "IMDBVotes", "IMDBRating", "Genres",
        "Directors", "Actors", "Actresses",
        (F.col("Revenue") / F.col("Budget")).alias("ROI"),
        (F.col("Revenue") - F.col("Budget")).alias("Profit"),
    )


def money_coverage(titles: DataFrame, min_votes: int = 10000, min_money: float = 1000) -> DataFrame:
    """How many popular movies have a usable budget, a usable revenue and both."""
    b = F.col("Budget") >= F.lit(min_money)
    r = F.col("Revenue") >= F.lit(min_money)
    return _popular_movies(titles, min_votes).agg(
        F.count_if(b).alias("n_budget"), F.count_if(r).alias("n_revenue"), F.count_if(b & r).alias("n_both"))


def top_revenue(titles: DataFrame, limit: int = 50) -> DataFrame:
    """Highest-grossing usable movies with profit, return and a display text of the return."""
    top = top_rows(roi_table(titles), [F.desc("Revenue"), F.asc("tconst")], limit)
    return top.select(F.col("rank").cast("int"), "tconst", "PrimaryTitle", "Budget", "Revenue", "Profit", "ROI",
                      decimal_text("ROI", 3).alias("roi_text"))


def industry_totals(titles: DataFrame) -> DataFrame:
    """Total budget, revenue and profit of the usable movies, with display texts."""
    sums = roi_table(titles).agg(*[F.coalesce(F.sum(c), F.lit(0.0)).alias(f"total_{c.lower()}")
                                   for c in ("Budget", "Revenue", "Profit")])
    return sums.select("total_budget", "total_revenue", "total_profit",
                       money_text("total_budget").alias("budget_text"),
                       money_text("total_revenue").alias("revenue_text"),
                       money_text("total_profit").alias("profit_text"))


def money_by_year(titles: DataFrame) -> DataFrame:
    """Budget, revenue and profit summed per release year."""
    return roi_table(titles).filter(F.col("StartYear").isNotNull()).groupBy("StartYear").agg(
        F.sum("Budget").alias("Budget"), F.sum("Revenue").alias("Revenue"), F.sum("Profit").alias("Profit"),
        F.count(F.lit(1)).alias("n"))


def money_hist(titles: DataFrame, width: float = 10_000_000) -> DataFrame:
    """Overlaid histograms of budget and revenue, ``width`` US$ per bin."""
    stacked = F.array(F.struct(F.lit("Budget").alias("measure"), F.col("Budget").alias("value")),
                      F.struct(F.lit("Revenue").alias("measure"), F.col("Revenue").alias("value")))
    long = roi_table(titles).select(F.explode(stacked).alias("m")).select("m.measure", "m.value")
    return counts(long.withColumn("bin_start", floor_bin("value", width, "double")), ["measure", "bin_start"])


def rating_vs_money(titles: DataFrame, metric: str = "Revenue") -> DataFrame:
    """Each usable movie's rating against its budget, revenue or return."""
    if metric not in MONEY_METRICS:
        raise ValueError(f"unknown metric {metric!r}")
    return roi_table(titles).select("tconst", "PrimaryTitle", "IMDBRating", F.col(metric).alias("value"))


def money_by_genre(titles: DataFrame, sort_metric: str = "Revenue") -> DataFrame:
    """Mean budget, revenue and return per genre (every list element counts), ranked by one of them."""
    if sort_metric not in MONEY_METRICS:
        raise ValueError(f"unknown metric {sort_metric!r}")
    rows = roi_table(titles).select(F.explode("Genres").alias("Genre"), *MONEY_METRICS)
    per = rows.groupBy("Genre").agg(*[F.avg(c).alias(c) for c in MONEY_METRICS], F.count(F.lit(1)).alias("n"))
    return rank_small(per, [F.desc(sort_metric), F.asc("Genre")], "sort_rank") \
        .select("Genre", *MONEY_METRICS, "n", F.col("sort_rank").cast("int"))


def money_people(titles: DataFrame) -> DataFrame:
    """Money statistics per director, actor and actress with their movies ordered by return.

    Count is the number of distinct titles; means run over every credit row.
    The movie list keeps each distinct title once, ordered by the return of its
    best row (ties by tconst).
    """
    rows = role_entries(roi_table(titles), MONEY_ROLES, ["tconst", "PrimaryTitle", "Budget", "Revenue", "ROI"])
    means = rows.groupBy("Role", "Person").agg(
        F.avg("Budget").alias("MeanBudget"), F.avg("Revenue").alias("MeanRevenue"), F.avg("ROI").alias("MeanROI"))
    firsts = rows.filter(F.col("PrimaryTitle").isNotNull()).groupBy("Role", "Person", "PrimaryTitle").agg(
        F.min(F.struct((-F.col("ROI")).alias("neg_roi"), F.col("tconst"))).alias("_k"))
    movies = firsts.groupBy("Role", "Person").agg(
        F.sort_array(F.collect_list(F.struct(F.col("_k.neg_roi"), F.col("_k.tconst"), F.col("PrimaryTitle"))))
        .alias("_m"))
    movies = movies.select("Role", "Person", F.transform("_m", lambda e: e["PrimaryTitle"]).alias("Movies"))
    movies = movies.withColumn("Count", F.size("Movies").cast("bigint"))
    need = F.when(F.col("Role") == F.lit("Directors"), F.lit(MONEY_MIN_COUNT["Directors"])) \
        .when(F.col("Role") == F.lit("Actors"), F.lit(MONEY_MIN_COUNT["Actors"])) \
        .otherwise(F.lit(MONEY_MIN_COUNT["Actresses"]))
    kept = movies.filter(F.col("Count") >= need)
    return kept.join(means, ["Role", "Person"]).select(
        "Role", "Person", "Count", "MeanBudget", "MeanRevenue", "MeanROI", "Movies")


def money_people_top(titles: DataFrame, metric: str = "Revenue", n: int = 20) -> DataFrame:
    """Top ``n`` people per role by mean budget, revenue or return, with their movies as hover text."""
    if metric not in MONEY_METRICS:
        raise ValueError(f"unknown metric {metric!r}")
    top = top_per_group(money_people(titles), ["Role"], [F.desc(f"Mean{metric}"), F.asc("Person")], n)
    return top.select("Role", F.col("rank").cast("int"), "Person", "Count", "MeanBudget", "MeanRevenue", "MeanROI",
                      F.array_join("Movies", "<br>").alias("hovertext"))


# -- check SQL (DuckDB) over ``titles`` at default parameters ------------------------------------------------

ROI_TABLE_SQL = """
SELECT tconst, PrimaryTitle, Budget, Revenue, StartYear, IMDBVotes, IMDBRating, Genres, Directors, Actors,
  Actresses, Revenue / Budget AS ROI, Revenue - Budget AS Profit
FROM titles WHERE Type = 'Movies' AND IMDBVotes >= 10000 AND Budget >= 1000 AND Revenue >= 1000
"""

MONEY_COVERAGE_SQL = """
SELECT count_if(Budget >= 1000) AS n_budget, count_if(Revenue >= 1000) AS n_revenue,
  count_if(Budget >= 1000 AND Revenue >= 1000) AS n_both
FROM titles WHERE Type = 'Movies' AND IMDBVotes >= 10000
"""

TOP_REVENUE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY Revenue DESC, tconst) AS INTEGER) AS rank, tconst, PrimaryTitle, Budget,
  Revenue, Profit, ROI,
  translate(format('{{:,.3f}}', round(CAST(CAST(ROI AS VARCHAR) AS DECIMAL(38, 10)), 3)), ',.', '.,') AS roi_text
FROM ({ROI_TABLE_SQL}) ORDER BY Revenue DESC, tconst LIMIT 50
"""

INDUSTRY_TOTALS_SQL = f"""
WITH s AS (SELECT coalesce(sum(Budget), 0.0) AS total_budget, coalesce(sum(Revenue), 0.0) AS total_revenue,
  coalesce(sum(Profit), 0.0) AS total_profit FROM ({ROI_TABLE_SQL}))
SELECT total_budget, total_revenue, total_profit,
  translate(format('{{:,}}', CAST(round(total_budget) AS HUGEINT)), ',', '.') || ' US$' AS budget_text,
  translate(format('{{:,}}', CAST(round(total_revenue) AS HUGEINT)), ',', '.') || ' US$' AS revenue_text,
  translate(format('{{:,}}', CAST(round(total_profit) AS HUGEINT)), ',', '.') || ' US$' AS profit_text
FROM s
"""

MONEY_BY_YEAR_SQL = f"""
SELECT StartYear, sum(Budget) AS Budget, sum(Revenue) AS Revenue, sum(Profit) AS Profit, count(*) AS n
FROM ({ROI_TABLE_SQL}) WHERE StartYear IS NOT NULL GROUP BY StartYear
"""

MONEY_HIST_SQL = f"""
SELECT measure, floor(value / 10000000) * 10000000 AS bin_start, count(*) AS n FROM (
  SELECT 'Budget' AS measure, Budget AS value FROM ({ROI_TABLE_SQL})
  UNION ALL SELECT 'Revenue', Revenue FROM ({ROI_TABLE_SQL})) GROUP BY ALL
"""

RATING_VS_MONEY_SQL = f"SELECT tconst, PrimaryTitle, IMDBRating, Revenue AS value FROM ({ROI_TABLE_SQL})"

MONEY_BY_GENRE_SQL = f"""
WITH g AS (SELECT unnest(Genres) AS Genre, Budget, Revenue, ROI FROM ({ROI_TABLE_SQL})),
a AS (SELECT Genre, avg(Budget) AS Budget, avg(Revenue) AS Revenue, avg(ROI) AS ROI, count(*) AS n
      FROM g GROUP BY Genre)
SELECT *, CAST(row_number() OVER (ORDER BY Revenue DESC, Genre) AS INTEGER) AS sort_rank FROM a
"""

MONEY_PEOPLE_SQL = f"""
WITH r AS (
  SELECT x.Role, x.tconst, x.PrimaryTitle, x.Budget, x.Revenue, x.ROI, unnest(x.names) AS Person FROM (
    SELECT 'Directors' AS Role, Directors AS names, * FROM ({ROI_TABLE_SQL})
    UNION ALL SELECT 'Actors', Actors, * FROM ({ROI_TABLE_SQL})
    UNION ALL SELECT 'Actresses', Actresses, * FROM ({ROI_TABLE_SQL})) x),
m AS (SELECT Role, Person, avg(Budget) AS MeanBudget, avg(Revenue) AS MeanRevenue, avg(ROI) AS MeanROI
      FROM r GROUP BY ALL),
f AS (SELECT Role, Person, PrimaryTitle, min((-ROI, tconst)) AS k FROM r WHERE PrimaryTitle IS NOT NULL GROUP BY ALL),
l AS (SELECT Role, Person, list(PrimaryTitle ORDER BY k) AS Movies FROM f GROUP BY ALL)
SELECT Role, Person, CAST(len(Movies) AS BIGINT) AS Count, MeanBudget, MeanRevenue, MeanROI, Movies
FROM l JOIN m USING (Role, Person)
WHERE len(Movies) >= CASE Role WHEN 'Directors' THEN 2 ELSE 5 END
"""

MONEY_PEOPLE_TOP_SQL = f"""
SELECT Role, CAST(rank AS INTEGER) AS rank, Person, Count, MeanBudget, MeanRevenue, MeanROI, hovertext FROM (
  SELECT *, row_number() OVER (PARTITION BY Role ORDER BY MeanRevenue DESC, Person) AS rank,
    array_to_string(Movies, '<br>') AS hovertext FROM ({MONEY_PEOPLE_SQL})) WHERE rank <= 20
"""
