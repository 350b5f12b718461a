"""Batch jobs that write the catalogue's tables: titles and excerpt, the marts, the network, a full refresh.

Every table is written as a new version (``sources.sinks``): a run never
overwrites what readers are reading, a failed run leaves the previous versions
readable, and a re-run on the same input writes the same rows again. Each job
writes ``titles`` once and builds every later table from the written copy,
which cuts the lineage and avoids recomputing the source joins per table.
Jobs return one row per written table with its row count, read back from what
was written.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.operators.ranking import top_per_group
from cinelake.plans import checks, enrichment, finances, genres, graph, people, ratings
from cinelake.plans.titles import build_titles, movie_excerpt, title_type_audit
from cinelake.schemas import ENRICHMENT, SOURCE_SCHEMAS
from cinelake.session import join_path
from cinelake.sources.dumps import read_dump, write_dump
from cinelake.sources.exchange import read_exchange, write_exchange
from cinelake.sources.sinks import latest_version, new_version, output_root, read_latest, write_version
from cinelake.sources.tables import Sources

DEFAULT_FOLDER = "cinelake"
# How many independent tables a job writes at the same time.
WRITE_CONCURRENCY = 4


def _marts(countries: DataFrame) -> dict[str, Callable[[DataFrame], DataFrame]]:
    """The precomputed marts the analytical pages read, each a function of ``titles``."""
    return {
        "country_rating_rows": ratings.country_rating_rows,
        "rating_median_by_country": lambda t: ratings.rating_median_by_country(t, countries),
        "rating_by_year": ratings.rating_by_year,
        "rating_by_runtime": ratings.rating_by_runtime,
        "genre_titles": genres.genre_titles,
        "genres_by_type": genres.genres_by_type,
        "top_countries": genres.top_countries,
        "genre_share_by_country": lambda t: genres.genre_share_by_country(t, countries),
        "genre_mean_share": lambda t: genres.genre_mean_share(t, countries),
        "rating_median_by_genre": genres.rating_median_by_genre,
        "genre_share_by_year": genres.genre_share_by_year,
        "people_role_credits": people.people_role_credits,
        "people_stats": people.people_stats,
        "roi_table": finances.roi_table,
        "money_by_year": finances.money_by_year,
        "money_by_genre": finances.money_by_genre,
        "money_people": finances.money_people,
        "graph_nodes": graph.graph_nodes,
        "graph_edges": graph.graph_edges,
    }


NETWORK_TABLES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "nodes": graph.graph_nodes,
    "edges": graph.graph_edges,
    "vertex_styles": graph.graph_node_style,
    "edge_styles": graph.graph_edge_style,
}


class TableWriter:
    """Writes named tables as new versions under one output folder and reports their row counts."""

    def __init__(self, spark: SparkSession, out: str | None):
        self.spark = spark
        self.out = out
        self.root = join_path(output_root(spark, out), DEFAULT_FOLDER)
        self.written: list[tuple[str, str]] = []

    def write(self, name: str, df: DataFrame) -> DataFrame:
        path = write_version(df, join_path(self.root, name))
        self.written.append((name, path))
        return self.spark.read.parquet(path)

    def write_all(self, tables: dict[str, DataFrame], concurrency: int = WRITE_CONCURRENCY) -> None:
        """Write independent tables as concurrent Spark jobs; the report keeps the given order.

        Small tables leave most executors idle when written one after another;
        submitting several jobs at once keeps the cluster busy.
        """
        with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
            paths = dict(zip(tables, pool.map(
                lambda item: write_version(item[1], join_path(self.root, item[0])), tables.items())))
        self.written.extend((name, paths[name]) for name in tables)

    def report(self, label: str = "table_name") -> DataFrame:
        parts = [self.spark.read.parquet(p).agg(F.count(F.lit(1)).alias("n_rows"))
                 .select(F.lit(n).alias(label), "n_rows") for n, p in self.written]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def write_titles(src: Sources, w: TableWriter, **options) -> DataFrame:
    """Write ``titles`` and the movie excerpt; return the written ``titles``. ``options`` are those of ``build_titles``.

    The raw-type accounting of the same build (kept, excluded, unmapped rows
    per raw type) is written beside them as ``title_type_audit``.
    """
    titles = w.write("titles", build_titles(src, **options))
    w.write("excerpt", movie_excerpt(titles))
    TableWriter(w.spark, w.out).write("title_type_audit", title_type_audit(src))
    return titles


def write_marts(titles: DataFrame, countries: DataFrame, w: TableWriter) -> None:
    w.write_all({name: fn(titles) for name, fn in _marts(countries).items()})


def write_network(titles: DataFrame, w: TableWriter) -> None:
    w.write_all({name: fn(titles) for name, fn in NETWORK_TABLES.items()})


def build_marts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write titles, the excerpt and the 19 marts; report rows per mart."""
    src = Sources(spark, root)
    w = TableWriter(spark, out)
    titles = write_titles(src, w)
    marts = TableWriter(spark, out)
    write_marts(titles, src.countries, marts)
    return marts.report("mart")


# The rankings that the pages show: mart, then each metric with the column of its hover text.
PAGE_RANKINGS = {
    "people": ("people_stats", {
        "Count": "hovertext_rating", "MeanVotes": "hovertext_votes", "MeanRating": "hovertext_rating"}),
    "finances": ("money_people", dict.fromkeys(["MeanBudget", "MeanRevenue", "MeanROI"], "movies_text")),
}


def page_leaderboards(spark: SparkSession, root: str, out: str | None = None, n_people: int = 10,
                      n_money: int = 20) -> DataFrame:
    """All rankings of the people and finance pages, answered from the written marts alone.

    The marts of a folder of sources are kept under ``out`` by the names, sizes and times of its files; they are
    written first if that has not been done for this state.
    """
    src = Sources(spark, root)
    kept = join_path(output_root(spark, out), "pages", hashlib.sha1(src.state().encode()).hexdigest()[:16])
    if any(latest_version(spark, join_path(kept, DEFAULT_FOLDER, mart)) is None for mart, _ in PAGE_RANKINGS.values()):
        build_marts(spark, root, kept)
    stats, money = (read_latest(spark, join_path(kept, DEFAULT_FOLDER, mart)) for mart, _ in PAGE_RANKINGS.values())
    money = money.withColumn("movies_text", F.array_join("Movies", "<br>"))
    return _page_ranking("people", stats, n_people).unionByName(_page_ranking("finances", money, n_money))


def _page_ranking(page: str, mart: DataFrame, n: int) -> DataFrame:
    entries = F.array(*[
        F.struct(F.lit(metric).alias("metric"), F.col(metric).cast("double").alias("value"), F.col(text).alias("titles"))
        for metric, text in PAGE_RANKINGS[page][1].items()])
    rows = mart.select("Role", "Person", F.inline(entries))
    top = top_per_group(rows, ["Role", "metric"], [F.desc("value"), F.asc("Person")], n)
    return top.select(F.lit(page).alias("page"), "Role", "metric", F.col("rank").cast("int").alias("rank"), "Person",
                      "value", "titles")


def person_search(spark: SparkSession, root: str, text: str = "", out: str | None = None) -> DataFrame:
    """Write the directory of everyone on popular movies, and answer the search from the written table."""
    src = Sources(spark, root)
    directory = people.people_directory(build_titles(src, min_votes=25000), src.countries)
    return people.search_people(TableWriter(spark, out).write("people_directory", directory), text)


DUMPS = ["title_basics", "title_ratings", "name_basics", "title_principals"]


def load_dumps(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the four catalogue tables as dumps, load these into tables of their own, and return all loaded rows."""
    src, w = Sources(spark, root), TableWriter(spark, out)
    run = join_path(w.root, "dumps", new_version())
    loaded = []
    for name in DUMPS:
        write_dump(src.table(name), join_path(run, name))
        table = w.write(f"loaded_{name}", read_dump(spark, join_path(run, name), name))
        loaded.append(table.select(F.lit(name).alias("dump"), "*"))
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), loaded)
    order = ["dump", "tconst", *SOURCE_SCHEMAS["title_basics"].fieldNames()[1:], "averageRating", "numVotes",
             *SOURCE_SCHEMAS["name_basics"].fieldNames(), "ordering", "category", "job", "characters"]
    return rows.select(*order)


def exchange_catalogue(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write ``titles`` as flat text files and load them again; the result is read from these files only."""
    path = join_path(output_root(spark, out), "exchange", new_version())
    titles = build_titles(Sources(spark, root))
    write_exchange(titles, path)
    return read_exchange(spark, path, titles.schema)


def source_quarantine(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write all source values that the build cannot use as a quarantine table; return the written table."""
    return TableWriter(spark, out).write("source_quarantine", checks.source_quarantine(Sources(spark, root)))


def build_collaboration_graph(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the network's node, edge and drawing-attribute tables; report rows per table."""
    src = Sources(spark, root)
    titles = write_titles(src, TableWriter(spark, out))
    w = TableWriter(spark, out)
    write_network(titles, w)
    return w.report()


def upsert_enrichment(src: Sources, w: TableWriter) -> DataFrame:
    """Write the upserted enrichment table as a new version; return the written table."""
    table = enrichment.enrichment_upsert(src.enrichment, src.find_responses, src.detail_responses)
    return w.write("enrichment", table).select(*[f.name for f in ENRICHMENT.fields])


def resume_enrichment(spark: SparkSession, root: str, out: str | None = None, min_votes: int = 100) -> DataFrame:
    """Apply all landed answers, write the new enrichment table, and list from it which titles still lack data.

    A run starts from the newest table that an earlier run over the same
    sources wrote under ``out``, so an interrupted enrichment goes on where it was.
    """
    src = Sources(spark, root)
    runs = join_path(output_root(spark, out), "enrichment_runs", hashlib.sha1(root.encode()).hexdigest()[:16])
    newest = latest_version(spark, runs)
    current = spark.read.parquet(newest) if newest else src.enrichment
    table = enrichment.enrichment_upsert(current, src.find_responses, src.detail_responses)
    written = spark.read.parquet(write_version(table, runs))
    return enrichment.missing_enrichment(src.title_ratings, written, min_votes)


def prepare_all(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Full refresh: upsert landed enrichment, rebuild titles from it, write all marts and the network."""
    src = Sources(spark, root)
    w = TableWriter(spark, out)
    new_enrichment = upsert_enrichment(src, w)
    refreshed = src.replace(enrichment=new_enrichment)
    titles = write_titles(refreshed, w)
    write_marts(titles, refreshed.countries, w)
    write_network(titles, w)
    return w.report()
