"""Every catalogue question as ``f(spark, root, **params) -> DataFrame``.

``root`` is the folder (any Hadoop-compatible URI) holding the source tables
as ``<table>.parquet``. Each function builds ``titles`` lazily from the raw
sources and applies the question on top, so Catalyst sees one plan from the
Parquet scans to the result and prunes every source and column the question
does not use. Parameters default to the values the catalogue pages use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinelake.plans import basics, checks, enrichment, finances, jobs, ratings
from cinelake.plans import genres as genre_plan
from cinelake.plans import titles as titles_plan
from cinelake.schemas import DISPLAY_TYPES
from cinelake.session import join_path
from cinelake.sources.sinks import new_version, output_root, write_version
from cinelake.sources.tables import Sources


# Questions about people and the network, and those about money, look at titles with at least so many votes only.
PEOPLE_VOTES = 25000
MONEY_VOTES = 10000


def _titles(spark: SparkSession, root: str, **kw) -> DataFrame:
    return titles_plan.build_titles(Sources(spark, root), **kw)


def _known_movies(spark: SparkSession, root: str, ratings: str = "title_ratings") -> DataFrame:
    return titles_plan.stored_movies(Sources(spark, root).with_ratings(ratings))


# -- titles -----------------------------------------------------------------------------------------------------

def build_titles(spark: SparkSession, root: str, min_votes: int = 100,
                 link_prefix: str = titles_plan.DEFAULT_LINK_PREFIX, out: str | None = None) -> DataFrame:
    """Write the canonical wide table and the movie excerpt under ``out``; return the written table."""
    writer = jobs.TableWriter(spark, out)
    return jobs.write_titles(Sources(spark, root), writer, min_votes=min_votes, link_prefix=link_prefix)


def people_credits(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    return titles_plan.people_credits(src.title_principals, src.name_basics)


def title_type_audit(spark: SparkSession, root: str, min_votes: int = 100) -> DataFrame:
    return titles_plan.title_type_audit(Sources(spark, root), min_votes)


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    return titles_plan.column_profile(_titles(spark, root))


def distinct_people_approx(spark: SparkSession, root: str) -> DataFrame:
    return titles_plan.distinct_people_approx(_titles(spark, root))


# -- basics -----------------------------------------------------------------------------------------------------

def catalogue_excerpt(spark: SparkSession, root: str, limit: int = 50, min_votes: int = 10000) -> DataFrame:
    return basics.catalogue_excerpt(_titles(spark, root), limit, min_votes)


def title_mix(spark: SparkSession, root: str, min_votes: int = 100) -> DataFrame:
    return basics.title_mix(_titles(spark, root), min_votes)


def titles_per_year(spark: SparkSession, root: str, width: int = 1) -> DataFrame:
    return basics.titles_per_year(_titles(spark, root), width)


def titles_by_country(spark: SparkSession, root: str, min_votes: int = 100) -> DataFrame:
    src = Sources(spark, root)
    return basics.titles_by_country(titles_plan.build_titles(src), src.countries, min_votes)


def titles_by_language(spark: SparkSession, root: str, min_votes: int = 100) -> DataFrame:
    src = Sources(spark, root)
    return basics.titles_by_language(titles_plan.build_titles(src), src.languages, min_votes)


def origin_coverage(spark: SparkSession, root: str, min_votes: int = 100) -> DataFrame:
    return basics.origin_coverage(_titles(spark, root), min_votes)


def vote_slider(spark: SparkSession, root: str) -> DataFrame:
    """Titles by type, country and language above each of 200 vote thresholds."""
    src = Sources(spark, root)
    return basics.vote_slider(titles_plan.build_titles(src), src.countries, src.languages)


def vote_bins(spark: SparkSession, root: str) -> DataFrame:
    return basics.vote_bins(_titles(spark, root))


def vote_bin_type_share(spark: SparkSession, root: str) -> DataFrame:
    return basics.vote_bin_type_share(_titles(spark, root))


def palette_slots(spark: SparkSession, root: str, n_colors: int = 10) -> DataFrame:
    """Stable colour slot per title type for charts."""
    return basics.palette_slots(_titles(spark, root), n_colors)


def runtime_hist(spark: SparkSession, root: str, max_runtime: int = 240, width: int = 1) -> DataFrame:
    return basics.runtime_hist(_titles(spark, root), max_runtime, width)


def runtime_mean_by_year(spark: SparkSession, root: str, max_runtime: int = 240) -> DataFrame:
    return basics.runtime_mean_by_year(_titles(spark, root), max_runtime)


# -- ratings ----------------------------------------------------------------------------------------------------

def rating_hist(spark: SparkSession, root: str, types=DISPLAY_TYPES, min_votes: int = 100) -> DataFrame:
    return ratings.rating_hist(_titles(spark, root), types, min_votes)


def rating_describe(spark: SparkSession, root: str, types=DISPLAY_TYPES, min_votes: int = 100) -> DataFrame:
    return ratings.rating_describe(_titles(spark, root), types, min_votes)


def rating_top(spark: SparkSession, root: str, types=DISPLAY_TYPES, min_votes: int = 100,
               limit: int = 50) -> DataFrame:
    return ratings.rating_top(_titles(spark, root), types, min_votes, limit)


def rating_bottom(spark: SparkSession, root: str, types=DISPLAY_TYPES, min_votes: int = 100,
                  limit: int = 50) -> DataFrame:
    return ratings.rating_bottom(_titles(spark, root), types, min_votes, limit)


def rating_box_by_type(spark: SparkSession, root: str) -> DataFrame:
    return ratings.rating_box_by_type(_titles(spark, root))


def country_rating_rows(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return ratings.country_rating_rows(_titles(spark, root), k)


def rating_median_by_country(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    src = Sources(spark, root)
    return ratings.rating_median_by_country(titles_plan.build_titles(src), src.countries, k)


def rating_box_by_country(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    src = Sources(spark, root)
    return ratings.rating_box_by_country(titles_plan.build_titles(src), src.countries, k)


def rating_box_by_decade(spark: SparkSession, root: str) -> DataFrame:
    return ratings.rating_box_by_decade(_titles(spark, root))


def rating_by_year(spark: SparkSession, root: str) -> DataFrame:
    return ratings.rating_by_year(_titles(spark, root))


def rating_by_runtime(spark: SparkSession, root: str, max_runtime: int = 240) -> DataFrame:
    return ratings.rating_by_runtime(_titles(spark, root), max_runtime)


def rating_sources_compare(spark: SparkSession, root: str) -> DataFrame:
    return ratings.rating_sources_compare(_titles(spark, root))


def rating_sources_box(spark: SparkSession, root: str) -> DataFrame:
    return ratings.rating_sources_box(_titles(spark, root))


def rating_quantiles_approx(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    return ratings.rating_quantiles_approx(_titles(spark, root), accuracy)


# -- genres -----------------------------------------------------------------------------------------------------

def genre_titles(spark: SparkSession, root: str) -> DataFrame:
    return genre_plan.genre_titles(_titles(spark, root))


def genres_by_type(spark: SparkSession, root: str) -> DataFrame:
    return genre_plan.genres_by_type(_titles(spark, root))


def top_countries(spark: SparkSession, root: str, k: int = 25) -> DataFrame:
    return genre_plan.top_countries(_titles(spark, root), k)


def genre_share_by_country(spark: SparkSession, root: str, k: int = 25) -> DataFrame:
    src = Sources(spark, root)
    return genre_plan.genre_share_by_country(titles_plan.build_titles(src), src.countries, k)


def genre_mean_share(spark: SparkSession, root: str, k: int = 25) -> DataFrame:
    src = Sources(spark, root)
    return genre_plan.genre_mean_share(titles_plan.build_titles(src), src.countries, k)


def country_specialisation(spark: SparkSession, root: str, k: int = 25) -> DataFrame:
    src = Sources(spark, root)
    return genre_plan.country_specialisation(titles_plan.build_titles(src), src.countries, k)


def rating_median_by_genre(spark: SparkSession, root: str) -> DataFrame:
    return genre_plan.rating_median_by_genre(_titles(spark, root))


def rating_box_by_genre(spark: SparkSession, root: str) -> DataFrame:
    return genre_plan.rating_box_by_genre(_titles(spark, root))


def genre_rank_ends(spark: SparkSession, root: str) -> DataFrame:
    return genre_plan.genre_rank_ends(_titles(spark, root))


def genre_share_by_year(spark: SparkSession, root: str, genres=None) -> DataFrame:
    """Shares per year of the shown genres; ``genres`` (default all) filters the output rows."""
    return genre_plan.genre_share_by_year(_titles(spark, root), genres)


# -- people -----------------------------------------------------------------------------------------------------


def person_search(spark: SparkSession, root: str, text: str = "", out: str | None = None) -> DataFrame:
    """People on popular movies whose name contains ``text``, with their figures; from a directory written first."""
    return jobs.person_search(spark, root, text, out)


# -- finances ---------------------------------------------------------------------------------------------------

def roi_table(spark: SparkSession, root: str, min_votes: int = 10000, min_money: float = 1000) -> DataFrame:
    return finances.roi_table(_titles(spark, root, min_votes=max(100, min_votes)), min_votes, min_money)


def money_coverage(spark: SparkSession, root: str, min_votes: int = 10000, min_money: float = 1000) -> DataFrame:
    return finances.money_coverage(_titles(spark, root, min_votes=max(100, min_votes)), min_votes, min_money)


def top_revenue(spark: SparkSession, root: str, limit: int = 50) -> DataFrame:
    return finances.top_revenue(_titles(spark, root, min_votes=MONEY_VOTES), limit)


def industry_totals(spark: SparkSession, root: str) -> DataFrame:
    return finances.industry_totals(_titles(spark, root, min_votes=MONEY_VOTES))


def money_by_year(spark: SparkSession, root: str) -> DataFrame:
    return finances.money_by_year(_titles(spark, root, min_votes=MONEY_VOTES))


def money_hist(spark: SparkSession, root: str, width: float = 10_000_000) -> DataFrame:
    return finances.money_hist(_titles(spark, root, min_votes=MONEY_VOTES), width)


def rating_vs_money(spark: SparkSession, root: str, metric: str = "Revenue") -> DataFrame:
    return finances.rating_vs_money(_titles(spark, root, min_votes=MONEY_VOTES), metric)


def money_by_genre(spark: SparkSession, root: str, sort_metric: str = "Revenue") -> DataFrame:
    return finances.money_by_genre(_titles(spark, root, min_votes=MONEY_VOTES), sort_metric)


def money_people(spark: SparkSession, root: str) -> DataFrame:
    return finances.money_people(_titles(spark, root, min_votes=MONEY_VOTES))


def money_people_top(spark: SparkSession, root: str, metric: str = "Revenue", n: int = 20) -> DataFrame:
    return finances.money_people_top(_titles(spark, root, min_votes=MONEY_VOTES), metric, n)


# -- collaboration network --------------------------------------------------------------------------------------


# -- enrichment -------------------------------------------------------------------------------------------------

def enrichment_work_list(spark: SparkSession, root: str, min_votes: int = 100) -> DataFrame:
    src = Sources(spark, root)
    return enrichment.enrichment_work_list(src.title_ratings, src.enrichment, min_votes)


def enrichment_work_report(spark: SparkSession, root: str, min_votes: int = 100) -> DataFrame:
    """Size and estimated fetch seconds of the enrichment work list."""
    return enrichment.work_list_report(enrichment_work_list(spark, root, min_votes))


def normalise_responses(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    return enrichment.normalise_responses(src.find_responses, src.detail_responses)


def response_quarantine(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    return enrichment.response_quarantine(src.find_responses, src.detail_responses)


def request_manifest(spark: SparkSession, root: str) -> DataFrame:
    return enrichment.request_manifest(Sources(spark, root).find_responses)


def enrichment_upsert(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the enrichment table with all landed answers applied, as a new version under ``out``, and return it."""
    return jobs.upsert_enrichment(Sources(spark, root), jobs.TableWriter(spark, out))


def enrichment_resume(spark: SparkSession, root: str, out: str | None = None, min_votes: int = 100) -> DataFrame:
    """Apply all landed answers, publish the new enrichment table, and list the titles that still lack data."""
    return jobs.resume_enrichment(spark, root, out, min_votes)


def enrichment_stream_upsert(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run the streaming upsert over the landing tables under ``root`` and return the target table.

    Output tables go under ``out`` (default: the session's warehouse folder),
    with the stream's progress beside them. A rerun resumes from there.
    """
    from cinelake.streaming.enrichment_stream import run_enrichment_stream, stream_key

    src = Sources(spark, root)
    find_path = join_path(root, "find_responses.parquet")
    detail_path = join_path(root, "detail_responses.parquet")
    out_root = join_path(output_root(spark, out), "enrichment_stream", stream_key(find_path, detail_path))
    return run_enrichment_stream(spark, find_path, detail_path, src.enrichment, out_root)


def stream_refresh_titles(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Update the published titles and money tables from the landing tables under ``root``, as streams; return the titles."""
    from cinelake.streaming.enrichment_stream import stream_key
    from cinelake.streaming.title_stream import run_title_stream

    src = Sources(spark, root)
    landed = [join_path(root, f"{name}.parquet") for name in ("find_responses", "detail_responses")]
    others = src.state(["title_ratings", "title_basics", "title_principals", "name_basics", "enrichment"])
    return run_title_stream(src, *landed, join_path(output_root(spark, out), "title_stream", stream_key(*landed, others)))


# -- jobs -------------------------------------------------------------------------------------------------------

def build_marts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write titles, excerpt and every mart under ``out`` (default: the warehouse folder); rows per mart."""
    return jobs.build_marts(spark, root, out)


def load_dumps(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the catalogue tables as published dumps under ``out``, load them again, and return the loaded rows."""
    return jobs.load_dumps(spark, root, out)


def page_leaderboards(spark: SparkSession, root: str, out: str | None = None, n_people: int = 10,
                      n_money: int = 20) -> DataFrame:
    """All rankings of the people and finance pages, read from marts that are written first where they are missing."""
    return jobs.page_leaderboards(spark, root, out, n_people, n_money)


def exchange_catalogue(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Hand the wide table over as flat text files under ``out``, and return what loading them gives."""
    return jobs.exchange_catalogue(spark, root, out)


def source_quarantine(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Source values that the build would drop or blank out, written under ``out`` as a table."""
    return jobs.source_quarantine(spark, root, out)


def refresh_changes(spark: SparkSession, root: str) -> DataFrame:
    """Titles that would gain, lose or revise data if the landed answers were published."""
    return checks.refresh_changes(Sources(spark, root))


def build_collaboration_graph(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the network tables under ``out``; rows per table."""
    return jobs.build_collaboration_graph(spark, root, out)


def prepare_all(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Full refresh under ``out``: upserted enrichment, titles, excerpt, marts and network; rows per table."""
    return jobs.prepare_all(spark, root, out)


# -- learning: features -----------------------------------------------------------------------------------------

def ml_clean(spark: SparkSession, root: str) -> DataFrame:
    from cinelake.ml import features
    return features.ml_clean(_titles(spark, root))


def ml_null_audit(spark: SparkSession, root: str) -> DataFrame:
    from cinelake.ml import features
    return features.ml_null_audit(_titles(spark, root))


def ml_list_cardinality(spark: SparkSession, root: str) -> DataFrame:
    from cinelake.ml import features
    return features.ml_list_cardinality(_titles(spark, root))


def ml_split(spark: SparkSession, root: str) -> DataFrame:
    from cinelake.ml import features
    return features.ml_split(_titles(spark, root))


def ml_onehot_language(spark: SparkSession, root: str) -> DataFrame:
    from cinelake.ml import features
    return features.ml_onehot_language(features.prepared(_titles(spark, root)))


def ml_multihot(spark: SparkSession, root: str) -> DataFrame:
    from cinelake.ml import features
    return features.ml_multihot(features.prepared(_titles(spark, root)))


def ml_scaled_numeric(spark: SparkSession, root: str) -> DataFrame:
    from cinelake.ml import features
    return features.ml_scaled_numeric(features.prepared(_known_movies(spark, root)))


def ml_people_stats(spark: SparkSession, root: str) -> DataFrame:
    from cinelake.ml import features
    return features.ml_people_stats(features.prepared(_known_movies(spark, root)))


def ml_people_features(spark: SparkSession, root: str) -> DataFrame:
    from cinelake.ml import features
    return features.ml_people_features(features.prepared(_known_movies(spark, root)))


def ml_features(spark: SparkSession, root: str) -> DataFrame:
    from cinelake.ml import features
    return features.ml_features(_known_movies(spark, root))


def ml_mended_features(spark: SparkSession, root: str) -> DataFrame:
    from cinelake.ml import features
    return features.ml_mended_features(_known_movies(spark, root))


def encode_new_movies(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Save the encoders fitted on well-known movies, load them again, and encode all other movies with them."""
    from cinelake.ml import features
    from cinelake.ml.encoders import MovieEncoder, MovieEncoderModel
    path = join_path(output_root(spark, out), "movie_encoders", new_version())
    MovieEncoder().fit(features.excerpt(_known_movies(spark, root))).save(path)
    return MovieEncoderModel.load(path).transform(titles_plan.stored_movies(Sources(spark, root), 100, below=10000))


# -- learning: models -------------------------------------------------------------------------------------------
