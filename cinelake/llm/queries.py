"""The corpus operators applied to a folder of source tables, each with its production parameters."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm import (
    decontamination,
    filter_audit,
    lexical_search,
    licenses,
    line_dedup,
    mixing,
    near_duplicates,
    shingle_duplicates,
    token_files,
    toxicity,
    url_rules,
    vector_search,
)
from cinelake.llm.common import shared_dir


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group documents whose fingerprints of three-word shingles are linked at two differing bits or fewer."""
    return near_duplicates.near_duplicates(_table(spark, root, "documents"), shingle_words=3, max_bits=2)


def mixed_order(spark: SparkSession, root: str) -> DataFrame:
    """Place every document in a corpus that mixes its sources by the square root of their sizes."""
    return mixing.mix_sources(_table(spark, root, "documents").select("doc_id", "source", "text")).drop("text")


def token_index(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write every document's token ids to files, read them back, and tell where each document lies."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = f"{shared_dir(spark)}/tokens-{uuid.uuid4().hex}"
    token_files.write_token_files(_table(spark, root, "documents"), folder, tokenizer, end_id=1)
    return token_files.read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Count the words of each document that lie in passages of benchmark items, and name the items."""
    found = decontamination.find_passages(
        _table(spark, root, "documents"), _table(spark, root, "benchmark"), window=10
    )
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def _kept_for_testing(doc_id: str) -> F.Column:
    """A fifth of all documents, chosen by a checksum of their ids, from which no model learns."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def toxicity_model(spark: SparkSession, docs: DataFrame, root: str) -> toxicity.ToxicityModel:
    return toxicity.learn_toxicity(docs, _table(spark, root, "labels").where(~_kept_for_testing("doc_id")))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document's text for toxicity, and mark those whose labels the model has not seen."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return toxicity.score_toxicity(docs, toxicity_model(spark, docs, root)).select(
        "doc_id", _kept_for_testing("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


# Which parts of the web to leave out, as (host, path, verdict).
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Judge every page's URL by the longest rule that fits it; without one it is allowed."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.apply_url_rules(_table(spark, root, "pages"), rules)


def license_statements(spark: SparkSession, root: str) -> DataFrame:
    """Name the licences that each document states, with the licence sentences found in it."""
    return licenses.scan_licenses(_table(spark, root, "documents").select("doc_id", "text")).drop("text")


def line_deduplicated(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without lines that an earlier line repeats, exactly or but for one word."""
    return line_dedup.drop_repeated_lines(_table(spark, root, "documents").select("doc_id", "text"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """For every fiftieth vector, the five others with the largest inner product."""
    return vector_search.top_matches(_table(spark, root, "embeddings"), "vec_id % 50 = 0", k=5)


def shingle_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group documents that share 85 % of their five-word shingles or more, and keep one of each group."""
    return shingle_duplicates.shingle_duplicates(_table(spark, root, "documents"), shingle_words=5, percent=85)


def benchmark_sources(spark: SparkSession, root: str) -> DataFrame:
    """For every benchmark item, the ten documents that match its terms best."""
    return lexical_search.search_documents(_table(spark, root, "documents"), _table(spark, root, "benchmark"), k=10)


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five quality filters remove at each step of all their orders, per language."""
    return filter_audit.audit_filters(spark, f"{root}/documents.parquet", _table(spark, root, "labels"))
