"""The preparation of a training corpus: filter, deduplicate, decontaminate, mix and write token files.

Each stage takes the session, the documents its predecessor kept and the folder of source tables. All but the last
return documents with the columns they came with.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm import queries
from cinelake.llm.common import shared_dir
from cinelake.llm.decontamination import remove_passages
from cinelake.llm.mixing import mix_sources
from cinelake.llm.near_duplicates import keep_one_of_each
from cinelake.llm.token_files import read_token_files, write_token_files
from cinelake.llm.toxicity import score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that score under one half."""
    model = queries.toxicity_model(spark, docs, sf_dir)
    return score_toxicity(docs, model, "toxicity_score").where("toxicity_score < 0.5").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints are linked at two differing bits or fewer."""
    return keep_one_of_each(docs, shingle_words=3, max_bits=2)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of benchmark items from the texts, and drop texts that are mostly such passages."""
    return remove_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), window=10)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Store the documents in an order that holds the sources at their target weights throughout."""
    order = ["mix_step", "mix_place", "doc_id"]
    return mix_sources(docs).repartitionByRange(*order).sortWithinPartitions(*order).select(docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files in the stored order of the documents, and return where each document lies in them."""
    try:
        docs = docs.select("doc_id", "text", F.col("_metadata.file_name"), F.col("_metadata.row_index"))
        order = ("file_name", "row_index")
    except AnalysisException:  # documents that were not read from files have no stored order
        order = ("doc_id",)
    folder = f"{shared_dir(spark)}/tokens-{uuid.uuid4().hex}"
    write_token_files(docs, folder, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1, order=order)
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"), F.lit(folder).alias("folder")
    )


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

STAGES: list[tuple[str, Stage]] = [
    ("drop_toxic", drop_toxic),
    ("drop_near_duplicates", drop_near_duplicates),
    ("drop_benchmark_passages", drop_benchmark_passages),
    ("mix", mix),
    ("write_tokens", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each result is stored in the shared folder and read again."""
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES):
        stored = f"{folder}/{number}-{name}"
        stage(spark, docs, sf_dir).write.parquet(stored)
        docs = spark.read.parquet(stored)
    return docs
