"""Source tables of the catalogue as lazy DataFrames.

A folder (any Hadoop-compatible URI) holds one Parquet dataset per source
table, named ``<table>.parquet``. Every read uses the explicit schema of
``cinelake.schemas`` so the scan prunes columns and pushes filters into the
Parquet reader, and a changed dump fails loudly instead of drifting.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from cinelake.schemas import SOURCE_SCHEMAS
from cinelake.session import join_path


@dataclass(frozen=True)
class Sources:
    """The raw inputs of one catalogue refresh.

    ``overrides`` replaces a source by an already-built DataFrame, e.g. the
    freshly upserted enrichment table during a full refresh.
    """

    spark: SparkSession
    root: str
    overrides: dict[str, DataFrame] = field(default_factory=dict)
    # Tables that may be absent: an absent one reads as empty with its schema
    # (the enrichment table before the first enrichment run).
    optional: frozenset[str] = frozenset({"enrichment"})

    def table(self, name: str) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        schema = SOURCE_SCHEMAS[name]
        path = join_path(self.root, f"{name}.parquet")
        try:
            return self.spark.read.schema(schema).parquet(path)
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            if name in self.optional:
                return self.spark.createDataFrame([], schema)
            raise FileNotFoundError(f"source table {name!r} not found at {path}") from exc

    def state(self, tables: Iterable[str] = tuple(SOURCE_SCHEMAS)) -> str:
        """A text that changes whenever a file of the source ``tables`` does: by name, size or time of change."""
        files = self.spark.sparkContext._jvm.org.apache.hadoop.fs
        found = []
        for name in tables:
            path = files.Path(join_path(self.root, f"{name}.parquet"))
            fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
            listed = fs.listFiles(path, True) if fs.exists(path) else None
            while listed is not None and listed.hasNext():
                status = listed.next()
                found.append(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}")
        return "\n".join(sorted(found))

    def with_ratings(self, name: str) -> "Sources":
        """The same sources with ratings and votes taken from the table ``name``."""
        return self if name == "title_ratings" else self.replace(title_ratings=self.table(name))

    def replace(self, **tables: DataFrame) -> "Sources":
        return Sources(self.spark, self.root, {**self.overrides, **tables}, self.optional)

    @property
    def title_basics(self) -> DataFrame:
        return self.table("title_basics")

    @property
    def title_ratings(self) -> DataFrame:
        return self.table("title_ratings")

    @property
    def name_basics(self) -> DataFrame:
        return self.table("name_basics")

    @property
    def title_principals(self) -> DataFrame:
        return self.table("title_principals")

    @property
    def enrichment(self) -> DataFrame:
        return self.table("enrichment")

    @property
    def find_responses(self) -> DataFrame:
        return self.table("find_responses")

    @property
    def detail_responses(self) -> DataFrame:
        return self.table("detail_responses")

    @property
    def countries(self) -> DataFrame:
        return self.table("countries")

    @property
    def languages(self) -> DataFrame:
        return self.table("languages")


def read_dump_tsv(spark: SparkSession, path: str, table: str, partitions: int | None = None) -> DataFrame:
    """Read one catalogue dump as published: tab-separated text with a header, often gzip.

    Quoting is switched off because titles may start with a double quote, which
    would otherwise swallow the following tab and shift every later column.
    ``\\N`` is kept as text (the same cleaning then serves Parquet and TSV
    inputs). A gzip file is not splittable, so the rows are spread over
    ``partitions`` tasks before any wide work.
    """
    df = (
        spark.read.schema(SOURCE_SCHEMAS[table])
        .option("sep", "\t")
        .option("header", "true")
        .option("quote", "")
        .option("escape", "")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    return df.repartition(partitions) if partitions else df


# Landed timestamps keep microseconds (retries and repeats are ordered by them).
LANDED_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def read_landed_json(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read landed enrichment answers stored as JSON lines, one answer per line."""
    return spark.read.schema(SOURCE_SCHEMAS[table]).option("timestampNTZFormat", LANDED_TIMESTAMP_FORMAT).json(path)
