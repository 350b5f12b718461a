"""Catalogue tables as the compressed tab-separated dumps in which they are published.

A dump is UTF-8 text: a header line, then one line per row, with tabs between values and ``\\N`` for null. Nothing is
quoted, so quotation marks and backslashes are ordinary characters. It may be one gzip file or a folder of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.schemas import SOURCE_SCHEMAS

NULL = "\\N"
# No value of a dump holds this character, so the writer never quotes a line.
NO_SEPARATOR = "\u0001"


def write_dump(table: DataFrame, path: str) -> None:
    """Write ``table`` as a folder of gzip files, each with a header line.

    A line can't hold tabs or line ends inside a value: each of them becomes a blank, and so does the separator above.
    """
    values = [F.coalesce(F.translate(F.col(name).cast("string"), f"\t\n\r{NO_SEPARATOR}", "    "), F.lit(NULL)) for name in table.columns]
    line = F.concat_ws("\t", *values).alias("\t".join(table.columns))
    options = {"header": True, "sep": NO_SEPARATOR, "quote": NO_SEPARATOR, "emptyValue": "", "compression": "gzip",
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    table.select(line).write.options(**options).csv(path)


def read_dump(spark: SparkSession, path: str, table: str) -> DataFrame:
    """The rows of a dump of the source ``table``, in its types. Each gzip file is read by one task."""
    schema = SOURCE_SCHEMAS[table]
    lines = spark.read.option("lineSep", "\n").text(path).where(F.col("value") != "\t".join(schema.fieldNames()))
    values = lines.select(F.split("value", "\t", -1).alias("v"))
    return values.select(*[F.nullif(F.col("v")[i], F.lit(NULL)).cast(field.dataType).alias(field.name) for i, field in enumerate(schema)])
