r"""Tables as flat text files that any tool can read, without loss.

Each row is one line of tab-separated fields in the order of the table's columns. A field holds ``\N`` for null;
backslash, tab and line breaks in it are written as ``\\``, ``\t``, ``\n`` and ``\r``. Lists are written as list
literals such as ``['US', 'GB']``, with ``None`` for a null element and ``\x27`` for a quotation mark in a name; the
literal is then escaped like any other text. Files stay splittable, since a line break always ends a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

ESCAPES = {"\t": r"\t", "\n": r"\n", "\r": r"\r", "'": r"\x27"}
NULL_FIELD, NULL_ELEMENT = r"\N", "None"


def _escape(text: Column, marks: str) -> Column:
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for mark in marks:
        text = F.replace(text, F.lit(mark), F.lit(ESCAPES[mark]))
    return text


def _unescape(text: Column) -> Column:
    """Pairs of backslashes are taken apart first, so that what follows one is never read as an escape."""

    def marks(part: Column) -> Column:
        for mark, written in ESCAPES.items():
            part = F.replace(part, F.lit(written), F.lit(mark))
        return part

    return F.array_join(F.transform(F.split(text, r"\\\\"), marks), "\\")


def write_exchange(table: DataFrame, path: str) -> None:
    """Write ``table``, with columns of plain types and lists of text, as text files under the new folder ``path``."""
    fields = []
    for field in table.schema.fields:
        value = F.col(f"`{field.name}`")
        if isinstance(field.dataType, ArrayType):
            quoted = F.transform(value, lambda x: F.coalesce(F.concat(F.lit("'"), _escape(x, "\t\n\r'"), F.lit("'")), F.lit(NULL_ELEMENT)))
            value = F.concat(F.lit("["), F.array_join(quoted, ", "), F.lit("]"))
        fields.append(F.coalesce(_escape(value.cast("string"), "\t\n\r"), F.lit(NULL_FIELD)))
    table.select(F.concat_ws("\t", *fields).alias("value")).write.option("lineSep", "\n").text(path)


def read_exchange(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Load what ``write_exchange`` wrote; ``schema`` names the columns and their types."""
    lines = spark.read.option("lineSep", "\n").text(path).select(F.split("value", "\t").alias("fields"))
    columns = []
    for place, field in enumerate(schema.fields):
        written = F.col("fields")[place]
        text = _unescape(written)
        if isinstance(field.dataType, ArrayType):
            elements = F.regexp_extract_all(text, F.lit(f"'[^']*'|{NULL_ELEMENT}"), F.lit(0))
            value = F.transform(elements, lambda x: F.when(x != NULL_ELEMENT, _unescape(F.substring(x, F.lit(2), F.length(x) - 2))))
        else:
            value = text.cast(field.dataType)
        columns.append(F.when(written != NULL_FIELD, value).alias(field.name))
    return lines.select(*columns)
