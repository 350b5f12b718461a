"""Helpers shared by the corpus operators."""

from __future__ import annotations

import ctypes
import uuid
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def shared_dir(spark: SparkSession) -> str:
    """The folder all executors share, from ``spark.checkpoint.dir``."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
    return folder.rstrip("/")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Store ``df`` in the shared checkpoint folder, so that a lost executor does not replay what led to it."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as a table of its own in the shared folder and return that table.

    It cuts the lineage like a checkpoint, and takes less room where rows are many. The table stays until the
    shared folder is cleared.
    """
    path = f"{shared_dir(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def returning_memory(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable:
    """``run`` for ``mapInArrow``, with the memory it has freed given back to the system when a task ends.

    Python workers live on and serve later stages, whose memory would come on top of what they hold.
    """

    @wraps(run)
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # part of glibc only
        if trim:
            trim(0)

    return task


def bound_batches(spark: SparkSession) -> None:
    """Limit Arrow batches by bytes, unless the session has a limit of its own: by default only their rows are limited.

    A batch of long texts is held several times over, by the executor and by its Python worker.
    """
    if spark.conf.get(BATCH_BYTES, None) is None:
        spark.conf.set(BATCH_BYTES, "8m")


def map_columns(
    df: DataFrame,
    make: Callable[..., dict[str, object]],
    schema: str,
    rows: int = 2000,
    prepare: Callable[[], object] | None = None,
    gather: int = 0,
) -> DataFrame:
    """Apply ``make`` to Arrow batches of at most ``rows`` rows; it returns the columns of ``schema``.

    ``make`` gives each column as a list, NumPy array or Arrow array. Small batches keep the memory of a
    Python worker bounded when single texts are very long. What ``prepare`` returns is made once in each task
    and given to ``make`` as its second argument. With ``gather``, Arrow batches are first joined until they have so
    many bytes, for a ``make`` whose calls are expensive.
    """
    bound_batches(df.sparkSession)
    target = _arrow_schema(df.sparkSession, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        more = (prepare(),) if prepare else ()
        for batch in _joined(batches, gather) if gather else batches:
            for start in range(0, batch.num_rows, rows):
                columns = make(batch.slice(start, rows), *more)
                yield pa.RecordBatch.from_arrays(
                    [_as_array(columns[field.name], field.type) for field in target], schema=target
                )

    return df.mapInArrow(returning_memory(run), schema)


def _joined(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    held, held_bytes = [], 0
    for batch in batches:
        held.append(batch)
        held_bytes += batch.nbytes
        if held_bytes >= size:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()
            held, held_bytes = [], 0
    if held:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


def _as_array(values: object, kind: pa.DataType) -> pa.Array:
    if isinstance(values, pa.Array):
        return values.cast(kind)
    return pa.array(values, type=kind)


def _arrow_schema(spark: SparkSession, schema: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    return to_arrow_schema(StructType.fromDDL(schema))


def as_bytes(column: pa.Array) -> list[bytes | None]:
    """The UTF-8 bytes of a string column, without decoding them."""
    return column.cast(pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()).to_pylist()
