"""Helpers for running Arrow code in Spark tasks on batches of bounded size."""

import io
import itertools
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from importlib import resources
from importlib.resources.abc import Traversable
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelmill.llm import files
from funnelmill.llm.arrays import find_runs, chunk_by_size
from funnelmill.workspace import new_temp_path

BatchIterator = Iterator[pa.RecordBatch]

MEGABYTE = 1 << 20

ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

_contexts_with_library = weakref.WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors so they can import it even if it is not installed."""
    context = spark.sparkContext
    if context in _contexts_with_library:
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for name, source in _iter_source_files(
            resources.files("funnelmill"), "funnelmill"
        ):
            archive.writestr(name, source)
    path = f"{new_temp_path(spark, 'library')}/funnelmill-{uuid.uuid4().hex}.zip"
    with files.create(path) as stream:
        stream.write(zip_buffer.getvalue())
    context.addPyFile(path)
    _contexts_with_library.add(context)


def _iter_source_files(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set a small Arrow batch size for the rest of the session, unless one is already configured.

    The JVM and Python each hold several off-heap copies of a batch, and text data fills batches to any limit.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, 4 * MEGABYTE)


def choose_task_count(spark: SparkSession, num_shards: int) -> int:
    """Return the shuffle partition count, adjusted so that each task gets between 1 and about 32 small shards."""
    return max(
        num_shards // 32,
        min(num_shards, int(spark.conf.get("spark.sql.shuffle.partitions"))),
    )


def map_batches(
    df: DataFrame, func: Callable[[BatchIterator], BatchIterator], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of Arrow batches."""
    ship_library(df.sparkSession)
    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[int, BatchIterator], BatchIterator],
    schema: str,
    *,
    tasks: int,
    order: Sequence[str | Column] = (),
    salt: Sequence[str | Column] = (),
) -> DataFrame:
    """Repartition by the integer column ``key`` and call ``func`` with each key and its batches, sorted by ``order``.

    Groups are streamed rather than loaded into memory. With ``salt``, a key's rows are split across several calls.
    """

    def apply_per_key(batches: BatchIterator) -> BatchIterator:
        for key_value, group in itertools.groupby(
            _split_batches_by_key(batches, key), itemgetter(0)
        ):
            yield from func(key_value, map(itemgetter(1), group))

    return map_batches(
        df.repartition(tasks, key, *salt).sortWithinPartitions(key, *order),
        apply_per_key,
        schema,
    )


def _split_batches_by_key(
    batches: BatchIterator, key: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        keys = batch[key].to_numpy()
        for start, length in zip(*find_runs(keys)):
            yield int(keys[start]), batch.slice(start, length)


def make_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int,
) -> Callable[[str | Column], Column]:
    """Wrap ``func`` as an Arrow UDF over a text column, passing it about ``chunk_bytes`` of whole texts per call."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(texts.slice(*span))
                for span in chunk_by_size(value_lengths(texts), chunk_bytes)
            ]
        )

    ship_library(spark)
    limit_arrow_batch_size(spark)
    return F.arrow_udf(apply_in_chunks, return_type)


def value_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or the element count of each list, with 0 for nulls."""
    length_func = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return length_func(values).fill_null(0).to_numpy()


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column: str, limit: int, row_bytes: int = 64
) -> BatchIterator:
    """Regroup rows into batches with at most ``limit`` bytes of ``column``. An oversized row gets its own batch.

    Each row adds ``row_bytes`` of overhead to its length, so that batches of empty values are also bounded.
    """
    buffered, remaining_bytes = [], limit
    for batch in batches:
        sizes = value_lengths(batch[column]) + row_bytes
        while len(sizes):
            num_rows = max(
                int(np.searchsorted(np.cumsum(sizes), remaining_bytes, "right")),
                0 if buffered else 1,
            )
            buffered.append(batch.slice(0, num_rows))
            remaining_bytes -= int(sizes[:num_rows].sum())
            batch = batch.slice(num_rows)
            sizes = sizes[num_rows:]
            if len(sizes):
                yield pa.concat_batches(buffered)
                buffered, remaining_bytes = [], limit
    if buffered:
        yield pa.concat_batches(buffered)
