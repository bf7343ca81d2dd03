"""Materialize intermediate results in shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from funnelmill.session import changed_settings
from funnelmill.sources.storage import Scratch

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_ROWS_PER_FILE = 100_000

_pending_cleanup: ContextVar[list[Scratch]] = ContextVar("to_release")


def get_shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local mode may fall back to a local temp directory."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="funnelmill-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory. Paths are grouped by application so they can be expired together."""
    return f"{get_shared_root(spark)}/funnelmill/{spark.sparkContext.applicationId}/{label}-{uuid.uuid4().hex}"


def new_staging_path(spark: SparkSession, label: str) -> str:
    """Return a :func:`new_temp_path` that is registered for cleanup by :func:`releasing_stages`."""
    path = new_temp_path(spark, label)
    _pending_cleanup.get([]).append(Scratch(spark, path))
    return path


def materialize(
    rows: DataFrame, label: str, about_rows: int | None = None
) -> DataFrame:
    """Eagerly write ``rows`` to a Parquet staging table in the shared directory and return that table.

    Downstream reads do not recompute the result, even after executor loss. Spark also knows its actual size,
    so a join broadcasts it only below ``spark.sql.autoBroadcastJoinThreshold``. Upstream shuffle files are no
    longer needed, and Spark deletes them immediately. ``about_rows`` is an estimated upper bound on the row count,
    used to coalesce the output and avoid many small files regardless of the number of shuffle partitions.
    """
    spark = rows.sparkSession
    if about_rows is not None:
        rows = rows.coalesce(
            spark.sparkContext.defaultParallelism + about_rows // _ROWS_PER_FILE
        )
    path = new_staging_path(spark, label)
    with changed_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def releasing_stages() -> Iterator[None]:
    """On exit, delete the staging tables that this thread created within the block or decorated function.

    Intended for jobs that write out their results, so that a stream does not fill the shared directory over time.
    """
    staging_dirs = []
    token = _pending_cleanup.set(staging_dirs)
    try:
        yield
    finally:
        _pending_cleanup.reset(token)
        for staging_dir in staging_dirs:
            staging_dir.remove()


def materialize_and_clean_up(compute: Callable[[], DataFrame], label: str) -> DataFrame:
    """Call :func:`materialize` on the result of ``compute``, then delete the intermediate staging tables it created."""
    with releasing_stages():
        result_df = materialize(compute(), label)
        result_dir = _pending_cleanup.get().pop()
    _pending_cleanup.get([]).append(result_dir)
    return result_df


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block. Lineage is preserved, so lost partitions are recomputed.

    A DataFrame that was already cached remains cached after the block.
    """
    if rows.storageLevel != StorageLevel.NONE:
        yield rows
        return
    # Without this, a small result is cached with the partition count sized for the largest shuffle.
    with changed_settings(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
