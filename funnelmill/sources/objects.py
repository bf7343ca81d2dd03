"""I/O for files whose paths come from a DataFrame. Executors open each file directly, avoiding directory listings."""

import io
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A per-file callback that takes a filesystem, a path within it and the input row, and yields output record batches.
_FileVisitor = Callable[[fs.FileSystem, str, dict], Iterator[pa.RecordBatch]]

_MAX_CHUNK_BYTES = 8 << 20


def is_safe_object_key(key: Column) -> Column:
    """Check that ``key`` is a valid relative file path that does not allow path traversal."""
    has_valid_segments = F.forall(
        F.split(key, "/"),
        lambda segment: F.octet_length(segment).between(1, 255)
        & ~segment.isin(".", ".."),
    )
    return has_valid_segments & ~key.contains("\0") & (F.octet_length(key) <= 1024)


def resolve_object_paths(root: str, keys_df: DataFrame) -> DataFrame:
    """Add a ``path`` column that resolves each ``object_key`` under ``root``, dropping rows with unsafe keys."""
    key = F.col("object_key")
    return keys_df.filter(is_safe_object_key(key)).withColumn(
        "path", F.concat(F.lit(f"{root.rstrip('/')}/"), key)
    )


def filter_existing_files(files: DataFrame) -> DataFrame:
    """Return each ``path`` that points to an existing file."""

    def emit_if_exists(
        filesystem: fs.FileSystem, path: str, row: dict
    ) -> Iterator[pa.RecordBatch]:
        if filesystem.get_file_info(path).is_file:
            yield pa.record_batch({"path": [row["path"]]})

    return _map_files(files.select("path"), emit_if_exists, "path string")


def read_lines(files: DataFrame) -> DataFrame:
    """Read each file and return one ``(path, line)`` row per line."""

    def read_file(
        filesystem: fs.FileSystem, path: str, row: dict
    ) -> Iterator[pa.RecordBatch]:
        with filesystem.open_input_stream(path) as stream:
            reader = io.BufferedReader(stream)
            while lines := reader.readlines(_MAX_CHUNK_BYTES):
                yield pa.record_batch(
                    {"path": pa.repeat(row["path"], len(lines)), "line": lines}
                )

    lines_df = _map_files(files.select("path"), read_file, "path string, line binary")
    return lines_df.withColumn(
        "line", F.btrim(F.col("line").cast("string"), F.lit("\n\N{BYTE ORDER MARK}"))
    )


def write_objects(files: DataFrame, root: str) -> None:
    """Write each row's ``body`` to the file at its ``object_key`` under ``root``."""

    def write_file(
        filesystem: fs.FileSystem, path: str, row: dict
    ) -> Iterator[pa.RecordBatch]:
        filesystem.create_dir(path.rpartition("/")[0])
        with filesystem.open_output_stream(path) as stream:
            stream.write(row["body"].encode())
        return iter(())

    _map_files(
        resolve_object_paths(root, files).select("path", "body"),
        write_file,
        "path string",
    ).collect()


def _map_files(files: DataFrame, visitor: _FileVisitor, schema: str) -> DataFrame:
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        filesystems = {None: fs.LocalFileSystem()}
        for row in (row for batch in batches for row in batch.to_pylist()):
            uri_prefix, path = re.fullmatch(
                r"([A-Za-z][\w+.-]*:(?://[^/]*)?)?(.*)", row["path"], re.DOTALL
            ).groups()
            if uri_prefix not in filesystems:
                filesystem, base_path = fs.FileSystem.from_uri(
                    f"{uri_prefix.replace('s3a:', 's3:')}/"
                )
                filesystems[uri_prefix] = fs.SubTreeFileSystem(base_path, filesystem)
            yield from visitor(
                filesystems[uri_prefix], path.lstrip("/") if uri_prefix else path, row
            )

    repartitioned_df = files.repartition(
        files.sparkSession.sparkContext.defaultParallelism, "path"
    )
    return repartitioned_df.mapInArrow(process_partition, schema)
