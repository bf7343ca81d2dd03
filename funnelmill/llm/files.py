"""File I/O for tasks, on storage shared by all executors."""

import os
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

import numpy as np
import pyarrow as pa
from pyarrow import fs


def _resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path (optional scheme, not URL-encoded) to a filesystem and a path within it."""
    site, path_part = re.fullmatch(
        r"([A-Za-z][\w+.-]*:(?://[^/]*)?)?(.*)", path, re.DOTALL
    ).groups()
    if site is None or site.startswith("file:"):
        return fs.LocalFileSystem(), os.path.abspath(path_part)
    filesystem, base_path = _get_remote_filesystem(site)
    return filesystem, base_path.rstrip("/") + path_part


@cache
def _get_remote_filesystem(site: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(f"{site.replace('s3a:', 's3:')}/")


@contextmanager
def create(path: str) -> Iterator[pa.NativeFile]:
    """Open an output stream that is committed to ``path`` only on success, so tasks can safely fail or be retried."""
    filesystem, target_path = _resolve_path(path)
    parent_dir, filename = target_path.rsplit("/", 1)
    filesystem.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.{filename}.{uuid.uuid4().hex}"
    stream = filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    )
    try:
        with stream:
            yield stream
    except BaseException:
        filesystem.delete_file(temp_path)
        raise
    filesystem.move(temp_path, target_path)


def open_file(path: str) -> pa.NativeFile:
    """Open the file at ``path`` for random-access reads."""
    filesystem, source_path = _resolve_path(path)
    return filesystem.open_input_file(source_path)


def memory_map(path: str) -> np.ndarray:
    """Memory-map a file as a read-only byte array. A remote file is first copied to a local temporary file."""
    filesystem, source_path = _resolve_path(path)
    if isinstance(filesystem, fs.LocalFileSystem):
        return np.asarray(np.memmap(source_path, np.uint8, "r"))
    with filesystem.open_input_file(
        source_path
    ) as remote_file, tempfile.TemporaryFile() as local_copy:
        shutil.copyfileobj(remote_file, local_copy)
        local_copy.flush()
        return np.asarray(np.memmap(local_copy, np.uint8, "r"))
