"""File I/O inside Spark tasks, for formats that Spark has no reader or writer for."""

from __future__ import annotations

import re
import uuid
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext


def create(directory: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """Create an output file for the current task and return its name and output stream.

    Each task attempt writes uniquely named files, so a retry cannot corrupt a completed one. The
    table that Spark commits from the task results is the manifest of valid files.
    """
    name = f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}{suffix}"
    file_system, location = _resolve_filesystem(directory)
    file_system.create_dir(location)
    return name, file_system.open_output_stream(f"{location}/{name}", None, 1 << 20)


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random access, memory-mapping it if it is local."""
    file_system, location = _resolve_filesystem(path)
    if isinstance(file_system, fs.LocalFileSystem):
        return pa.memory_map(location)
    return file_system.open_input_file(location)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop path to a PyArrow filesystem and a path within it.

    Hadoop paths are not URL-encoded and use connector-specific S3 schemes (``s3a``, ``s3n``).
    """
    if not re.match(r"\w+:/", path):
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", path), safe="/:@"))
