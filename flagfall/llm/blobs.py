"""Helpers for binary files that tasks write to shared storage and memory-map.

Each task attempt writes to unique file names, then either records them in a manifest committed by Spark or renames
the completed file. Partial output from failed attempts is therefore never read.
"""

from __future__ import annotations

import re
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from flagfall.sources.files import FileSystemClient
from flagfall.sources.scratch import unique_suffix


def resolve_new_directory(spark: SparkSession, directory: str) -> str:
    """Return the absolute path of ``directory``, raising ``FileExistsError`` if it already exists."""
    fs_client = FileSystemClient(spark)
    if fs_client.exists(directory):
        raise FileExistsError(directory)
    return fs_client.absolute(directory)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if local_match := re.fullmatch(r"(?:file:)?/+(.*)", path):
        return fs.LocalFileSystem(), f"/{local_match[1]}"
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", path))


def create(path: str) -> BinaryIO:
    """Open a new file for writing, creating parent directories as needed."""
    filesystem, fs_path = _resolve_filesystem(path)
    filesystem.create_dir(fs_path.rpartition("/")[0])
    return filesystem.open_output_stream(fs_path, compression=None)


def write_atomic(path: str, data: bytes) -> None:
    """Write a file atomically by renaming a temporary file. All task attempts must write the same ``data``."""
    temp_suffix = f".{unique_suffix()}.partial"
    with create(path + temp_suffix) as file:
        file.write(data)
    filesystem, fs_path = _resolve_filesystem(path)
    filesystem.move(fs_path + temp_suffix, fs_path)


def mmap_or_read(path: str) -> memoryview:
    """Return a file's bytes, memory-mapping locally mounted files and downloading remote ones."""
    filesystem, fs_path = _resolve_filesystem(path)
    with (
        pa.memory_map(fs_path)
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file(fs_path)
    ) as file:
        return memoryview(file.read_buffer())
