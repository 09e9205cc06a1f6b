"""Helpers for small metadata files on any file system accessible to the Spark session."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import Any
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which includes the scheme and is independent of the working directory."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def get_size_in_bytes(spark: SparkSession, paths: Iterable[str]) -> int:
    """Return the total size of the given files and folders, ignoring missing paths."""
    resolved_paths = (_resolve_path(spark, path) for path in paths)
    return sum(
        fs.getContentSummary(path).getLength()
        for fs, path in resolved_paths
        if fs.exists(path)
    )


def move(spark: SparkSession, path: str, target: str) -> None:
    """Move a folder to an unused path on the same file system. Succeeds if another process has already moved it."""
    (fs, source_path), (_, target_path) = _resolve_path(spark, path), _resolve_path(
        spark, target
    )
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path) and fs.exists(source_path):
        raise OSError(f"{path} could not be moved to {target}")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a JSON file."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_json_atomically(spark: SparkSession, path: str, document: Any) -> None:
    """Create a JSON file atomically, so readers never see a partial write.

    Raises:
        FileExistsError: The file already exists. It is left unchanged.
    """
    fs, hadoop_path = _resolve_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid4().hex}.partial")
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(document, indent=1).encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} was published by another writer")


def _make_unique_folder(spark: SparkSession, parent: str) -> str:
    folder = f"{parent}/temporary-{uuid4().hex}"
    fs, hadoop_path = _resolve_path(spark, folder)
    fs.mkdirs(hadoop_path)
    return folder


def make_temp_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder in ``parent`` that is deleted when the application exits."""
    folder = _make_unique_folder(spark, parent)
    fs, hadoop_path = _resolve_path(spark, folder)
    fs.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named folder in ``parent`` that is deleted when the context exits."""
    folder = _make_unique_folder(spark, parent)
    try:
        yield folder
    finally:
        fs, hadoop_path = _resolve_path(spark, folder)
        fs.delete(hadoop_path, True)
