"""Files in storage that all executors share, committed by manifest.

Tasks write to temporary names and rename each file once it is complete. A
manifest table, written by Spark after that, lists the files that count. A
task that is lost and runs again writes the same bytes to the same final names;
temporary files that a lost task leaves behind are in no manifest.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame


def open_store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder given as a path or URI, and the folder's path in it."""
    if folder.startswith("file:/"):
        return fs.LocalFileSystem(), "/" + folder.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(folder)


@contextmanager
def new_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write a file that appears under its name only when it is complete."""
    store, path = open_store(folder)
    store.create_dir(path, recursive=True)
    temporary = f"{path}/_{name}.{uuid.uuid4().hex}"
    with store.open_output_stream(temporary, compression=None) as out:
        yield out
    store.move(temporary, f"{path}/{name}")


def read_file(folder: str, name: str) -> pa.NativeFile:
    store, path = open_store(folder)
    return store.open_input_file(f"{path}/{name}")


def write_with_manifest(rows: DataFrame, folder: str, write: Callable, schema: str) -> DataFrame:
    """Run `write` on each partition; the rows it yields describe its files and become the manifest.

    Returns the manifest as read back from `folder`. The folder must not have one yet.
    """
    rows.mapInArrow(write, schema).write.parquet(f"{folder}/manifest")
    return rows.sparkSession.read.parquet(f"{folder}/manifest")
