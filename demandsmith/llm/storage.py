"""Tables and files that several steps of one job share, kept where every executor can read them."""

from __future__ import annotations

import os
import uuid
from urllib.parse import urlparse

from pyarrow import fs
from pyspark.sql import DataFrame

from demandsmith.session import fresh_folder


def unused(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as make it no column of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` as Parquet under the shared output folder and reads it back.

    The written table is computed once, survives the loss of executors and cuts the lineage.
    """
    path = fresh_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def open_store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder (plain path or URI) and the folder's path in it."""
    if urlparse(folder).scheme in ("", "file"):
        return fs.LocalFileSystem(), urlparse(folder).path
    return fs.FileSystem.from_uri(folder)


class CommittedFile:
    """A file under a new name that no other attempt of the task writes to.

    A task that is run again writes another file; only the file named in the rows that the
    successful attempt returned is ever read.
    """

    def __init__(self, folder: str, prefix: str, suffix: str):
        self.store, base = open_store(folder)
        self.name = f"{prefix}-{uuid.uuid4().hex}{suffix}"
        self.store.create_dir(base, recursive=True)
        self.stream = self.store.open_output_stream(os.path.join(base, self.name), compression=None)
        self.offset = 0

    def write(self, data: bytes) -> int:
        """Appends ``data``; returns where it begins."""
        at = self.offset
        self.stream.write(data)
        self.offset += len(data)
        return at

    def close(self) -> None:
        self.stream.close()
