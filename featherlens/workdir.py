"""The shared folder that jobs use for checkpoints and intermediate tables.

On a cluster it is the folder named by ``spark.checkpoint.dir``, which must be shared storage
visible to every executor (HDFS, S3, a network mount). Only a local session without that setting
gets a temporary folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar

from pyspark.sql import SparkSession


_stages: ContextVar[list[str] | None] = ContextVar("stages", default=None)


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; a temporary one is set only for a local session."""
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    local = tempfile.mkdtemp(prefix="featherlens-")
    sc.setCheckpointDir(local)
    return local


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder for one run's output below the shared folder."""
    return os.path.join(shared_dir(spark), "featherlens", f"{name}-{uuid.uuid4().hex}")


def materialize(df, compression: str | None = None):
    """Write ``df`` as a Parquet table in the shared folder and return it read back.

    Used for intermediate results that several later steps read: they are computed by one job
    (planned adaptively, so small results are written as few files), survive executor loss, cut
    the lineage, and every reader sees the same rows. Large texts are worth a slower ``compression``, such as ``zstd``.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, "stage")
    if (stages := _stages.get()) is not None:
        stages.append(path)
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_stages() -> Iterator[None]:
    """Remove the tables that :func:`materialize` writes inside the block when it ends.

    For jobs that run for ever: whatever reads those tables must be finished within the block.
    """
    made: list[str] = []
    token = _stages.set(made)
    try:
        yield
    finally:
        _stages.reset(token)
        for path in made:
            remove_folder(path)


def filesystem_of(path: str):
    """The ``pyarrow`` filesystem that holds ``path``, and the path within it."""
    from pyarrow import fs

    if path.startswith("file:/"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    if "://" in path:
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), os.path.abspath(path)


def remove_folder(path: str) -> None:
    """Remove a folder that this run wrote; one that a failed write never made is no error."""
    filesystem, base = filesystem_of(path)
    filesystem.delete_dir_contents(base, missing_dir_ok=True)
    with suppress(FileNotFoundError):
        filesystem.delete_dir(base)
