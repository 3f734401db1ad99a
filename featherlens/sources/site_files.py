"""Scanning a site directory tree into ``(path, content, length)`` rows.

Spark's file sources skip hidden files (names starting with ``.`` or ``_``) and zero-length
files. A site needs all of them (``.well-known/``, ``_redirects``, empty marker files): if they were
missing from the scan, their remote copies would look orphaned and be deleted. So the tree is
listed and read with a filesystem client inside Spark tasks:

1. the tree is listed level by level, the folders of a level spread over tasks;
2. the files found are spread evenly over tasks by a hash of the path, and each task reads its
   files' bytes, handing them on whenever ``BATCH_BYTES`` are together.

Any filesystem that ``pyarrow.fs`` resolves from the root URI works (local, HDFS, S3).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featherlens.workdir import materialize

BATCH_BYTES = 64 << 20

# The task functions below are closures over plain values that import what they need inside, so
# they are shipped to executors by value and do not require this package to be installed there.


def _list_folders(root: str):
    """Lists each folder's own entries; folders have no length."""

    def run(batches):
        import posixpath

        import pandas as pd
        from pyarrow import fs

        filesystem, base = fs.FileSystem.from_uri(root if "://" in root else "file://" + root)
        base = base.rstrip("/")
        for batch in batches:
            for folder in batch["path"]:
                found = filesystem.get_file_info(fs.FileSelector(posixpath.join(base, folder)))
                found = [f for f in found if f.type in (fs.FileType.File, fs.FileType.Directory)]
                paths = [posixpath.relpath(f.path, base) for f in found]
                lengths = [f.size if f.type == fs.FileType.File else None for f in found]
                yield pd.DataFrame({"path": paths, "length": pd.array(lengths, dtype="Int64")})

    return run


def _read_contents(root: str, batch_bytes: int):
    def run(batches):
        import posixpath

        import pandas as pd
        from pyarrow import fs

        filesystem, base = fs.FileSystem.from_uri(root if "://" in root else "file://" + root)
        base = base.rstrip("/")
        rows, held = [], 0
        for batch in batches:
            for path in batch["path"]:
                # compression=None: read the stored bytes, even of files named *.gz
                with filesystem.open_input_stream(posixpath.join(base, path), compression=None) as f:
                    content = f.read()
                if rows and held + len(content) > batch_bytes:
                    yield pd.DataFrame(rows, columns=["path", "content", "length"])
                    rows, held = [], 0
                rows.append((path, content, len(content)))
                held += len(content)
        if rows:
            yield pd.DataFrame(rows, columns=["path", "content", "length"])

    return run


def scan_site_files(
    spark: SparkSession, root: str, num_partitions: int | None = None, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Every regular file below ``root`` as ``(path, content, length)``.

    ``path`` is relative to ``root`` with ``/`` separators. Nothing is skipped: empty files,
    dotfiles, ``_`` files and files inside ``.git`` or ``__pycache__`` all appear (publishing
    decides what to leave out). A single file must fit in one binary value (2 GiB).
    """
    parts = num_partitions or spark.sparkContext.defaultParallelism
    folders = spark.createDataFrame([("",)], "path string")
    levels = []
    while not levels or not folders.isEmpty():
        listed = materialize(
            folders.repartition(parts).mapInPandas(_list_folders(root), "path string, length bigint")
        )
        levels.append(listed.filter("length IS NOT NULL"))
        folders = listed.filter("length IS NULL").select("path")
    files = reduce(DataFrame.unionByName, levels).select("path")
    return files.repartition(parts, F.xxhash64("path")).mapInPandas(
        _read_contents(root, batch_bytes), "path string, content binary, length bigint"
    )
