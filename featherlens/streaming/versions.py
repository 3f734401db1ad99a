"""Folders written once per micro-batch: ``<path>/batch_id=<n>``, committed once ``_SUCCESS`` exists.

Versions are found by listing folders (through ``pyarrow.fs``, so local paths, HDFS and S3 work),
never by scanning data. A folder left by a failed attempt has no ``_SUCCESS`` and is ignored until
the replayed batch rewrites it.
"""

from __future__ import annotations

import os
import posixpath

from pyspark.sql import DataFrame, SparkSession

from featherlens.workdir import filesystem_of, remove_folder

_PREFIX = "batch_id="


def committed_versions(path: str) -> list[int]:
    """Batch ids of the committed version folders below ``path``, ascending."""
    from pyarrow import fs

    filesystem, base = filesystem_of(path)
    try:
        entries = filesystem.get_file_info(fs.FileSelector(base, recursive=False))
    except FileNotFoundError:
        return []
    found = []
    for info in entries:
        name = posixpath.basename(info.path)
        if info.type != fs.FileType.Directory or not name.startswith(_PREFIX):
            continue
        marker = filesystem.get_file_info(posixpath.join(info.path, "_SUCCESS"))
        if marker.type == fs.FileType.File:
            found.append(int(name[len(_PREFIX):]))
    return sorted(found)


def version_path(path: str, batch_id: int) -> str:
    return os.path.join(path, f"{_PREFIX}{batch_id}")


def latest_version(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """The newest committed version (optionally only those older than ``before``), or None."""
    versions = [v for v in committed_versions(path) if before is None or v < before]
    if not versions:
        return None
    return spark.read.parquet(version_path(path, versions[-1]))


class RunVersions:
    """The version folders that one run of a stream wrote, of which it keeps the newest two.

    A batch that is replayed starts from the version before it, so older ones are never read again.
    Folders of earlier runs stay.
    """

    def __init__(self) -> None:
        self._written: dict[int, list[str]] = {}

    def finish(self, batch_id: int, paths: list[str]) -> None:
        """Note that ``batch_id`` is written below each of ``paths``, and remove what is outdated."""
        self._written[batch_id] = [version_path(path, batch_id) for path in paths]
        for old in [b for b in self._written if b < batch_id - 1]:
            for folder in self._written.pop(old):
                remove_folder(folder)
