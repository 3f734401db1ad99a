"""A table kept in buckets of neighbouring keys, of which a batch rewrites only those it changes.

``data/batch_id=<n>/bucket=<b>`` holds bucket ``b`` as batch ``n`` wrote it, and ``index/<n>.json`` names for
each bucket the batch that wrote it last. A batch first writes its buckets, then its index, and is committed with
the latter. A replayed batch starts from the index before it and writes its own folders again, so a stop at any
point loses and repeats nothing. A bucket holds the keys of one range of ``width``, so with unique keys it never
outgrows a task, and new keys make new buckets. New and recently changed rows mostly share a few of them.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featherlens.streaming.versions import version_path
from featherlens.workdir import filesystem_of, remove_folder

DEFAULT_WIDTH = 1 << 20


class BucketTable:
    """A table of ``schema`` below ``root``, in buckets of ``width`` values of its integer column ``key``."""

    def __init__(self, root: str, schema: str, key: str = "id", width: int = DEFAULT_WIDTH):
        self.schema, self.key, self.width = schema, key, width
        self._index_path, self._data_path = os.path.join(root, "index"), os.path.join(root, "data")
        self._indexes: dict[int, dict[int, int]] = {}
        self._written: set[tuple[int, int]] = set()

    def bucket(self) -> Column:
        return F.floor(F.col(self.key) / F.lit(self.width)).cast("bigint")

    def buckets_of(self, rows: DataFrame) -> list[int]:
        """The buckets that hold the keys of ``rows``; there are few beside the rows of a table."""
        return [r.bucket for r in rows.select(self.bucket().alias("bucket")).distinct().collect()]

    def version(self, before: int | None = None) -> int | None:
        """The newest committed batch, if asked for one before batch ``before``."""
        from pyarrow import fs

        filesystem, base = filesystem_of(self._index_path)
        found = filesystem.get_file_info(fs.FileSelector(base, allow_not_found=True))
        versions = [int(f.base_name.removesuffix(".json")) for f in found if f.base_name.endswith(".json")]
        return max((v for v in versions if before is None or v < before), default=None)

    def _index(self, version: int | None) -> dict[int, int]:
        """By bucket, the batch that wrote it last."""
        if version is None:
            return {}
        if version not in self._indexes:
            filesystem, base = filesystem_of(self._index_path)
            with filesystem.open_input_stream(f"{base}/{version}.json") as stored:
                self._indexes[version] = {int(b): written for b, written in json.loads(stored.read()).items()}
        return self._indexes[version]

    def _commit(self, index: dict[int, int], batch_id: int) -> None:
        filesystem, base = filesystem_of(self._index_path)
        filesystem.create_dir(base, recursive=True)
        # Moved into place, so that a reader never sees half of it.
        with filesystem.open_output_stream(f"{base}/{batch_id}.writing") as out:
            out.write(json.dumps(index).encode())
        filesystem.move(f"{base}/{batch_id}.writing", f"{base}/{batch_id}.json")
        self._indexes[batch_id] = index

    def read(self, spark: SparkSession, before: int | None = None, buckets: list[int] | None = None) -> DataFrame:
        """The newest table, or the one before batch ``before``; only ``buckets`` of it, if given."""
        index = self._index(self.version(before))
        wanted = index if buckets is None else [b for b in buckets if b in index]
        if not wanted:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(*[self._folder(index[b], b) for b in wanted])

    def _folder(self, written: int, bucket: int) -> str:
        return os.path.join(version_path(self._data_path, written), f"bucket={bucket}")

    def placed(self, rows: DataFrame) -> DataFrame:
        """``rows`` with their ``bucket``, each bucket in one task."""
        return rows.withColumn("bucket", self.bucket()).repartition("bucket")

    def write(self, rows: DataFrame, batch_id: int, buckets: list[int] | None = None) -> list[int]:
        """Commit ``rows`` as all rows of ``buckets`` (None: of the whole table); returns the buckets written.

        Rows that come from :meth:`placed` and still have their ``bucket`` are written where they are.
        """
        out = version_path(self._data_path, batch_id)
        placed = rows if "bucket" in rows.columns else self.placed(rows)
        placed.write.mode("overwrite").partitionBy("bucket").parquet(out, compression="zstd")
        written = _bucket_folders(out)
        index = {} if buckets is None else dict(self._index(self.version(batch_id)))
        for bucket in buckets or []:
            index.pop(bucket, None)
        index |= dict.fromkeys(written, batch_id)
        self._commit(index, batch_id)
        self._written |= {(batch_id, b) for b in written}
        self._remove_outdated(batch_id)
        return written

    def _remove_outdated(self, batch_id: int) -> None:
        """Remove the buckets of this run that neither this batch nor the one before it names."""
        self._indexes = {v: index for v, index in self._indexes.items() if v >= batch_id - 1}
        named = {(written, b) for index in self._indexes.values() for b, written in index.items()}
        # Without the index before this batch at hand, what it names isn't known.
        if batch_id - 1 in self._indexes:
            for written, bucket in self._written - named:
                remove_folder(self._folder(written, bucket))
            self._written &= named


def _bucket_folders(path: str) -> list[int]:
    from pyarrow import fs

    filesystem, base = filesystem_of(path)
    found = filesystem.get_file_info(fs.FileSelector(base))
    names = [info.base_name for info in found if info.type == fs.FileType.Directory]
    return sorted(int(name.removeprefix("bucket=")) for name in names if name.startswith("bucket="))
