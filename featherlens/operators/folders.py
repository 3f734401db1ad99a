"""Digests of whole folders, so that a sync passes over folders that didn't change.

A folder's digest covers the names and digests of what lies directly in it, folders included, so two equal digests
mean equal trees. Digests are computed level by level from the deepest folders up. Within a folder, the sorted lines run
through the digest one after another, so a folder with very many files needs no more memory than a small one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featherlens.functions import paths as P
from featherlens.operators.sync import DEFAULT_PREFIX, sync_plan
from featherlens.workdir import materialize


def _folder(key: Column) -> Column:
    """The key up to its last slash."""
    return F.regexp_extract(key, "(?s)^(.*/)", 1)


def _last_part(key: Column) -> Column:
    return F.regexp_extract(key, "(?s)([^/]*/?)$", 1)


def _digest_lines(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``(folder, digest)`` from ``(folder, part, digest)`` rows in order."""
    import hashlib

    import pandas as pd

    folder, lines = None, None
    for frame in frames:
        done = []
        for name, part, digest in zip(frame["folder"], frame["part"], frame["digest"]):
            if name != folder:
                if lines:
                    done.append((folder, lines.hexdigest()))
                folder, lines = name, hashlib.md5()
            lines.update(f"{part}\t{digest}\n".encode())
        yield pd.DataFrame(done, columns=["folder", "digest"])
    if lines:
        yield pd.DataFrame([(folder, lines.hexdigest())], columns=["folder", "digest"])


def folder_digests(objects: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """The digest of every folder from ``<prefix>/`` on: ``(folder, digest)``.

    ``objects`` has the ``key`` and ``digest`` of every object under the prefix. A folder's digest is the MD5 of one
    line per child, sorted by name: the name (ending in ``/`` for a folder), a tab, the child's digest and a line feed. A
    key that is a folder itself, as some stores keep them, is a child without a name.
    """
    top = P.clean_prefix(prefix).count("/") + 1
    key = F.col("key")
    files = objects.select(
        _folder(key).alias("folder"), F.regexp_extract(key, "(?s)([^/]*)$", 1).alias("part"), "digest"
    ).withColumn("depth", F.length("folder") - F.length(F.replace("folder", F.lit("/"), F.lit(""))))
    files = materialize(files)
    deepest = files.agg(F.max("depth")).first()[0]
    levels = []
    for depth in range(deepest or 0, top - 1, -1):
        rows = files.filter(F.col("depth") == depth).select("folder", "part", "digest")
        if levels:
            inside = F.regexp_replace("folder", "/$", "")
            rows = rows.unionByName(
                levels[-1].select(_folder(inside).alias("folder"), _last_part(F.col("folder")).alias("part"), "digest")
            )
        ordered = rows.repartition("folder").sortWithinPartitions("folder", "part")
        levels.append(materialize(ordered.mapInPandas(_digest_lines, "folder string, digest string")))
    return reduce(DataFrame.unionByName, levels) if levels else files.select("folder", "digest")


def compare_folders(manifest: DataFrame, listing: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Every folder of the site or the bucket with the digest on either side, and whether they are equal.

    ``manifest`` and ``listing`` are those of :mod:`featherlens.operators.sync`. Columns: ``folder, site_digest,
    bucket_digest, unchanged``; a digest is NULL where the side has no such folder.
    """
    site = folder_digests(manifest.select("key", F.col("md5").alias("digest")), prefix)
    bucket = folder_digests(listing.select("key", F.col("etag").alias("digest")), prefix)
    both = site.withColumnRenamed("digest", "site_digest").join(
        bucket.withColumnRenamed("digest", "bucket_digest"), "folder", "full"
    )
    return both.withColumn("unchanged", F.coalesce(F.col("site_digest") == F.col("bucket_digest"), F.lit(False)))


def plan_changed_folders(manifest: DataFrame, listing: DataFrame, folders: DataFrame) -> DataFrame:
    """:func:`featherlens.operators.sync.sync_plan`, comparing single files only in folders that changed.

    ``folders`` is :func:`compare_folders`. Files in unchanged folders are skipped without looking at the listing, so
    ``listing`` need not hold them.
    """
    same = folders.filter("unchanged").select("folder")
    placed = manifest.withColumn("folder", _folder(F.col("key")))
    skips = placed.join(same, "folder", "left_semi").select(
        "key", F.lit("skip").alias("action"), "md5", F.col("md5").alias("etag"), "content_type", "cache_control"
    )
    listed = listing.withColumn("folder", _folder(F.col("key"))).join(same, "folder", "left_anti")
    return sync_plan(placed.join(same, "folder", "left_anti"), listed).unionByName(skips)
