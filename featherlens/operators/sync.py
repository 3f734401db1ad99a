"""Planning the sync of a generated site to an object store by content hash.

A file is uploaded when its key is missing remotely or its MD5 differs from the object's ETag,
skipped when they are equal, and a remote object under the prefix with no local file is an
orphan, deleted when ``delete_orphans`` is set. Only content counts, so a changed content type
alone uploads nothing, and a multipart ETag (``<hex>-<parts>``) never equals an MD5.

Digests are computed in the scan, so file content never crosses a shuffle: the plan joins only
keys and digests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featherlens.functions import paths as P
from featherlens.operators.ordering import with_global_position

DEFAULT_PREFIX = "site"
DELETE_BATCH_SIZE = 1000


class EmptySiteError(RuntimeError):
    """Raised when there is nothing to publish; deleting against an empty site would wipe it."""


def excluded_files(files: DataFrame) -> DataFrame:
    """Site files that publishing leaves out, with the reason: ``(path, reason)``."""
    reason = P.exclusion_reason(F.col("path"))
    return files.select("path", reason.alias("reason")).filter(F.col("reason").isNotNull())


def file_manifest(
    files: DataFrame,
    prefix: str | None = DEFAULT_PREFIX,
    html_cache_control: str = P.HTML_CACHE_CONTROL,
    asset_cache_control: str = P.ASSET_CACHE_CONTROL,
) -> DataFrame:
    """Publishable files with object key, MD5, content type and cache policy.

    Columns: ``key, path, md5, content_type, cache_control``.
    """
    path = F.col("path")
    return files.filter(P.exclusion_reason(path).isNull()).select(
        P.object_key(path, prefix).alias("key"),
        path,
        F.md5(F.col("content")).alias("md5"),
        P.content_type(path).alias("content_type"),
        P.cache_control(path, html_cache_control, asset_cache_control).alias("cache_control"),
    )


def object_listing(objects: DataFrame, prefix: str | None = DEFAULT_PREFIX) -> DataFrame:
    """Objects under ``<prefix>/`` (all objects for an empty prefix) with bare ETags.

    The prefix test is a case-sensitive ``startswith``, which Parquet scans evaluate as a pushed
    filter. Columns: ``key, etag``.
    """
    p = P.clean_prefix(prefix)
    rows = objects.filter(F.col("key").startswith(p + "/")) if p else objects
    return rows.select("key", P.clean_etag(F.col("etag")).alias("etag"))


def sync_plan(manifest: DataFrame, listing: DataFrame, delete_orphans: bool = True) -> DataFrame:
    """One action per key: ``upload``, ``skip`` or ``delete``.

    Columns: ``key, action, md5, etag, content_type, cache_control``; manifest columns are NULL
    for deletes and ``etag`` is NULL for keys missing remotely. With ``delete_orphans`` false,
    remote-only keys get no row.
    """
    local = manifest.select("key", "md5", "content_type", "cache_control")
    how = "full" if delete_orphans else "left"
    joined = local.join(listing.select("key", "etag"), "key", how)
    action = (
        F.when(F.col("md5").isNull(), F.lit("delete"))
        .when(F.col("etag").eqNullSafe(F.col("md5")), F.lit("skip"))
        .otherwise(F.lit("upload"))
    )
    return joined.select(
        "key", action.alias("action"), "md5", "etag", "content_type", "cache_control"
    )


def require_files(manifest: DataFrame) -> None:
    """Fail before any upload or delete when the manifest is empty.

    Only keys are needed to tell, so the check reads no file content and computes no digest.
    """
    if manifest.select("key").isEmpty():
        raise EmptySiteError("nothing to publish: the site has no publishable file")


def sync_summary(plan: DataFrame) -> DataFrame:
    """One row of action counts: ``(uploaded, skipped, deleted)``."""
    action = F.col("action")
    return plan.agg(
        F.count_if(action == "upload").alias("uploaded"),
        F.count_if(action == "skip").alias("skipped"),
        F.count_if(action == "delete").alias("deleted"),
    )


def delete_batches(plan: DataFrame, size: int = DELETE_BATCH_SIZE) -> DataFrame:
    """Orphan keys, sorted by code point, cut into consecutive batches of at most ``size``.

    The global position of each key comes from a distributed sort
    (:func:`featherlens.operators.ordering.with_global_position`), never a single-partition window;
    each batch then holds at most ``size`` keys.
    Columns: ``batch`` (from 0), ``keys`` (sorted).
    """
    if isinstance(size, bool) or not isinstance(size, int) or size < 1:
        raise ValueError(f"size must be a positive integer, got {size!r}")
    keys = plan.filter(F.col("action") == "delete").select("key")
    positioned = with_global_position(keys, [F.col("key")], "pos")
    return positioned.groupBy(((F.col("pos") - 1) / size).cast("bigint").alias("batch")).agg(
        F.sort_array(F.collect_list("key")).alias("keys")
    )



# Reference SQL (DuckDB dialect) over the raw tables with prefix ``site``, used by the tests as an
# independent check.
_EXT_SQL = "lower(regexp_extract(path, '(?:^|/)\\.*[^/.][^/]*(\\.[^/.]*)$', 1))"
_EXCLUDED_SQL = (
    "(list_has_any(string_split(path, '/')[1:-2], ['.git', '__pycache__'])"
    " OR string_split(path, '/')[-1] IN ('.DS_Store', 'Thumbs.db'))"
)

EXCLUDED_FILES_SQL = f"""
SELECT path,
       CASE WHEN list_has_any(string_split(path, '/')[1:-2], ['.git', '__pycache__'])
            THEN 'vcs_or_cache_dir' ELSE 'excluded_name' END AS reason
FROM site_files WHERE {_EXCLUDED_SQL}
"""

OBJECT_LISTING_SQL = """
SELECT key, regexp_replace(etag, '^"+|"+$', '', 'g') AS etag
FROM bucket_objects WHERE starts_with(key, 'site/')
"""

_MANIFEST_KEYS_SQL = f"""
SELECT 'site/' || path AS key, md5(content) AS md5, {_EXT_SQL} AS ext
FROM site_files WHERE NOT {_EXCLUDED_SQL}
"""

SYNC_PLAN_KEYS_SQL = f"""
SELECT coalesce(m.key, o.key) AS key,
       CASE WHEN m.key IS NULL THEN 'delete' WHEN m.md5 = o.etag THEN 'skip' ELSE 'upload' END
         AS action,
       m.md5, o.etag
FROM ({_MANIFEST_KEYS_SQL}) m FULL OUTER JOIN ({OBJECT_LISTING_SQL}) o ON m.key = o.key
"""

SYNC_SUMMARY_SQL = f"""
SELECT count(*) FILTER (WHERE action = 'upload') AS uploaded,
       count(*) FILTER (WHERE action = 'skip') AS skipped,
       count(*) FILTER (WHERE action = 'delete') AS deleted
FROM ({SYNC_PLAN_KEYS_SQL})
"""

DELETE_BATCHES_SQL = f"""
SELECT batch, list(key ORDER BY key) AS keys FROM (
  SELECT key, (row_number() OVER (ORDER BY key) - 1) // 1000 AS batch
  FROM ({SYNC_PLAN_KEYS_SQL}) WHERE action = 'delete'
) GROUP BY batch
"""
