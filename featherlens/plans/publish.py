"""The publish job: sync the built site to a bucket, uploading changed files and removing orphans.

1. The manifest of publishable files is built, and an empty site is rejected before anything
   else happens (deleting against an empty site would wipe the bucket).
2. The sync plan is computed from the manifest and the bucket inventory and written once to the
   shared folder, so every later step, and every retried task, acts on the same plan.
3. If a store is given, the bodies of new and changed files are read once more and kept with their
   own digests, so that a file changed meanwhile is sent, and listed, as it is now. Files that this run
   stored itself can't change and are not kept twice. Executors
   upload them (content type, cache policy, and an ACL only when one is configured). Uploads are
   idempotent puts, so a retried task repeats them harmlessly. Files named as entry files, which
   lead visitors to the others, follow when all others are there.
4. Only after all uploads finished, orphans are deleted in sorted batches of at most 1000 keys.
5. The job reports the upload, skip and delete counts and the bucket inventory after the run.

The inventory after the run is computed from the plan: objects outside the prefix are untouched,
uploads carry the file's MD5 as ETag with their content type and cache policy, skipped objects
are kept, deleted ones are gone. ETags are always bare (no quotes).
"""

from __future__ import annotations

import dataclasses
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featherlens.functions import paths as P
from featherlens.operators import sync as S
from featherlens.workdir import materialize, shared_dir


class ObjectStore(Protocol):
    """What the publish job needs from an object store client. It must be picklable, since
    executors call it."""

    def put_object(
        self, key: str, body: bytes, content_type: str, cache_control: str, acl: str = ...
    ) -> None: ...

    def delete_objects(self, keys: list[str]) -> None: ...


@dataclasses.dataclass(frozen=True)
class PublishResult:
    plan: DataFrame
    summary: DataFrame
    bucket: DataFrame


def _upload_partition(store: ObjectStore, acl: str | None):
    options = {} if acl is None else {"acl": acl}

    def run(rows):
        for row in rows:
            store.put_object(
                row.key, bytes(row.content), row.content_type, row.cache_control, **options
            )

    return run


def _delete_partition(store: ObjectStore):
    def run(rows):
        for row in rows:
            store.delete_objects(list(row.keys))

    return run


def bucket_after(inventory: DataFrame, plan: DataFrame) -> DataFrame:
    """The bucket inventory once ``plan`` is applied: ``(key, etag, content_type, cache_control)``."""
    objects = inventory.select("key", P.clean_etag(F.col("etag")).alias("etag"))
    actions = plan.select(
        "key",
        "action",
        F.col("md5").alias("new_etag"),
        F.col("content_type").alias("new_type"),
        F.col("cache_control").alias("new_cache"),
    )
    joined = objects.join(actions, "key", "full")
    uploaded = F.col("action") == "upload"
    return joined.filter(F.col("action").isNull() | (F.col("action") != "delete")).select(
        "key",
        F.when(uploaded, F.col("new_etag")).otherwise(F.col("etag")).alias("etag"),
        F.when(uploaded, F.col("new_type")).alias("content_type"),
        F.when(uploaded, F.col("new_cache")).alias("cache_control"),
    )


def upload_bodies(plan: DataFrame, files: DataFrame, prefix: str | None = S.DEFAULT_PREFIX) -> DataFrame:
    """The bodies that ``plan`` uploads, with the digests they have when they are read.

    Columns: ``key, content, md5, content_type, cache_control``. Files that are gone by then are left out. Keys are
    looked up by 16 bytes each, so that Spark can send those of very many files to all tasks and leave the bodies in place.
    """
    short = F.unhex(F.md5("key")).alias("short")
    changed = materialize(plan.filter(F.col("action") == "upload").select(short, "content_type", "cache_control"))
    bodies = files.filter(P.exclusion_reason(F.col("path")).isNull()).select(
        P.object_key(F.col("path"), prefix).alias("key"), "content"
    )
    found = bodies.select("*", short).join(changed, "short").withColumn("md5", F.md5("content"))
    return found.select("key", "content", "md5", "content_type", "cache_control")


def stage_uploads(plan: DataFrame, files: DataFrame, prefix: str | None = S.DEFAULT_PREFIX) -> DataFrame:
    """:func:`upload_bodies` as they are now, kept, since ``files`` may change."""
    return materialize(upload_bodies(plan, files, prefix))


def staged_plan(plan: DataFrame, staged: DataFrame) -> DataFrame:
    """``plan`` with the digests of the bodies that are really sent; files gone meanwhile are no uploads."""
    sent = staged.select("key", F.col("md5").alias("sent"))
    joined = plan.join(sent, "key", "left").filter((F.col("action") != "upload") | F.col("sent").isNotNull())
    return materialize(joined.withColumn("md5", F.coalesce("sent", "md5")).select(*plan.columns))


def apply_sync(
    plan: DataFrame,
    staged: DataFrame,
    store: ObjectStore,
    acl: str | None = None,
    delete_orphans: bool = True,
    delete_batch_size: int = S.DELETE_BATCH_SIZE,
    entry_keys: tuple[str, ...] = (),
) -> None:
    """Carry out a sync plan against ``store`` from the executors.

    ``staged`` (:func:`stage_uploads`) has the bodies to put, with their content type, cache policy and,
    only when one is given, ``acl``; those of ``entry_keys`` follow after all others. Deletes start after every
    upload finished, as sorted batches of at most ``delete_batch_size`` keys. All steps are idempotent, so a
    retried task repeats its puts or deletes harmlessly. ``plan`` should be materialized, so that every
    task acts on the same plan.
    """
    is_entry = F.col("key").isin(*entry_keys)
    staged.filter(~is_entry).foreachPartition(_upload_partition(store, acl))
    if entry_keys:
        staged.filter(is_entry).foreachPartition(_upload_partition(store, acl))
    if delete_orphans:
        batches = S.delete_batches(plan, delete_batch_size)
        batches.foreachPartition(_delete_partition(store))


def publish_site(
    files: DataFrame,
    inventory: DataFrame,
    prefix: str | None = S.DEFAULT_PREFIX,
    delete_orphans: bool = True,
    acl: str | None = None,
    store: ObjectStore | None = None,
    html_cache_control: str = P.HTML_CACHE_CONTROL,
    asset_cache_control: str = P.ASSET_CACHE_CONTROL,
    delete_batch_size: int = S.DELETE_BATCH_SIZE,
    entry_files: tuple[str, ...] = (),
    stored_files: DataFrame | None = None,
) -> PublishResult:
    """Plan the sync of ``files`` (``path, content``) against ``inventory`` (``key, etag``) and,
    when ``store`` is given, apply it, with ``entry_files`` (paths) uploaded last. ``stored_files`` are further
    files, which can't change any more and so are sent from where they are. Raises
    :class:`EmptySiteError` for an empty site."""
    shared_dir(files.sparkSession)
    every_file = files if stored_files is None else files.unionByName(stored_files)
    manifest = S.file_manifest(every_file, prefix, html_cache_control, asset_cache_control)
    S.require_files(manifest)
    # Kept, since an inventory listed from the store itself changes while the plan is applied.
    inventory = materialize(inventory.select("key", "etag"))
    listing = S.object_listing(inventory, prefix)
    plan = materialize(S.sync_plan(manifest, listing, delete_orphans))
    if store is not None:
        staged = stage_uploads(plan, files, prefix)
        if stored_files is not None:
            staged = staged.unionByName(upload_bodies(plan, stored_files, prefix))
        plan = staged_plan(plan, staged)
        base = P.clean_prefix(prefix)
        entry_keys = tuple(f"{base}/{path}" if base else path for path in entry_files)
        apply_sync(plan, staged, store, acl, delete_orphans, delete_batch_size, entry_keys)
    return PublishResult(plan, S.sync_summary(plan), bucket_after(inventory, plan))
