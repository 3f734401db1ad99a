"""One runner per report: read the tables exported below a folder and compute the report.

Each runner takes ``(spark, tables_dir)``, where ``tables_dir`` holds one ``<table>.parquet`` per
table, and returns the report as a DataFrame with default parameters (limits 20 / 20 / 10, the
built-in default icon, prefix ``site``). Jobs that write output (build, import, publish, the
streams) write below the session's shared checkpoint folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from featherlens.operators import (
    activity,
    audience,
    catalog,
    changes,
    display,
    folders,
    opml,
    profile_pages,
    profiles,
    quality,
    ranking,
    repair,
    summary,
    sync,
)
from featherlens.plans import build, importer, site_data
from featherlens.sources.object_store import FolderStore
from featherlens.sources.tables import read_table, read_tables
from featherlens.workdir import materialize, new_run_dir

# Base address of the reader application, used in subscribe links of the display reports.
DEFAULT_APP_URL = "https://reader.example"


def run_icon_data_uris(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.icon_data_uris(read_table(spark, tables_dir, "icons"))


def run_user_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary.user_summary(read_tables(spark, tables_dir))


def run_feed_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.feed_catalog(read_tables(spark, tables_dir))


def run_recent_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.recent_feeds(read_tables(spark, tables_dir))


def run_starred_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.starred_entries(read_tables(spark, tables_dir))


def run_recent_stars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.recent_stars(read_tables(spark, tables_dir))


def run_user_recent_stars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.user_recent_stars(read_tables(spark, tables_dir))


def run_user_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir)
    return profiles.user_categories(catalog.feed_catalog(t, keep_icon_id=True))


def run_profile_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.profile_json(profiles.build_profiles(read_tables(spark, tables_dir)))


def run_profile_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cut the profiles into pages and write them as objects of their own, with an index of readers and pages."""
    pages = materialize(profile_pages.profile_pages(read_tables(spark, tables_dir)))
    files = site_data.indexed_files(site_data.page_objects(pages))
    site_data.write_files(files, FolderStore(new_run_dir(spark, "profile-pages")))
    return pages


def run_feed_url_subscribers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary.feed_url_subscribers(read_table(spark, tables_dir, "feeds"))


def run_approx_feed_url_subscribers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary.approx_feed_url_subscribers(read_table(spark, tables_dir, "feeds"))


def run_approx_user_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary.approx_user_summary(read_tables(spark, tables_dir))


def run_stars_per_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary.stars_per_feed(
        read_table(spark, tables_dir, "entries"), read_table(spark, tables_dir, "feeds")
    )


def run_orphan_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.orphan_references(read_tables(spark, tables_dir))


def run_merged_category_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.merged_category_titles(read_table(spark, tables_dir, "categories"))


def run_latest_change_per_entry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changes.latest_change_per_entry(read_table(spark, tables_dir, "entry_changes"))


def run_apply_entry_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the change log into entries and write the merged table; returns what was written.

    The written table also has each row's ``lsn``, so that more changes can be merged into it.
    """
    merged = changes.merge_entry_changes(
        read_table(spark, tables_dir, "entries"), read_table(spark, tables_dir, "entry_changes")
    )
    out = new_run_dir(spark, "entries")
    merged.write.parquet(out)
    return spark.read.schema(merged.schema).parquet(out).select(*changes.ENTRY_COLUMNS)


def run_entry_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changes.entry_history(
        read_table(spark, tables_dir, "entries"),
        read_table(spark, tables_dir, "entry_changes"),
        read_table(spark, tables_dir, "entry_deletions"),
    )


def run_star_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changes.star_periods(run_entry_history(spark, tables_dir))


def run_site_listing_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.listing_order(read_tables(spark, tables_dir))


def run_folder_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the folders of site and bucket; the digests are written, for the next sync to compare with."""
    manifest = sync.file_manifest(read_table(spark, tables_dir, "site_files"))
    listing = sync.object_listing(read_table(spark, tables_dir, "bucket_objects"))
    return materialize(folders.compare_folders(manifest, listing))


def run_stale_entry_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changes.stale_entry_changes(
        read_table(spark, tables_dir, "entries"), read_table(spark, tables_dir, "entry_changes")
    )


def run_file_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sync.file_manifest(read_table(spark, tables_dir, "site_files"))


def run_excluded_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sync.excluded_files(read_table(spark, tables_dir, "site_files"))


def run_object_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sync.object_listing(read_table(spark, tables_dir, "bucket_objects"))


def _plan(spark: SparkSession, tables_dir: str, allow_empty: bool = True) -> DataFrame:
    manifest = sync.file_manifest(read_table(spark, tables_dir, "site_files"))
    if not allow_empty:
        sync.require_files(manifest)
    listing = sync.object_listing(read_table(spark, tables_dir, "bucket_objects"))
    return sync.sync_plan(manifest, listing)


def run_sync_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _plan(spark, tables_dir)


def run_delete_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sync.delete_batches(_plan(spark, tables_dir))


def run_sync_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sync.sync_summary(_plan(spark, tables_dir, allow_empty=False))


def run_feed_display_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = catalog.feed_catalog(read_tables(spark, tables_dir))
    return display.feed_display_columns(rows, DEFAULT_APP_URL)


def run_star_display_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return display.star_display_columns(catalog.starred_entries(read_tables(spark, tables_dir)))


def run_user_nav_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return display.user_nav_labels(summary.user_summary(read_tables(spark, tables_dir)))


def run_category_headings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return display.category_headings(profiles.category_ids(read_tables(spark, tables_dir)))


def run_build_site_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build.build_site_snapshot(
        spark, read_tables(spark, tables_dir), new_run_dir(spark, "site")
    )


def run_repair_reader_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the repaired tables, and the rows removed from or mended in each; report them."""
    t, out = read_tables(spark, tables_dir), new_run_dir(spark, "repair")
    broken = {name: materialize(rows) for name, rows in repair.find_broken_rows(t).items()}
    for name, rows in broken.items():
        rows.write.parquet(os.path.join(out, "quarantine", f"{name}.parquet"))
    for name, rows in repair.repaired_tables(t, broken).as_dict().items():
        rows.write.parquet(os.path.join(out, "tables", f"{name}.parquet"))
    return repair.repair_report(broken)


def run_import_reader_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = {name: read_table(spark, tables_dir, name) for name in importer.schemas.READER_TABLES}
    return importer.import_reader_tables(spark, tables, new_run_dir(spark, "import"))


def run_feed_activity_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.feed_activity_by_month(read_tables(spark, tables_dir))


def run_category_stars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.category_stars(read_tables(spark, tables_dir))


def run_stale_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.stale_feeds(read_tables(spark, tables_dir))


def run_duplicate_entry_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_entry_urls(read_table(spark, tables_dir, "entries"))


def run_normalized_feed_url_subscribers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audience.normalized_feed_url_subscribers(read_table(spark, tables_dir, "feeds"))


def run_related_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audience.related_feeds(read_table(spark, tables_dir, "feeds"))


def run_shared_stars(spark: SparkSession, tables_dir: str) -> DataFrame:
    entries = read_table(spark, tables_dir, "entries").unionByName(read_table(spark, tables_dir, "fresh_entries"))
    return audience.shared_stars(entries, read_table(spark, tables_dir, "feeds"))


def run_reader_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audience.reader_growth(
        read_table(spark, tables_dir, "user_signups"), read_table(spark, tables_dir, "feeds")
    )


def run_export_opml(spark: SparkSession, tables_dir: str) -> DataFrame:
    return opml.export_opml(read_tables(spark, tables_dir))
