"""Every report with a SQL statement of its result, checked against DuckDB on the same tables.

Each case runs the Spark report over the exported tables and the reference SQL over DuckDB views
of the same Parquet files, and compares the results as multisets, column names included.
"""

from __future__ import annotations

import os

import pytest

from featherlens.operators import (
    activity,
    audience,
    catalog,
    changes,
    quality,
    summary,
    sync,
)
from featherlens.plans import reports
from tests.helpers import duck, duck_columns, rows_of_duck, rows_of_spark, same_rows

CASES = {
    "feed_activity_by_month": (
        reports.run_feed_activity_by_month,
        activity.FEED_ACTIVITY_BY_MONTH_SQL,
    ),
    "category_stars": (reports.run_category_stars, activity.CATEGORY_STARS_SQL),
    "stale_feeds": (reports.run_stale_feeds, activity.STALE_FEEDS_SQL),
    "duplicate_entry_urls": (reports.run_duplicate_entry_urls, quality.DUPLICATE_ENTRY_URLS_SQL),
    "icon_data_uris": (reports.run_icon_data_uris, catalog.ICON_DATA_URIS_SQL),
    "feed_url_subscribers": (reports.run_feed_url_subscribers, summary.FEED_URL_SUBSCRIBERS_SQL),
    "stars_per_feed": (reports.run_stars_per_feed, summary.STARS_PER_FEED_SQL),
    "orphan_references": (reports.run_orphan_references, quality.ORPHAN_REFERENCES_SQL),
    "merged_category_titles": (
        reports.run_merged_category_titles,
        quality.MERGED_CATEGORY_TITLES_SQL,
    ),
    "apply_entry_changes": (reports.run_apply_entry_changes, changes.APPLY_ENTRY_CHANGES_SQL),
    "latest_change_per_entry": (
        reports.run_latest_change_per_entry,
        changes.LATEST_CHANGE_PER_ENTRY_SQL,
    ),
    "stale_entry_changes": (reports.run_stale_entry_changes, changes.STALE_ENTRY_CHANGES_SQL),
    "object_listing": (reports.run_object_listing, sync.OBJECT_LISTING_SQL),
    "delete_batches": (reports.run_delete_batches, sync.DELETE_BATCHES_SQL),
    "sync_summary": (reports.run_sync_summary, sync.SYNC_SUMMARY_SQL),
    "entry_history": (reports.run_entry_history, changes.ENTRY_HISTORY_SQL),
    "related_feeds": (reports.run_related_feeds, audience.RELATED_FEEDS_SQL),
    "shared_stars": (reports.run_shared_stars, audience.SHARED_STARS_SQL),
    "reader_growth": (reports.run_reader_growth, audience.READER_GROWTH_SQL),
    "normalized_feed_url_subscribers": (
        reports.run_normalized_feed_url_subscribers,
        audience.NORMALIZED_FEED_URL_SUBSCRIBERS_SQL,
    ),
    "excluded_files": (reports.run_excluded_files, sync.EXCLUDED_FILES_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_reference_sql(spark, data_root, name, scale):
    runner, sql = CASES[name]
    tables_dir = os.path.join(data_root, scale)
    con = duck(tables_dir)
    result = runner(spark, tables_dir)
    assert result.columns == duck_columns(con, sql)
    ok, report = same_rows(rows_of_spark(result), rows_of_duck(con, sql))
    assert ok, report
