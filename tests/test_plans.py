"""Physical plan checks: the reports stay JVM-side, prune and push down, and use bounded top-k."""

from __future__ import annotations

import os

import pytest

from featherlens.operators import catalog, changes, profiles, quality, ranking, summary, sync
from featherlens.sources.tables import read_table, read_tables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return read_tables(spark, os.path.join(data_root, "sf0.01"))


def _reports(t, files, objects):
    manifest = sync.file_manifest(files)
    return {
        "user_summary": summary.user_summary(t),
        "feed_catalog": catalog.feed_catalog(t),
        "starred_entries": catalog.starred_entries(t),
        "recent_feeds": ranking.recent_feeds(t),
        "recent_stars": ranking.recent_stars(t),
        "user_recent_stars": ranking.user_recent_stars(t),
        "profile_json": profiles.profile_json(profiles.build_profiles(t)),
        "orphan_references": quality.orphan_references(t),
        "apply_entry_changes": changes.apply_entry_changes(t.entries, t.entries.withColumn("lsn", t.entries.id)),
        "sync_plan": sync.sync_plan(manifest, sync.object_listing(objects)),
    }


def test_no_python_and_no_cartesian_product(spark, data_root, tables):
    d = os.path.join(data_root, "sf0.01")
    files, objects = read_table(spark, d, "site_files"), read_table(spark, d, "bucket_objects")
    for name, df in _reports(tables, files, objects).items():
        text = plan_text(df)
        for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert node not in text, (name, node)


def test_global_top_k_is_a_bounded_sort(tables):
    facts = catalog.starred_entry_facts(tables.entries)
    top = facts.orderBy(facts.entry_changed_at.desc_nulls_first()).limit(20)
    assert "TakeOrderedAndProject" in plan_text(top)


def test_per_reader_top_k_limits_before_the_shuffle(tables):
    text = plan_text(ranking.user_recent_stars(tables))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_starred_filter_and_prefix_reach_the_scan(spark, data_root, tables):
    text = summary.user_summary(tables)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(starred), EqualTo(starred,true)" in text
    objects = read_table(spark, os.path.join(data_root, "sf0.01"), "bucket_objects")
    assert "StringStartsWith(key,site/)" in plan_text(sync.object_listing(objects))


def test_summary_reads_only_needed_columns(tables):
    text = plan_text(summary.user_summary(tables))
    assert "ReadSchema: struct<feed_id:bigint,starred:boolean>" in text
    assert "ReadSchema: struct<user_id:bigint>" in text


def test_entries_join_is_salted(tables):
    assert "_salt" in plan_text(catalog.starred_entries(tables))


def test_profiles_shuffle_once_per_reader(tables):
    text = plan_text(profiles.profile_json(profiles.build_profiles(tables)))
    assert text.count("hashpartitioning(_k") == 2  # the catalog once, the star lists once
    assert "FullOuter" in text


def test_lookups_have_fresh_exchanges_when_not_broadcast(spark, tables):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(catalog.feed_catalog(tables))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    joins = text.count("SortMergeJoin")
    assert joins == 4 and text.count("Exchange hashpartitioning") == 2 * joins
