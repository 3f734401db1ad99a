"""Hot-key joins give exactly the plain join's rows, also when many keys are treated as hot."""

from __future__ import annotations

import os

import pytest

from featherlens.operators import catalog, skew
from featherlens.plans import reports
from tests.helpers import rows_of_spark, same_rows


def test_skew_join_equals_plain_join(spark):
    # One key with most of the rows, a NULL key and a key missing from the dimension (made up).
    fact = spark.createDataFrame(
        [(1, i) for i in range(500)] + [(2, 1), (None, 7), (3, 9)], "k bigint, v bigint"
    )
    dim = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], "k bigint, d string")
    for how in ("left", "inner"):
        plain = sorted(map(tuple, fact.join(dim, "k", how).collect()), key=repr)
        split = skew.skew_join(fact, dim, "k", how, rows_per_task=7)
        assert sorted(map(tuple, split.collect()), key=repr) == plain
    hot = {r.k: r._buckets for r in skew.hot_keys(skew.key_counts(fact, "k"), "k", 7).collect()}
    assert hot == {1: 72}


@pytest.mark.parametrize(
    "name", ["feed_catalog", "starred_entries", "user_categories", "star_display_columns"]
)
def test_reports_with_many_hot_keys(spark, data_root, monkeypatch, name):
    runner, tables_dir = getattr(reports, f"run_{name}"), os.path.join(data_root, "odd")
    expected = rows_of_spark(runner(spark, tables_dir))
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 3)
    ok, differences = same_rows(rows_of_spark(runner(spark, tables_dir)), expected)
    assert ok, differences


def test_hot_keys_are_found_in_the_data(spark, data_root, monkeypatch):
    from featherlens.sources.tables import read_tables

    t = read_tables(spark, os.path.join(data_root, "odd"))
    facts = catalog.starred_entry_facts(t.entries).select("feed_id")
    hot = skew.hot_keys(skew.key_counts(facts, "feed_id"), "feed_id", 50).collect()
    assert hot, "the busiest feed should count as hot at this threshold"
