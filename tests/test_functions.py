"""Scalar rules at their boundaries: titles, timestamps, extensions, content types, ETags."""

from __future__ import annotations

import datetime as dt
import mimetypes
import os

from pyspark.sql import functions as F

from featherlens.functions import display as D
from featherlens.functions import paths as P
from featherlens.functions.timefmt import utc_text


def test_short_title_counts_code_points(spark):
    fifty = "x" * 49 + "\U0001f600"
    fifty_one = fifty + "y"
    df = spark.createDataFrame([(fifty,), (fifty_one,), (None,), ("  pad  ",)], "t string")
    got = [r.s for r in df.select(D.short_title(F.col("t")).alias("s")).collect()]
    assert got == [fifty, fifty + "...", None, "  pad  "]


def test_labels_write_none_for_missing_parts(spark):
    df = spark.createDataFrame([("T", None, None)], "title string, author string, name string")
    row = df.select(
        D.entry_label(F.col("title"), F.col("author")).alias("label"),
        D.user_anchor(F.col("name")).alias("anchor"),
        D.subscribe_url("https://app", F.col("author")).alias("sub"),
    ).first()
    assert row.label == "T – None"
    assert row.anchor == "user-None"
    assert row.sub == "https://app/bookmarklet?uri=None"


def test_utc_text_formats_like_the_data_file(spark):
    utc = dt.timezone.utc
    values = [
        dt.datetime(2024, 1, 1, 0, 0, 7, 100000, tzinfo=utc),
        dt.datetime(2024, 1, 1, 23, 59, 59, tzinfo=utc),
        dt.datetime(1969, 12, 31, 23, 59, 59, 1, tzinfo=utc),
        None,
    ]
    df = spark.createDataFrame([(v,) for v in values], "ts timestamp")
    got = [r.s for r in df.select(utc_text(F.col("ts")).alias("s")).collect()]
    assert got == [
        "2024-01-01 00:00:07.100000+00:00",
        "2024-01-01 23:59:59+00:00",
        "1969-12-31 23:59:59.000001+00:00",
        None,
    ]


def test_utc_text_ignores_session_time_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 6, 1, 12, 0, tzinfo=dt.timezone.utc),)], "ts timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = df.select(utc_text(F.col("ts")).alias("s")).first().s
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == "2024-06-01 12:00:00+00:00"


NAMES = [
    "a.HTML",
    ".json",
    "a.tar.gz",
    "a.b/c",
    "README",
    "x.tgz",
    "f.svgz",
    "a.Gz",
    "dir/.hidden.txt",
    "..a",
    "a.",
    "img/ñandú.png",
    "fonts/x.woff2",
    "site.min.JS",
    "feeds/8.JSON.bak",
]


def _expected_type(path: str) -> str:
    ext = os.path.splitext(path)[1].lower()
    if ext in P.CONTENT_TYPES:
        return P.CONTENT_TYPES[ext]
    return mimetypes.guess_type(path)[0] or P.FALLBACK_CONTENT_TYPE


def test_extension_and_content_type_follow_python_rules(spark):
    df = spark.createDataFrame([(n,) for n in NAMES], "path string")
    rows = df.select(
        "path",
        P.extension(F.col("path")).alias("ext"),
        P.content_type(F.col("path")).alias("ct"),
        P.cache_control(F.col("path")).alias("cc"),
    ).collect()
    for r in rows:
        ext = os.path.splitext(r.path)[1].lower()
        assert r.ext == ext, r.path
        assert r.ct == _expected_type(r.path), r.path
        short = ext in (".html", ".json")
        assert r.cc == ("public, max-age=300" if short else "public, max-age=3600"), r.path


def test_exclusions_match_exact_names(spark):
    cases = {
        ".git/HEAD": "vcs_or_cache_dir",
        "a/b/__pycache__/x.pyc": "vcs_or_cache_dir",
        "docs/.git": None,
        ".DS_Store": "excluded_name",
        "img/Thumbs.db": "excluded_name",
        "img/thumbs.db": None,
        ".GIT/x": None,
        "index.html": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "path string")
    got = {r.path: r.reason for r in df.select("path", P.exclusion_reason(F.col("path")).alias("reason")).collect()}
    assert got == cases


def test_clean_etag_and_keys(spark):
    df = spark.createDataFrame([('"abc"',), ("abc",), ('"abc-2"',)], "etag string")
    assert [r.e for r in df.select(P.clean_etag(F.col("etag")).alias("e")).collect()] == ["abc", "abc", "abc-2"]
    df = spark.createDataFrame([("a/b.html",)], "path string")
    assert df.select(P.object_key(F.col("path"), "/site/").alias("k")).first().k == "site/a/b.html"
    assert df.select(P.object_key(F.col("path"), "").alias("k")).first().k == "a/b.html"
