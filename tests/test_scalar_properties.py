"""Scalar rules against their plain-Python readings on generated values."""

from __future__ import annotations

import datetime as dt
import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from featherlens.functions import display as D
from featherlens.functions import paths as P
from featherlens.functions.timefmt import utc_text

SETTINGS = settings(
    max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture]
)
UTC = dt.timezone.utc


@SETTINGS
@given(
    st.lists(
        st.datetimes(min_value=dt.datetime(1900, 1, 1), max_value=dt.datetime(2200, 1, 1)),
        min_size=1,
        max_size=40,
    )
)
def test_utc_text_matches_python(spark, values):
    aware = [v.replace(tzinfo=UTC) for v in values]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(aware)], "i int, ts timestamp")
    got = {r.i: r.s for r in df.select("i", utc_text(F.col("ts")).alias("s")).collect()}
    assert got == {i: str(v) for i, v in enumerate(aware)}


@SETTINGS
@given(st.lists(st.text(max_size=80), min_size=1, max_size=40))
def test_short_title_matches_python(spark, titles):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(titles)], "i int, t string")
    got = {r.i: r.s for r in df.select("i", D.short_title(F.col("t")).alias("s")).collect()}
    assert got == {i: (t[:50] + "...") if len(t) > 50 else t for i, t in enumerate(titles)}


NAME = st.text(alphabet=st.sampled_from("ab.-_Zé"), min_size=1, max_size=10)


@SETTINGS
@given(st.lists(st.lists(NAME, min_size=1, max_size=4).map("/".join), min_size=1, max_size=40))
def test_extension_matches_splitext(spark, paths):
    df = spark.createDataFrame([(i, p) for i, p in enumerate(paths)], "i int, path string")
    got = {r.i: r.e for r in df.select("i", P.extension(F.col("path")).alias("e")).collect()}
    assert got == {i: os.path.splitext(p)[1].lower() for i, p in enumerate(paths)}
