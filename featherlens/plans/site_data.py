"""The site's data as objects of bounded size, found through ``data.json``.

Records are written in objects of at most ``OBJECT_RECORDS`` records: the lists in position order, each reader's
profile in pages of its own. Every object is named by its content, so unchanged data keeps its object, and a
visitor who holds an older ``data.json`` never reads half of a newer snapshot. Index objects name up to ``INDEX_ENTRIES``
others each, in as many levels as it takes, and ``data.json`` names the topmost. However many readers
there are, no object grows.

``data.json`` is ``{"levels": n, "entries": [...]}``, an index object a list of entries. An entry tells the first ``section``,
``user_key`` and ``part`` below it and the ``object`` that holds it; after ``levels`` steps it is an object with
``records``. Entries are in order, so that one reader's profile is found by one object per level.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featherlens.functions.icons import DEFAULT_ICON
from featherlens.operators.ordering import with_global_position
from featherlens.operators.profile_pages import profile_pages
from featherlens.operators.profiles import json_scalar
from featherlens.plans.build import list_sections
from featherlens.sources.tables import ReaderTables
from featherlens.workdir import materialize

ENTRY_FILE = "data.json"
DATA_FOLDER = "site-data/"
OBJECT_RECORDS = 100
INDEX_ENTRIES = 1000

_PLACE = ["section", "user_key", "part"]
_ENTRIES = "array<struct<section:string,user_key:string,part:bigint,object:string>>"
_LEAF = "struct<section:string,user_key:string,part:bigint,records:array<string>>"
_JSON_OPTIONS = {"ignoreNullFields": "false"}


def site_data_files(
    t: ReaderTables,
    default_icon: str = DEFAULT_ICON,
    n_feeds: int = 20,
    n_stars: int = 20,
    n_user_stars: int = 10,
    index_entries: int = INDEX_ENTRIES,
) -> DataFrame:
    """All data files of the site as ``(path, content)``, computed and stored when this returns.

    ``t`` should be read from stored tables, since several sections read it
    (:func:`featherlens.plans.build.read_inputs_once`).
    """
    lists = list_sections(t, default_icon, n_feeds, n_stars)
    part = (F.floor((F.col("position") - 1) / OBJECT_RECORDS) + 1).alias("part")
    rows = F.transform(F.array_sort(F.collect_list(F.struct("position", "record"))), lambda r: r["record"])
    lists = lists.groupBy("section", part).agg(F.concat(F.lit('"records":['), F.array_join(rows, ","), F.lit("]")).alias("data"))
    pages = page_objects(profile_pages(t, OBJECT_RECORDS, n_user_stars, default_icon))
    return indexed_files(lists.withColumn("user_key", F.lit(None).cast("string")).unionByName(pages), index_entries)


def page_objects(pages: DataFrame) -> DataFrame:
    """Profile pages as data objects, ready for :func:`indexed_files`."""
    return pages.select(
        F.lit("user_data").alias("section"),
        "user_key",
        F.col("page").alias("part"),
        F.concat(F.lit('"page":'), F.col("content")).alias("data"),
    )


def indexed_files(data: DataFrame, index_entries: int = INDEX_ENTRIES) -> DataFrame:
    """``(path, content)`` of the data objects, of all index objects over them, and of ``data.json``.

    ``data`` has ``section``, ``user_key`` and ``part``, which name an object and order the index, and ``data``, the JSON
    members that it holds.
    """
    named = [x for c in _PLACE for x in (F.lit(f'"{c}":'), json_scalar(F.col(c)), F.lit(","))]
    text = F.concat(F.lit("{"), *named, F.col("data"), F.lit("}"))
    leaves = data.select(*_PLACE, text.alias("text")).withColumn("object", _object_name("text"))
    leaves = materialize(leaves, compression="zstd")
    files = leaves.select(F.col("object").alias("path"), "text")
    order = [F.col("section"), F.length("user_key").asc_nulls_first(), F.col("user_key"), F.col("part")]
    level = with_global_position(leaves.select(*_PLACE, "object"), order)
    levels = 0
    while level.count() > index_entries:
        node = F.floor((F.col("position") - 1) / index_entries) + 1
        nodes = level.groupBy(node.alias("node")).agg(_entries().alias("entries"))
        nodes = nodes.select("node", F.to_json("entries", _JSON_OPTIONS).alias("text"), F.col("entries")[0].alias("first"))
        nodes = materialize(nodes.withColumn("object", _object_name("text")))
        files = files.unionByName(nodes.select(F.col("object").alias("path"), "text"))
        level = nodes.select(*[F.col("first")[c].alias(c) for c in _PLACE], "object", F.col("node").alias("position"))
        levels += 1
    top = F.concat(F.lit(f'{{"levels":{levels},"entries":'), F.to_json(_entries(), _JSON_OPTIONS), F.lit("}"))
    # The topmost level has at most ``index_entries`` rows.
    entry_file = materialize(level.agg(top.alias("text")).select(F.lit(ENTRY_FILE).alias("path"), "text"))
    # All of these are stored by now, so their texts are not written once more.
    return files.unionByName(entry_file).select("path", F.encode("text", "UTF-8").alias("content"))


def write_files(files: DataFrame, store) -> None:
    """Put ``files`` (``path, content``) into a store from the executors, with their paths as keys."""

    def put(rows) -> None:
        for row in rows:
            store.put_object(row.path, bytes(row.content), "application/json", "no-cache")

    files.foreachPartition(put)


def _object_name(text: str) -> Column:
    return F.concat(F.lit(DATA_FOLDER), F.md5(F.encode(text, "UTF-8")), F.lit(".json"))


def _entries() -> Column:
    """The rows of a group as index entries, by position."""
    rows = F.array_sort(F.collect_list(F.struct("position", F.struct(*_PLACE, "object").alias("entry"))))
    return F.transform(rows, lambda r: r["entry"])


def without_data_files(site_files: DataFrame) -> DataFrame:
    """The site's files but for the data files of an earlier build."""
    path = F.col("path")
    return site_files.filter((path != ENTRY_FILE) & ~path.startswith(DATA_FOLDER)).select("path", "content")


def with_data_files(site_files: DataFrame, data_files: DataFrame) -> DataFrame:
    """The site's files with new data files in place of those of an earlier build."""
    return without_data_files(site_files).unionByName(data_files.select("path", "content"))


def read_site_data(spark: SparkSession, store, prefix: str = "site") -> DataFrame:
    """The published data as a visitor reads it, from ``data.json`` on.

    One row per record: ``(object_key, section, position, user_key, record)``, with sections and records as in
    :func:`featherlens.plans.build.build_site_snapshot`. A profile's ``object_key`` is that of its first page.
    ``store`` needs ``get_object(key)``; executors call it. The index is read at once, the objects with the records
    whenever the result is evaluated: each by the task that returns its records, so that they are not shuffled.
    """
    base = f"{prefix}/" if prefix else ""
    top = json.loads(store.get_object(base + ENTRY_FILE))
    texts = spark.createDataFrame([(json.dumps(top["entries"]),)], "text string")
    entry = F.explode(F.from_json("text", _ENTRIES)).alias("entry")
    most, fetch = 8 * spark.sparkContext.defaultParallelism, _fetch(store, base)
    for level in range(top["levels"]):
        names = texts.select(entry).select("entry.object").repartition(min(INDEX_ENTRIES**level, most))
        texts = names.mapInPandas(fetch, "object_key string, text string")
    objects = materialize(texts.select(entry).select("entry.*"))
    tasks = min(INDEX_ENTRIES ** top["levels"], most)
    lists = objects.filter("section <> 'user_data'").select("object").repartition(tasks)
    lists = lists.mapInPandas(fetch, "object_key string, text string")
    lists = lists.select("object_key", F.from_json("text", _LEAF).alias("leaf")).select(
        "object_key", "leaf.section", "leaf.part", "leaf.user_key", F.posexplode("leaf.records").alias("at", "record")
    )
    pages = F.transform(F.array_sort(F.collect_list(F.struct("part", "object"))), lambda p: p["object"])
    readers = objects.filter("section = 'user_data'").repartition(tasks, "user_key").groupBy("user_key").agg(pages.alias("pages"))
    profiles = readers.mapInPandas(_profiles(store, base), "object_key string, user_key string, record string")
    return lists.select(
        "object_key", "section", ((F.col("part") - 1) * OBJECT_RECORDS + F.col("at") + 1).alias("position"), "user_key", "record"
    ).unionByName(
        profiles.select(
            "object_key", F.lit("user_data").alias("section"), F.lit(None).cast("bigint").alias("position"), "user_key", "record"
        )
    )


def _fetch(store, base: str):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import pandas as pd

        for frame in frames:
            for name in frame["object"]:
                yield pd.DataFrame({"object_key": [base + name], "text": [store.get_object(base + name).decode()]})

    return run


def _profiles(store, base: str):
    """A task function that puts each reader's pages together as the profile that
    :func:`featherlens.operators.profiles.profile_json` writes."""

    def join(names) -> str:
        import json

        profile = {"name": None, "feed_categories": {}, "stars": []}
        for name in names:
            page = json.loads(store.get_object(base + name))["page"]
            profile["name"] = page["name"]
            profile["stars"] += page["stars"]
            for feed in page["feeds"]:
                title = "null" if feed["feed_category"] is None else feed["feed_category"]
                category = profile["feed_categories"].setdefault(title, {"feeds": []})
                category["id"] = feed["feed_category_id"]
                category["feeds"].append(feed)
        return json.dumps(profile, ensure_ascii=False)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import pandas as pd

        for frame in frames:
            for reader, names in zip(frame["user_key"], frame["pages"]):
                yield pd.DataFrame({"object_key": [base + names[0]], "user_key": [reader], "record": [join(names)]})

    return run
