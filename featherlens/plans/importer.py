"""The import job: load the reader database's tables with declared schemas and store them.

For each table the source is scanned once. Rows without a usable key are rejected: in keyed
tables a NULL ``id`` or an ``id`` held by more than one row (every such row), in the bridge table a
NULL reference. Accepted rows are written as a Parquet table; rejected rows go to a quarantine
table with their table name, the reason and the row as JSON. Dangling references, NULLs in other
columns and dirty text are kept unchanged: they are the reports' business, not the import's.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featherlens import schemas
from featherlens.operators.quality import with_rejection_reason

QUARANTINE = "_quarantine"


def import_reader_tables(
    spark: SparkSession, tables: dict[str, DataFrame], out_dir: str
) -> DataFrame:
    """Validate and store the six reader tables below ``out_dir``.

    ``tables`` maps table name to the source DataFrame, read with its declared schema (see
    :mod:`featherlens.sources.tables`). Writes ``out_dir/<table>/`` and
    ``out_dir/_quarantine/table_name=<table>/``. Returns one row per table:
    ``table_name, rows_read, rows_rejected, rows_written``. Rows read are counted in the source, the
    others in what was written, so a lost row would show.
    """
    rows_read = {}
    for name in schemas.READER_TABLES:
        df = tables[name].persist(StorageLevel.MEMORY_AND_DISK)
        try:
            rows_read[name] = df.count()
            flagged = with_rejection_reason(name, df)
            flagged.filter(F.col("_reason").isNull()).drop("_reason").write.mode(
                "errorifexists"
            ).parquet(os.path.join(out_dir, name))
            rejected = flagged.filter(F.col("_reason").isNotNull())
            rejected.select(
                F.lit(name).alias("table_name"),
                F.col("_reason").alias("reason"),
                F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("row"),
            ).write.mode("append").partitionBy("table_name").parquet(
                os.path.join(out_dir, QUARANTINE)
            )
        finally:
            df.unpersist()
    return import_counts(spark, out_dir, rows_read)


def import_counts(spark: SparkSession, out_dir: str, rows_read: dict[str, int]) -> DataFrame:
    """Per-table counts of a finished import: ``rows_read`` beside the rows in its written tables."""
    quarantine_path = os.path.join(out_dir, QUARANTINE)
    parts = []
    for name, schema in schemas.READER_TABLES.items():
        written = spark.read.schema(schema).parquet(os.path.join(out_dir, name))
        parts.append(
            written.agg(F.count(F.lit(1)).alias("n")).select(
                F.lit(name).alias("table_name"),
                F.lit(rows_read[name]).cast("bigint").alias("rows_read"),
                F.col("n").alias("rows_written"),
            )
        )
    written = reduce(DataFrame.unionByName, parts)
    try:
        rejected = (
            spark.read.parquet(quarantine_path)
            .groupBy(F.col("table_name").cast("string").alias("table_name"))
            .agg(F.count(F.lit(1)).alias("rows_rejected"))
        )
    except AnalysisException:  # no table had a rejected row, so the quarantine holds no file
        rejected = spark.createDataFrame([], "table_name string, rows_rejected bigint")
    return written.join(rejected, "table_name", "left").select(
        "table_name",
        "rows_read",
        F.coalesce("rows_rejected", F.lit(0)).cast("bigint").alias("rows_rejected"),
        "rows_written",
    )
