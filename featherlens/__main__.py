"""Command line: run the jobs with ``spark-submit -m featherlens`` or ``python -m featherlens``.

    build    --tables DIR --out DIR [--n-feeds 20 --n-stars 20 --n-user-stars 10]
    publish  --site DIR --inventory PATH --out DIR [--prefix site --keep-orphans]
    site     --tables DIR --site DIR --inventory PATH --bucket URI --out DIR [--prefix site]
    refresh  --tables DIR --changes DIR --work DIR [--interval 3600 --once]
             [--site-files PATH --inventory PATH --bucket URI]
    report   NAME --tables DIR --out DIR

``build`` writes the four data sections as JSON Lines. ``publish`` scans a site folder, plans the
sync against a bucket inventory (Parquet with ``key, etag``) and writes the plan, the counts and
the inventory after the run (applying it to a live bucket needs a store client, see
:func:`featherlens.plans.publish.publish_site`). ``site`` builds the site data, syncs it with the site
folder to the bucket and writes the inventory after the run, which the next run takes. ``refresh`` keeps the site data current from the
change-log folder on a trigger interval; with ``--once`` it processes what is there and stops.
``report`` writes any single report as Parquet.
"""

from __future__ import annotations

import argparse
import json
import os
import sys

from pyspark.sql import SparkSession

from featherlens.plans import build, publish, reports
from featherlens.plans.site import build_and_publish
from featherlens.sources.object_store import FolderStore
from featherlens.sources.site_files import scan_site_files
from featherlens.sources.tables import read_tables
from featherlens.streaming import jobs

REPORTS = {
    name[len("run_"):]: getattr(reports, name)
    for name in dir(reports)
    if name.startswith("run_") and callable(getattr(reports, name))
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="featherlens")
    sub = parser.add_subparsers(dest="command", required=True)

    b = sub.add_parser("build", help="write the site data sections")
    b.add_argument("--tables", required=True)
    b.add_argument("--out", required=True)
    b.add_argument("--n-feeds", type=int, default=20)
    b.add_argument("--n-stars", type=int, default=20)
    b.add_argument("--n-user-stars", type=int, default=10)

    p = sub.add_parser("publish", help="plan the sync of a site folder against a bucket inventory")
    p.add_argument("--site", required=True)
    p.add_argument("--inventory", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--prefix", default="site")
    p.add_argument("--keep-orphans", action="store_true")

    c = sub.add_parser("site", help="build the site data and sync it with the site folder to a bucket")
    for name in ("--tables", "--site", "--inventory", "--bucket", "--out"):
        c.add_argument(name, required=True)
    c.add_argument("--prefix", default="site")

    r = sub.add_parser("refresh", help="keep the site data current from the change log")
    r.add_argument("--tables", required=True)
    r.add_argument("--changes", required=True)
    r.add_argument("--work", required=True)
    r.add_argument("--interval", type=int, default=jobs.DEFAULT_REFRESH_SECONDS)
    r.add_argument("--once", action="store_true")
    r.add_argument("--site-files")
    r.add_argument("--inventory")
    r.add_argument("--bucket")

    q = sub.add_parser("report", help="write one report as Parquet")
    q.add_argument("name", choices=sorted(REPORTS))
    q.add_argument("--tables", required=True)
    q.add_argument("--out", required=True)
    return parser


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName("featherlens").getOrCreate()

    if args.command == "build":
        snapshot = build.build_site_snapshot(
            spark,
            read_tables(spark, args.tables),
            args.out,
            n_feeds=args.n_feeds,
            n_stars=args.n_stars,
            n_user_stars=args.n_user_stars,
        )
        counts = {r.section: r["count"] for r in snapshot.groupBy("section").count().collect()}
        print(json.dumps({"written": args.out, "records": counts}))
    elif args.command == "publish":
        result = publish.publish_site(
            scan_site_files(spark, args.site),
            spark.read.parquet(args.inventory),
            prefix=args.prefix,
            delete_orphans=not args.keep_orphans,
        )
        result.plan.write.parquet(os.path.join(args.out, "plan"))
        result.bucket.write.parquet(os.path.join(args.out, "bucket"))
        print(json.dumps(result.summary.first().asDict()))
    elif args.command == "site":
        result = build_and_publish(
            read_tables(spark, args.tables),
            scan_site_files(spark, args.site),
            spark.read.parquet(args.inventory),
            FolderStore(args.bucket),
            prefix=args.prefix,
        )
        result.bucket.write.parquet(os.path.join(args.out, "bucket"))
        print(json.dumps(result.summary.first().asDict()))
    elif args.command == "refresh":
        source = jobs.change_stream(spark, args.changes)
        if args.site_files and args.inventory:
            query = jobs.start_site_refresh(
                source,
                lambda: read_tables(spark, args.tables),
                lambda: spark.read.parquet(args.site_files),
                spark.read.parquet(args.inventory),
                args.work,
                available_now=args.once,
                interval_seconds=args.interval,
                store=FolderStore(args.bucket) if args.bucket else None,
            )
        else:
            query = jobs.start_refresh(
                source,
                lambda: read_tables(spark, args.tables),
                args.work,
                {"site": build.snapshot_sections},
                available_now=args.once,
                interval_seconds=args.interval,
            )
        query.awaitTermination()
    elif args.command == "report":
        REPORTS[args.name](spark, args.tables).write.parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
