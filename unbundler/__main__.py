"""Command line: ``python -m unbundler <command> ...`` (or through ``spark-submit``).

Commands:

- ``set-up``: from delivered catalog and sales files, create all tables and views in a
  folder and break out a first batch.
- ``create-tables``, ``load-catalog``, ``ingest``: the single steps of a set-up.
- ``breakout``: break out one batch of the sales table at ``--sales`` (partitioned by
  ``filedate``), appending to the archive at ``--archive``; restart a stopped run
  with the same ``--run-id``.
- ``backfill``: break out every batch named in the request log ``--requests``.
- ``undo``: reverse a published run from its stage.
- ``upkeep``: refill emptied lines, break out what earlier runs missed and drop reloaded lines, in place.
- ``report``: run one of the read-only reports over a tables folder and write it as Parquet.

The Spark session comes from the environment (``spark-submit`` options or
``spark-defaults.conf``); ``spark.checkpoint.dir`` should name a folder shared by
all nodes.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from unbundler.plans import report_jobs, setup
from unbundler.plans.backfill import requested_batches
from unbundler.plans.batch import BatchBreakout, BreakoutOptions
from unbundler.plans.catalog_maintenance import create_tables
from unbundler.plans.defaults import DEFAULT_ACCOUNT, DEFAULT_FILEDATE
from unbundler.plans.history import HistoryRework
from unbundler.plans.upkeep import Upkeep
from unbundler.schemas import REQUEST_SCHEMA
from unbundler.sources.ingest import ingest_sales_export
from unbundler.sources.sales_store import SalesStore
from unbundler.sources.tables import read_catalog, read_path

# Reports that only read tables, by command-line name.
REPORTS = {
    name: getattr(report_jobs, name)
    for name in (
        "catalog_issues",
        "duplicate_distributor_links",
        "shared_bundle_upcs",
        "orphan_bundle_items",
        "item_catalog_usage",
        "unmatched_bundle_sales",
        "rerun_hazard_children",
        "processed_batches",
        "late_sales_after_breakout",
        "reloaded_sales_lines",
        "account_spelling_variants",
        "bundle_title_false_positives",
        "archived_not_removed",
        "request_status",
        "pending_bundle_batches",
        "bundle_sales_by_month",
        "item_revenue_by_month",
        "top_bundles_by_units",
        "bundle_share_of_revenue",
        "bundle_returns",
        "bundle_discount_rate",
        "item_units_after_breakout",
        "sold_price_vs_catalog",
        "conform_archive_rows",
        "breakout_impact_by_batch",
        "link_account_mismatches",
        "approx_distinct_orders_per_bundle",
        "approx_bundle_net_quantiles",
        "approx_top_bundles",
        "sample_parents_for_audit",
        "item_value_estimate",
        "restate_earlier_item_lines",
        "products_bought_together",
    )
}


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="unbundler", description=__doc__.split("\n")[0])
    sub = p.add_subparsers(dest="command", required=True)

    def job_args(q: argparse.ArgumentParser) -> None:
        q.add_argument("--sales", required=True, help="sales table, partitioned by filedate")
        q.add_argument("--archive", required=True, help="archive table")
        q.add_argument("--catalog", required=True, help="folder holding bundle, bundle_item, bundle_distributor")
        q.add_argument("--stage", required=True, help="shared folder for run stages")
        q.add_argument("--run-id", help="resume this run instead of starting a new one")
        q.add_argument("--pricing", choices=["catalog", "weighted", "allocated"], default="catalog")
        for flag in ("keep-unmatched", "dedupe-links", "match-variant", "track-lineage"):
            q.add_argument(f"--{flag}", action="store_true")

    c = sub.add_parser("create-tables", help="create the empty catalog and archive tables")
    c.add_argument("--tables", required=True, help="folder for the tables")

    for name, what in (("load-catalog", "load delivered catalog tables"), ("set-up", "create, load and break out everything")):
        s = sub.add_parser(name, help=what)
        s.add_argument("--source", required=True, help="folder holding the delivered tables")
        s.add_argument("--tables", required=True, help="folder for the tables")
    s.add_argument("--date", type=dt.date.fromisoformat, default=DEFAULT_FILEDATE)
    s.add_argument("--account", default=DEFAULT_ACCOUNT)

    i = sub.add_parser("ingest", help="load one sales export")
    i.add_argument("--source", required=True, help="export file or folder")
    i.add_argument("--sales", required=True, help="sales table")
    i.add_argument("--quarantine", required=True, help="table for lines that cannot be loaded")

    b = sub.add_parser("breakout", help="break out one batch")
    job_args(b)
    b.add_argument("--date", required=True, type=dt.date.fromisoformat)
    b.add_argument("--account", required=True)

    f = sub.add_parser("backfill", help="break out every requested batch")
    job_args(f)
    f.add_argument("--requests", required=True, help="request log table")

    u = sub.add_parser("undo", help="reverse a published run")
    job_args(u)
    u.add_argument("--date", type=dt.date.fromisoformat)
    u.add_argument("--account")

    for name, what in (("upkeep", "put a sales table in order"), ("rework", "undo earlier breakouts and split every bundle sale's real revenue")):
        k = sub.add_parser(name, help=what)
        k.add_argument("--sales", required=True, help="sales table, partitioned by filedate")
        k.add_argument("--archive", required=True, help="archive table")
        k.add_argument("--catalog", required=True, help="folder holding bundle, bundle_item, bundle_distributor")
        k.add_argument("--stage", required=True, help="shared folder for run stages")
        k.add_argument("--removed", required=True, help="table for lines dropped as reloaded")
        k.add_argument("--run-id", help="finish this run instead of starting a new one")

    r = sub.add_parser("report", help="write one report as Parquet")
    r.add_argument("name", choices=sorted(REPORTS))
    r.add_argument("--tables", required=True, help="folder holding the tables")
    r.add_argument("--out", required=True, help="output folder (replaced)")
    return p


def _job(spark: SparkSession, args: argparse.Namespace, **kw) -> BatchBreakout:
    options = BreakoutOptions(
        pricing=args.pricing,
        keep_unmatched=args.keep_unmatched,
        dedupe_links=args.dedupe_links,
        match_variant=args.match_variant,
        track_lineage=args.track_lineage,
    )
    extra = {"run_id": args.run_id} if args.run_id else {}
    return BatchBreakout(
        spark=spark,
        store=SalesStore(sales=args.sales, archive=args.archive),
        catalog=read_catalog(spark, args.catalog),
        stage_root=args.stage,
        options=options,
        **extra,
        **kw,
    )


def main(argv: list[str] | None = None) -> int:
    args = parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"unbundler-{args.command}").getOrCreate()
    if args.command == "report":
        REPORTS[args.name](spark, args.tables).write.mode("overwrite").parquet(args.out)
        return 0
    if args.command == "create-tables":
        print("created:", ", ".join(create_tables(spark, args.tables)))
        return 0
    if args.command == "load-catalog":
        setup.load_delivered_catalog(spark, args.source, args.tables)
        return 0
    if args.command == "set-up":
        setup.set_up(spark, args.source, args.tables, args.date, args.account).show(truncate=False)
        return 0
    if args.command == "ingest":
        _, rejected = ingest_sales_export(spark, args.source, args.sales, args.quarantine)
        print(f"{rejected.count()} lines quarantined")
        return 0
    if args.command in ("upkeep", "rework"):
        extra = {"run_id": args.run_id} if args.run_id else {}
        store = SalesStore(sales=args.sales, archive=args.archive)
        job = HistoryRework if args.command == "rework" else Upkeep
        run = job(spark, store, read_catalog(spark, args.catalog), args.stage, args.removed, **extra)
        print(f"run {run.run_id}", flush=True)
        if args.command == "rework":
            run.rework()
            ties = run.rebuild_earlier_sales()
            print(f"{ties.filter('sale IS NULL').count()} item lines without an archived sale, {run.break_out_all().count()} bundle lines left in place")
            return 0
        run.run()
        print(f"{run.recover_emptied_lines().count()} lines refilled, {run.remove_reloaded_lines().count()} reloaded lines dropped, left in place:")
        run.catch_up().groupBy("reason").count().show(truncate=False)
        return 0
    if args.command == "breakout":
        job = _job(spark, args, filedate=args.date, account=args.account)
        result = job.run()
    elif args.command == "backfill":
        batches = requested_batches(read_path(spark, args.requests, REQUEST_SCHEMA))
        job = _job(spark, args, filedate=None, account=None, batches=batches)
        result = job.run()
    else:
        if not args.run_id:
            raise SystemExit("undo needs --run-id")
        job = _job(spark, args, filedate=args.date, account=args.account)
        result = job.undo()
    print(f"run {result.run_id}: {result.parents.count()} parents, {result.children.count()} children")
    return 0


if __name__ == "__main__":
    sys.exit(main())
