"""The command line drives the same jobs."""

import os
import tempfile

from pyspark.sql import functions as F

from unbundler.__main__ import main, parser
from unbundler.plans.breakout_jobs import bundle_item_totals, bundle_lines, select_bundle_sales
from unbundler.plans.setup import set_up
from unbundler.sources.ingest import write_sales_table
from unbundler.sources.sinks import write_table
from unbundler.sources.tables import read_archive, read_path, read_sales
from unbundler.schemas import SALES_SCHEMA


def test_breakout_and_report_from_the_command_line(spark, sf0001):
    work = tempfile.mkdtemp(prefix="unbundler-cli-")
    sales, archive = f"{work}/shop_sales.parquet", f"{work}/bundle_archive.parquet"
    write_sales_table(read_sales(spark, sf0001), sales)
    write_table(read_archive(spark, sf0001), archive)
    before = read_path(spark, sales, SALES_SCHEMA).count()
    args = ["breakout", "--sales", sales, "--archive", archive, "--catalog", sf0001, "--stage", f"{work}/stage",
            "--date", "2019-11-22", "--account", "kestrel sound"]
    assert main(args) == 0
    after = read_path(spark, sales, SALES_SCHEMA)
    assert after.count() > before
    assert after.filter(F.col("fix_upc").isNotNull()).count() > 0
    out = f"{work}/report"
    assert main(["report", "catalog_issues", "--tables", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(os.path.join(sf0001, "bundle.parquet")).count()


def test_parser_knows_the_options():
    args = parser().parse_args(
        ["backfill", "--sales", "s", "--archive", "a", "--catalog", "c", "--stage", "x", "--requests", "r",
         "--pricing", "allocated", "--track-lineage"]
    )
    assert args.pricing == "allocated" and args.track_lineage and not args.keep_unmatched


def test_from_an_empty_folder_to_a_breakout(spark, sf0001):
    """The single steps give the same tables as one set-up, which can be repeated."""
    work = tempfile.mkdtemp(prefix="unbundler-steps-")
    sales = f"{work}/shop_sales.parquet"
    assert main(["create-tables", "--tables", work]) == 0
    assert main(["load-catalog", "--source", sf0001, "--tables", work]) == 0
    assert main(["ingest", "--source", f"{sf0001}/shop_sales.parquet", "--sales", sales, "--quarantine", f"{work}/quarantine"]) == 0
    assert main(["breakout", "--sales", sales, "--archive", f"{work}/bundle_archive.parquet", "--catalog", work,
                 "--stage", f"{work}/stage", "--date", "2019-11-22", "--account", "kestrel sound"]) == 0
    root = tempfile.mkdtemp(prefix="unbundler-set-up-")
    counts = {r["object_name"]: r["row_count"] for r in set_up(spark, sf0001, root).collect()}
    assert counts == {r["object_name"]: r["row_count"] for r in set_up(spark, sf0001, root).collect()}
    assert counts["shop_sales"] == read_path(spark, sales, SALES_SCHEMA).count()
    assert counts["bundle_archive"] == select_bundle_sales(spark, sf0001).count() > 0
    assert counts["bundle_lines"] == bundle_lines(spark, sf0001).count()
    assert counts["bundle_item_totals"] == bundle_item_totals(spark, sf0001).count()
