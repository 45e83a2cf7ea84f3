"""Plans that keep large sales tables out of shuffles and caches they do not need."""

import datetime as dt
import glob

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameWriter

from tests.builders import DAY, catalog, sale, sales_frame
from unbundler.operators.ids import number_stored_rows
from unbundler.plans import rerun
from unbundler.plans.batch import remove_batch_parents
from unbundler.schemas import SALES_SCHEMA
from unbundler.sources.ingest import with_quarantine_reason, write_sales_table
from unbundler.sources.sinks import laid_out
from unbundler.sources.tables import read_path


def plan_of(df):
    return df._jdf.queryExecution().optimizedPlan().toString(), df._jdf.queryExecution().executedPlan().toString()


def test_stored_rows_are_numbered_in_their_order(spark, tmp_path):
    spark.range(1000).select((F.lit(999) - F.col("id")).alias("a")).repartition(5).orderBy("a").write.parquet(f"{tmp_path}/rows")
    numbered = number_stored_rows(spark.read.parquet(f"{tmp_path}/rows"), 7, "n")
    assert numbered.filter(F.col("n") == F.col("a") + 7).count() == 1000


def test_few_repeated_ids_do_not_shuffle_the_lines(spark):
    lines = with_quarantine_reason(sales_frame(spark, [sale(recordseq=i) for i in (1, 2, 2, None)]))
    assert "SortMergeJoin" not in plan_of(lines)[1]
    assert sorted(str(r.reason) for r in lines.collect()) == ["None", "duplicate_recordseq", "duplicate_recordseq", "null_recordseq"]


def test_stored_lines_are_gathered_by_date(spark):
    assert "RebalancePartitions" in plan_of(laid_out(sales_frame(spark, [sale()])))[0]


def test_storing_lines_shuffles_none(spark, tmp_path, monkeypatch):
    written, parquet = [], DataFrameWriter.parquet

    def watched(writer, path, *args, **kwargs):
        written.append(plan_of(writer._df)[1])
        return parquet(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", watched)
    dates = [DAY, DAY + dt.timedelta(7), None]
    rows = [sale(recordseq=i, filedate=dates[i % 3], accountname=name) for i, name in enumerate(["Other", "Harbour Tapes", "any"] * 4 + ["Last"])]
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    write_sales_table(sales_frame(spark, rows).repartition(4).localCheckpoint(), f"{tmp_path}/sales")
    assert written and not any("Exchange" in plan for plan in written)
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == before
    stored = read_path(spark, f"{tmp_path}/sales", SALES_SCHEMA)
    assert stored.exceptAll(sales_frame(spark, rows)).count() == 0 and stored.count() == len(rows)
    # One file for each date, whatever number of tasks brought its lines, sorted by account.
    files = glob.glob(f"{tmp_path}/sales/filedate=*/*.parquet")
    keys = [pq.ParquetFile(f).read(["account_key"])["account_key"].to_pylist() for f in files]
    assert len(files) == 3 and all(k == sorted(k) for k in keys)


def test_lines_that_only_look_like_parents_stay(spark):
    rows = [sale(recordseq=1), sale(recordseq=2), sale(recordseq=3), sale(recordseq=4, product_title="A single"), sale(recordseq=None)]
    # Line 2 was loaded after the parents were taken; line 3 is a parent that no longer looks like one.
    marked = sales_frame(spark, rows).withColumn("_expected", F.coalesce(F.col("recordseq").isin(1, 2), F.lit(True)))
    parents = sales_frame(spark, [sale(recordseq=1), sale(recordseq=3), sale(recordseq=4), sale(recordseq=2, filedate=DAY + dt.timedelta(7))])
    kept = remove_batch_parents(marked, parents)
    assert "SortMergeJoin" not in plan_of(kept)[1]
    assert {r.recordseq for r in kept.collect()} == {2, 4, None}


def test_repeated_breakouts_take_only_the_rows_of_their_batch(spark, monkeypatch):
    taken, remove_parents = [], rerun.remove_parents

    def counted(rows, *args):
        taken.append(rows.count())
        return remove_parents(rows, *args)

    monkeypatch.setattr(rerun, "remove_parents", counted)
    sales = sales_frame(spark, [sale(recordseq=1), sale(recordseq=2, accountname="Other")])
    assert rerun.breakout_until_stable(spark, sales, catalog(spark), DAY, "harbour tapes", max_rounds=1).first()["batch_rows"] == 4
    assert taken == [1]
