"""Break out one batch of sales: archive its bundle lines and replace them by item lines.

The job changes two tables that share no transaction: the archive (append
only) and the sales table (partitioned by ``filedate``). It therefore runs in
three steps, each recorded by a marker under the run's stage folder:

1. **stage**: snapshot the parents, then build the archive rows, the numbered
   children and the new content of the ``filedate`` partition, all from the
   snapshot, and write them under the stage folder. Text that would not fit
   the archive fails the job here, before anything is written.
2. **publish the archive**: append the staged archive rows, skipping any that
   an interrupted attempt already appended.
3. **publish the sales**: overwrite only the batch's ``filedate`` partition with
   the staged content; other accounts' rows of that date are part of it.

A restart with the same run id continues from the first step without a marker
and never recomputes what was staged, so the tables end exactly as after one
undisturbed run. The archive is published before the sales table, so a stop
in between loses no parent: it is archived and still in place.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from unbundler.functions.text import account_key, has_variant, is_bundle_title, is_earlier_item_line, text_key
from unbundler.operators.breakout import (
    ARCHIVED_TEXT,
    CHILD_COLUMNS,
    archive_rows,
    expand_parents,
    expansion_lines,
    remove_parents,
    select_parents,
)
from unbundler.operators.catalog import Catalog
from unbundler.operators.ids import number_stored_rows
from unbundler.operators.joins import checked_broadcast
from unbundler.operators.pricing import allocate_amounts, product_shares
from unbundler.schemas import ARCHIVE_COLUMNS, ARCHIVE_SCHEMA, SALES_COLUMNS, check_text_limit, sales_schema, too_long
from unbundler.session import ensure_checkpoint_dir
from unbundler.sources.sales_store import SalesStore
from unbundler.sources.sinks import append_rows, finish_swap, path_exists, publishing, replace_table, write_marker, write_table
from unbundler.sources.tables import read_path

# Order in which new children are numbered; rows that tie on all four are identical.
CHILD_ID_ORDER = ["parent_recordseq", "variant_id", "product_title", "net_sales"]

# What tells this run's item lines from another's that took the same ids.
OWN_ITEM_COLUMNS = ["recordseq", "filedate", "accountname", "order_id", "product_id", "product_title", "variant_id"]


@dataclass(frozen=True)
class BreakoutOptions:
    """How parents are priced and matched. The defaults reproduce the classic breakout.

    - ``pricing``: ``"catalog"`` gives each child its item's catalog price;
      ``"weighted"`` its share of the bundle price; ``"allocated"`` splits the
      parent's real amounts in cents.
    - ``keep_unmatched``: leave parents that match no catalog line in place,
      unarchived, instead of replacing them by one empty child.
    - ``dedupe_links``: count each item once however many distributor links its bundle has.
    - ``match_variant``: use only the bundle row of the variant sold.
    - ``track_lineage``: never take earlier item lines for parents, and keep
      ``parent_recordseq`` on the sales table.
    - ``archive_once``: do not archive parents again whose id the archive already holds.
    - ``keep_long_text``: leave parents in place whose text is too long for the archive, instead of refusing their batch.
    """

    pricing: str = "catalog"
    keep_unmatched: bool = False
    dedupe_links: bool = False
    match_variant: bool = False
    track_lineage: bool = False
    archive_once: bool = False
    keep_long_text: bool = False


@dataclass
class BreakoutResult:
    sales: DataFrame
    archive: DataFrame
    parents: DataFrame
    children: DataFrame
    unmatched: DataFrame
    run_id: str = ""


def is_long_text() -> Column:
    """Whether the archive could not hold a parent's text."""
    return F.greatest(*[too_long(c).cast("int") for c in ARCHIVED_TEXT.values()]) == 1


def remove_batch_parents(marked: DataFrame, parents: DataFrame) -> DataFrame:
    """Drop sales rows that are parents of any of several batches (by id, still passing the test).

    ``marked`` are sales with ``_expected``: whether a row looks like one of the parents. Nearly always it is one. So ids are
    compared on their own, and only those of rows where the two differ, such as lines loaded since, meet the whole rows.
    """
    key = ["recordseq", "filedate", "account_key"]
    ids = parents.select("recordseq", "filedate", account_key("accountname").alias("account_key")).distinct().withColumn("_gone", F.lit(True))
    lines = marked.filter(is_bundle_title() & has_variant()).select("recordseq", "filedate", account_key("accountname").alias("account_key"), "_expected")
    gone = F.coalesce("_gone", F.lit(False))
    differ = lines.join(ids, key, "left").filter(gone != F.col("_expected")).select(*[F.col(c).alias(f"_{c}") for c in key], gone.alias("_gone")).distinct()
    ensure_checkpoint_dir(marked.sparkSession)
    differ = checked_broadcast(differ.checkpoint(eager=True))
    same = (F.col("recordseq") == F.col("_recordseq")) & (F.col("filedate") == F.col("_filedate")) & (account_key("accountname") == F.col("_account_key"))
    removed = F.col("recordseq").isNotNull() & is_bundle_title() & has_variant() & F.coalesce("_gone", "_expected")
    return marked.join(differ, same, "left").filter(~F.coalesce(removed, F.lit(False)))


@dataclass
class BatchBreakout:
    """One batch breakout run. ``run()`` does all steps; each step can also be called alone."""

    spark: SparkSession
    store: SalesStore
    catalog: Catalog
    filedate: dt.date | None
    account: str | None
    stage_root: str
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex[:12])
    options: BreakoutOptions = field(default_factory=BreakoutOptions)
    created_at: dt.datetime | None = None
    created_by: str | None = None
    # Several batches at once: a frame of (filedate, account_key); replaces filedate and account.
    batches: DataFrame | None = None
    # Lines whose sale the archive holds under another recordseq.
    archived_elsewhere: DataFrame | None = None

    # -- locations ---------------------------------------------------------
    @property
    def stage(self) -> str:
        return f"{self.stage_root.rstrip('/')}/run-{self.run_id}"

    def _part(self, name: str) -> str:
        return f"{self.stage}/{name}"

    def _done(self, step: str) -> bool:
        return path_exists(self.spark, self._part(f"_{step}"))

    def _mark(self, step: str) -> None:
        write_marker(self.spark, self._part(f"_{step}"))

    # -- reading -----------------------------------------------------------
    def sales(self) -> DataFrame:
        return self.store.read_sales(self.spark, sales_schema(self.options.track_lineage))

    def archive(self) -> DataFrame:
        return read_path(self.spark, self.store.archive, ARCHIVE_SCHEMA)

    def snapshot(self) -> DataFrame:
        return read_path(self.spark, self._part("parents"), sales_schema(self.options.track_lineage))

    # -- step 1 --------------------------------------------------------------
    def find_parents(self, sales: DataFrame) -> DataFrame:
        parents = self.find_candidates(sales)
        return parents.filter(~is_long_text()) if self.options.keep_long_text else parents

    def find_candidates(self, sales: DataFrame) -> DataFrame:
        """Bundle lines of the batches, whatever the length of their text."""
        if self.batches is None:
            parents = select_parents(sales, self.filedate, self.account)
        else:
            candidates = sales.filter(is_bundle_title() & has_variant())
            wanted = checked_broadcast(self.batches.select(F.col("filedate").alias("_date"), F.col("account_key").alias("_key")))
            parents = candidates.join(
                wanted,
                (candidates["filedate"] == wanted["_date"]) & (account_key(candidates["accountname"]) == wanted["_key"]),
                "left_semi",
            )
        return parents.filter(self._is_sale())

    def _is_sale(self) -> Column:
        """Whether a bundle line is a sale, not an item line; without lineage all count as sales."""
        if not self.options.track_lineage:
            return F.lit(True)
        return F.col("parent_recordseq").isNull() & ~F.coalesce(is_earlier_item_line(), F.lit(False))

    def _marked(self, sales: DataFrame) -> DataFrame:
        """``sales`` with ``_expected``: whether this run would take the row for a parent and replace it."""
        served = self.request_status().filter("status = 'served'").select(F.col("filedate").alias("_date"), F.col("account_key").alias("_key"), F.lit(True).alias("_served"))
        asked = (F.col("filedate") == F.col("_date")) & (account_key("accountname") == F.col("_key"))
        expected = F.col("_served") & is_bundle_title() & has_variant() & self._is_sale()
        if self.options.keep_long_text:
            expected = expected & ~is_long_text()
        rows = sales.join(checked_broadcast(served.distinct()), asked, "left")
        if self.options.keep_unmatched and not self.options.match_variant:
            rows = rows.join(self._replaced_products().withColumnRenamed("line_key", "_product"), text_key("product_id") == F.col("_product"), "left")
            expected = expected & F.col("_product").isNotNull()
        return rows.select(*sales.columns, F.coalesce(expected, F.lit(False)).alias("_expected"))

    def _replaced_products(self) -> DataFrame:
        """``line_key`` of the products whose sales can be replaced by item lines."""
        lines = product_shares(self.catalog) if self.options.pricing == "allocated" else expansion_lines(self.catalog)
        return checked_broadcast(lines.select("line_key").distinct())

    def matched(self, parents: DataFrame, how: str) -> DataFrame:
        """Parents that have (``left_semi``) or lack (``left_anti``) a catalog line."""
        opts = self.options
        keys = expansion_lines(self.catalog, dedupe_links=opts.dedupe_links).select("line_key", "variant_key")
        if opts.match_variant:
            keys = keys.distinct()
            cond = (text_key(parents["product_id"]) == keys["line_key"]) & (
                text_key(parents["variant_id"]) == keys["variant_key"]
            )
        else:
            keys = keys.select("line_key").distinct()
            cond = text_key(parents["product_id"]) == keys["line_key"]
        return parents.join(checked_broadcast(keys), cond, how)

    def replaced(self, parents: DataFrame) -> DataFrame:
        """The parents that this run archives and replaces: all, or with ``keep_unmatched`` those with a catalog line.

        Where amounts are allocated, the lines must have a weight to share them by.
        """
        if not self.options.keep_unmatched:
            return parents
        if self.options.pricing == "allocated":
            return parents.join(self._replaced_products(), text_key("product_id") == F.col("line_key"), "left_semi")
        return self.matched(parents, "left_semi")

    def to_archive(self, parents: DataFrame) -> DataFrame:
        """Those of the parents that get an archive row."""
        rows = self.replaced(parents)
        if self.archived_elsewhere is not None:
            rows = rows.join(self.archived_elsewhere, "recordseq", "left_anti")
        return rows.join(self.archive().select("recordseq"), "recordseq", "left_anti") if self.options.archive_once else rows

    def stage_run(self) -> None:
        """Snapshot the parents and stage everything the two publishes need."""
        if self._done("staged"):
            return
        opts = self.options
        snapshot = self.take_snapshot()

        # Ranges of parents keep the order in which their item lines are sorted below, so that Spark need not compute the item
        # lines twice and shuffle them for it.
        replaced = self.replaced(snapshot).repartitionByRange("recordseq")

        at = self.created_at or dt.datetime.now().replace(microsecond=0)
        write_table(archive_rows(self.to_archive(snapshot), at, self.created_by), self._part("archive"))

        if opts.pricing == "allocated":
            children = allocate_amounts(replaced, self.catalog)
        else:
            children = expand_parents(
                replaced,
                self.catalog,
                dedupe_links=opts.dedupe_links,
                match_variant=opts.match_variant,
                pricing=opts.pricing,
            )
        # Sorted here; they are numbered in this order when the sales are published.
        write_table(children.select(CHILD_COLUMNS).orderBy(*[F.col(c).asc_nulls_first() for c in CHILD_ID_ORDER]), self._part("items"))
        self._mark("staged")

    def batch_sales(self) -> DataFrame:
        """Lines that may be parents: of a single batch, only what its date and account need."""
        if self.batches is not None:
            return self.sales()
        return self.store.read_batch(self.spark, sales_schema(self.options.track_lineage), self.filedate, self.account)

    def take_snapshot(self) -> DataFrame:
        """Write the parents durably under the stage, replacing an earlier snapshot of this run.

        Later reads of the snapshot return these rows even after the sales
        partition is rewritten or an executor is lost, which a cached frame
        does not promise. Over-long archive text fails a single-batch run here,
        before anything else is written.
        """
        parents = self.find_parents(self.batch_sales())
        text = list(ARCHIVED_TEXT.values())
        if self.batches is None:
            check_text_limit(self.to_archive(parents).select(text), text, "archive rows")
        else:
            parents = self.refuse_long_text(parents)
        write_table(parents, self._part("parents"))
        return self.snapshot()

    def undo(self) -> BreakoutResult:
        """Reverse a published run: drop its children, put its parents back, drop its archive rows."""
        if not self._done("published"):
            raise RuntimeError(f"run {self.run_id} was not published; nothing to undo")
        if not self._done("undone"):
            with publishing(self.spark, self.store.sales, self.run_id):
                finish_swap(self.spark, self.store.archive)
                self._put_back()
            self._mark("undone")
        return self.result()

    def _put_back(self) -> None:
        """Write the parents back over the item lines and take this run's rows out of the archive."""
        schema = sales_schema(self.options.track_lineage)
        # A parent that an interrupted undo already put back is taken out first.
        parents = self.replaced(self.snapshot())
        gone = self.children().select("recordseq").unionByName(parents.select("recordseq"))
        dates = parents.select(F.col("filedate").alias("_date")).distinct()
        current = self.sales()
        touched = current.join(dates, current["filedate"] == dates["_date"], "left_semi")
        columns = schema.fieldNames()
        restored = touched.join(gone, "recordseq", "left_anti").select(columns)
        write_table(restored.unionByName(parents.select(columns)), self._part("undo_partition"))
        content = read_path(self.spark, self._part("undo_partition"), schema)
        self.store.replace_dates(content)
        staged_archive = read_path(self.spark, self._part("archive"), ARCHIVE_SCHEMA)
        archive = self.archive()
        cond = [archive[c].eqNullSafe(staged_archive[c]) for c in ARCHIVE_COLUMNS]
        kept_archive = archive.join(staged_archive, cond, "left_anti")
        replace_table(self.spark, kept_archive, self.store.archive, f"undo-{self.run_id}")

    def refuse_long_text(self, parents: DataFrame) -> DataFrame:
        """Record, per requested batch, whether it is served, refused for over-long text, or empty.

        Returns the parents of the batches that can be served.
        """
        keyed = parents.withColumn("account_key", account_key("accountname"))
        per_batch = keyed.groupBy("filedate", "account_key").agg(F.count(F.lit(1)).alias("parents"))
        refusing = (
            self.to_archive(parents).filter(is_long_text())
            .select("filedate", account_key("accountname").alias("account_key"), F.lit(1).alias("_refused")).distinct()
        )
        counted = per_batch.join(refusing, ["filedate", "account_key"], "left")
        status = self.batches.join(counted, ["filedate", "account_key"], "left").select(
            "filedate",
            "account_key",
            F.coalesce("parents", F.lit(0)).cast("bigint").alias("parents"),
            F.when(F.col("_refused") == 1, "refused_long_text")
            .when(F.col("parents").isNull(), "no_parents")
            .otherwise("served")
            .alias("status"),
        )
        write_table(status, self._part("status"))
        refused = self.spark.read.parquet(self._part("status")).filter(F.col("status") == "refused_long_text")
        return keyed.join(refused.select("filedate", "account_key"), ["filedate", "account_key"], "left_anti").drop("account_key")

    # -- step 2 --------------------------------------------------------------
    def publish_archive(self) -> None:
        """Append the staged archive rows that the archive does not hold yet."""
        if self._done("archived"):
            return
        staged = read_path(self.spark, self._part("archive"), ARCHIVE_SCHEMA)
        current = self.archive()
        if self.batches is None and self.filedate is not None:
            current = current.filter(F.col("filedate") == F.lit(self.filedate))
        cond = [staged[c].eqNullSafe(current[c]) for c in ARCHIVE_COLUMNS]
        missing = staged.join(current, cond, "left_anti")
        if missing.limit(1).count() > 0:
            append_rows(missing, self.store.archive)
        self._mark("archived")

    # -- step 3 --------------------------------------------------------------
    def _attempts(self) -> int:
        """How many times item lines were given their ids; more than once only after an interrupted publish."""
        number = 0
        while path_exists(self.spark, self._part(f"children-{number}/_SUCCESS")):
            number += 1
        return number

    def children(self) -> DataFrame:
        """The item lines as last published."""
        return read_path(self.spark, self._part(f"children-{max(0, self._attempts() - 1)}"), sales_schema(True))

    def _without_own_items(self, sales: DataFrame, attempt: int) -> DataFrame:
        """``sales`` without item lines that an interrupted publish of this run, before ``attempt``, already wrote."""
        for number in range(attempt):
            own = read_path(self.spark, self._part(f"children-{number}"), sales_schema(True)).select(OWN_ITEM_COLUMNS)
            cond = [sales[c].eqNullSafe(own[c]) if c != "recordseq" else sales[c] == own[c] for c in OWN_ITEM_COLUMNS]
            sales = sales.join(own, cond, "left_anti")
        return sales

    def publish_sales(self) -> None:
        """Rewrite the touched dates from what the sales table holds now.

        Lines that other runs or loads added since staging stay. This run's parents go, and its item
        lines come in under ids that are still free. Only one run at a time may publish to a table.
        """
        if self._done("published"):
            return
        with publishing(self.spark, self.store.sales, self.run_id):
            self._replace_parents()
        self._mark("published")

    def _replace_parents(self) -> None:
        attempt = self._attempts()
        items = self.spark.read.parquet(self._part("items"))
        start = self.store.reserve_ids(self.spark, items.count(), self.run_id)
        write_table(number_stored_rows(items, start, "recordseq"), self._part(f"children-{attempt}"))
        if self.parent_count() > 0:
            replaced, sales = self.replaced(self.snapshot()), self.sales()
            if self.batches is None:
                touched = self._without_own_items(sales.filter(F.col("filedate") == F.lit(self.filedate)), attempt)
                kept = remove_parents(touched, replaced, self.filedate, self.account)
            else:
                dates = F.broadcast(replaced.select(F.col("filedate").alias("_date")).distinct())
                touched = sales.join(dates, sales["filedate"] == dates["_date"], "left_semi")
                kept = remove_batch_parents(self._marked(self._without_own_items(touched, attempt)), replaced)
            columns = SALES_COLUMNS + (["parent_recordseq"] if self.options.track_lineage else [])
            write_table(kept.select(columns).unionByName(self.children().select(columns)), self._part("partition"))
            content = read_path(self.spark, self._part("partition"), sales_schema(self.options.track_lineage))
            self.store.replace_dates(content)

    def request_status(self) -> DataFrame:
        """Per requested batch: parents found and whether it was served (several-batch runs only)."""
        return self.spark.read.parquet(self._part("status"))

    def parent_count(self) -> int:
        return self.snapshot().count()

    def run(self) -> BreakoutResult:
        self.stage_run()
        self.publish_archive()
        self.publish_sales()
        return self.result()

    def result(self) -> BreakoutResult:
        children = self.children()
        parents = self.snapshot()
        return BreakoutResult(
            sales=self.sales(),
            archive=self.archive(),
            parents=parents,
            children=children,
            unmatched=self.matched(parents, "left_anti"),
            run_id=self.run_id,
        )
