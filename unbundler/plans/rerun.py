"""How repeated breakouts of one batch multiply its rows.

Children keep their parent's product id and variant title, and an item name
that contains 'bundle' makes a child a parent again on the next run. This job
runs the breakout of one batch repeatedly on its own output and counts, per
round, the parents found, the children made and the batch's rows afterwards.
Only the batch's own rows can change, so each round works on those rows alone
and cuts its lineage with a checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from unbundler.functions.text import in_batch
from unbundler.operators.breakout import expand_parents, remove_parents, select_parents
from unbundler.operators.catalog import Catalog
from unbundler.operators.ids import assign_consecutive_ids, max_id
from unbundler.plans.batch import CHILD_ID_ORDER
from unbundler.schemas import SALES_COLUMNS
from unbundler.session import ensure_checkpoint_dir

ROUND_SCHEMA = StructType(
    [
        StructField("round", IntegerType()),
        StructField("parents", LongType()),
        StructField("children", LongType()),
        StructField("batch_rows", LongType()),
    ]
)


def breakout_until_stable(
    spark: SparkSession, sales: DataFrame, catalog: Catalog, filedate, account, max_rounds: int = 3
) -> DataFrame:
    """One row per round: parents found, children made, batch rows after the round."""
    ensure_checkpoint_dir(spark)
    next_id = max_id(sales, "recordseq") + 1
    rows = sales.filter(in_batch(filedate, account)).select(SALES_COLUMNS).checkpoint(eager=True)
    out = []
    for round_no in range(1, max_rounds + 1):
        parents = select_parents(rows, filedate, account).checkpoint(eager=True)
        found = parents.count()
        children = expand_parents(parents, catalog)
        numbered = assign_consecutive_ids(
            children, [F.col(c).asc_nulls_first() for c in CHILD_ID_ORDER], next_id, "recordseq"
        ).select(SALES_COLUMNS)
        made = numbered.count()
        next_id += made
        rows = remove_parents(rows, parents, filedate, account).unionByName(numbered).checkpoint(eager=True)
        batch_rows = rows.count()
        out.append((round_no, found, made, batch_rows))
        if found == 0:
            break
    return spark.createDataFrame(out, ROUND_SCHEMA)
