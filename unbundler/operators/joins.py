"""Joining sales lines to catalog lines without letting one hot product stall a task.

The catalog is small next to the sales table, so the usual plan broadcasts
it. Its size is checked first: above ``BROADCAST_MAX_ROWS`` the join falls
back to a shuffle join in which both sides carry a salt, so that the sales of
a best-selling product (a tenth or more of all lines) spread over
``SALT_BUCKETS`` tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Catalog lines up to this many rows are broadcast to every task.
BROADCAST_MAX_ROWS = 500_000
# Rows of two or three numbers are broadcast up to this many: a few hundred MB on each executor.
NARROW_MAX_ROWS = 4_000_000
# Number of salt values a hot product's sales are spread over in the shuffle join.
SALT_BUCKETS = 32


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows; stops counting past the limit."""
    return df.limit(max_rows + 1).count() <= max_rows


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows, else unchanged.

    For catalog-derived tables joined to sales: the hint keeps a hot product from
    skewing a shuffle join; past the limit Spark (and its skew-join handling) decides.
    """
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def join_to_catalog(
    sales: DataFrame,
    lines: DataFrame,
    sales_keys: list[Column],
    line_keys: list[str],
    how: str = "left",
    *,
    salt_source: Column | None = None,
    broadcast: bool | None = None,
) -> DataFrame:
    """Equi-join sales rows to catalog lines; ``sales_keys[i]`` matches ``line_keys[i]``.

    NULL keys never match. Key expressions are evaluated once into temporary
    columns, which are dropped again. When the lines do not fit a broadcast,
    each sales row gets a salt from a hash of ``salt_source`` (the record id by
    default) and every catalog line is repeated once per salt value: the result
    is unchanged, but a hot product is split across tasks.
    """
    if broadcast is None:
        broadcast = fits_broadcast(lines)
    names = [f"_key{i}" for i in range(len(sales_keys))]
    keyed = sales.withColumns(dict(zip(names, sales_keys)))
    if broadcast:
        right = F.broadcast(lines)
        cond = [keyed[n] == right[k] for n, k in zip(names, line_keys)]
    else:
        source = salt_source if salt_source is not None else F.col("recordseq")
        keyed = keyed.withColumn("_salt", F.pmod(F.xxhash64(source), F.lit(SALT_BUCKETS)).cast("int"))
        right = lines.withColumn("_line_salt", F.explode(F.sequence(F.lit(0), F.lit(SALT_BUCKETS - 1))))
        cond = [keyed[n] == right[k] for n, k in zip(names, line_keys)]
        cond.append(keyed["_salt"] == right["_line_salt"])
        names = names + ["_salt", "_line_salt"]
    joined = keyed.join(right, cond, how)
    return joined.drop(*names)
