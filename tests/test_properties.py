"""Properties of the pricing and breakout operators over generated inputs."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import catalog, sale, sales_frame
from unbundler.operators.breakout import expand_parents, remove_parents, select_parents
from unbundler.operators.pricing import SPLIT_AMOUNTS, allocate_amounts
from tests.builders import DAY

# Generated, made-up amounts, titles and account spellings for the properties below.
cents = st.integers(min_value=-500_000, max_value=500_000)
prices = st.one_of(st.none(), st.integers(min_value=0, max_value=5_000).map(lambda c: c / 100))
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(
    amounts=st.lists(st.tuples(cents, cents, cents, cents), min_size=1, max_size=4),
    item_prices=st.lists(prices, min_size=1, max_size=5),
)
def test_allocation_conserves_every_amount(spark, amounts, item_prices):
    items = [(i + 1, f"U{i % 3}", f"item {i}", 1, p) for i, p in enumerate(item_prices)]
    rows = [
        sale(recordseq=k + 1, net_sales=a / 100, gross_sales=b / 100, taxes=c / 100, discounts=-abs(d) / 100, net_quantity=(k % 3) - 1)
        for k, (a, b, c, d) in enumerate(amounts)
    ]
    parents = sales_frame(spark, rows)
    kids = allocate_amounts(parents, catalog(spark, items=items))
    sums = kids.groupBy("parent_recordseq").agg(*[F.sum(F.round(F.col(a) * 100)).alias(a) for a in SPLIT_AMOUNTS])
    want = parents.select(F.col("recordseq").alias("parent_recordseq"), *[F.round(F.col(a) * 100).alias(a) for a in SPLIT_AMOUNTS])
    assert sums.exceptAll(want).count() == 0 and want.exceptAll(sums).count() == 0


@SETTINGS
@given(
    titles=st.lists(st.sampled_from(["Live (Bundle)", "BUNDLE x", "Unbundled", "Album", None]), min_size=1, max_size=8),
    accounts=st.lists(st.sampled_from(["Harbour Tapes", "HARBOUR TAPES  ", "Acmé", "Other", None]), min_size=8, max_size=8),
)
def test_breakout_row_counts(spark, titles, accounts):
    rows = [sale(recordseq=i + 1, product_title=t, accountname=accounts[i]) for i, t in enumerate(titles)]
    sales = sales_frame(spark, rows)
    parents = select_parents(sales, DAY, "harbour tapes")
    kept = remove_parents(sales, parents, DAY, "harbour tapes")
    children = expand_parents(parents, catalog(spark))
    n_parents = parents.count()
    assert kept.count() + n_parents == sales.count()
    assert children.count() == 4 * parents.filter(F.col("product_id").isNotNull()).count()
    assert parents.filter(F.lower("product_title").contains("bundle")).count() == n_parents
