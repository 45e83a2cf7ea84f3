"""Reports on small made-up sales rows."""

from tests.builders import sale, sales_frame
from unbundler.operators.sales_reports import bundle_title_false_positives, conform_archive_rows


def test_conform_flags_long_text_and_overflowing_amounts(spark):
    # Made-up lines: one fits, one has a 256-character title, one an amount beyond DECIMAL(18,4).
    rows = [
        sale(recordseq=1),
        sale(recordseq=2, product_title="Bundle " + "y" * 249),
        sale(recordseq=3, net_sales=1e15),
        sale(recordseq=4, product_title="Bundle " + "z" * 248),
    ]
    found = sorted((r["recordseq"], r["column_name"], r["problem"]) for r in conform_archive_rows(sales_frame(spark, rows)).collect())
    assert found == [(2, "description", "too_long"), (3, "amount", "overflow")]


def test_false_positive_titles_need_bundle_inside_a_longer_word(spark):
    # Made-up titles.
    titles = ["Unbundled Box", "Live (Bundle)", "BUNDLED set", "bundle-pack", "Ünbundle", "Rebundle bundle", "Bundlé"]
    rows = [sale(recordseq=i + 1, product_title=t, variant_title=None if i == 0 else "M") for i, t in enumerate(titles)]
    got = {r["product_title"]: (r["lines"], r["selectable"]) for r in bundle_title_false_positives(sales_frame(spark, rows)).collect()}
    # "Bundlé" does not contain the marker at all, so it is no bundle title and no false positive either.
    assert got == {"Unbundled Box": (1, 0), "BUNDLED set": (1, 1), "Ünbundle": (1, 1)}
