import pytest

from ravelin.plans import shop
from tests.helpers import assert_same_rows

CASES = [
    (shop.orphan_purchases, shop.ORPHAN_PURCHASES_SQL),
    (shop.order_line_coverage, shop.ORDER_LINE_COVERAGE_SQL),
    (shop.ordered_products, shop.ORDERED_PRODUCTS_SQL),
    (shop.product_same_name_pairs, shop.PRODUCT_SAME_NAME_PAIRS_SQL),
    (shop.root_category_pairs, shop.ROOT_CATEGORY_PAIRS_SQL),
    (shop.product_top_line, shop.PRODUCT_TOP_LINE_SQL),
    (shop.order_value_conditional, shop.ORDER_VALUE_CONDITIONAL_SQL),
    (shop.busy_products, shop.BUSY_PRODUCTS_SQL),
    (shop.product_price_percentiles, shop.PRODUCT_PRICE_PERCENTILES_SQL),
    (shop.purchase_window_ranks, shop.PURCHASE_WINDOW_RANKS_SQL),
    (shop.purchase_window_offsets, shop.PURCHASE_WINDOW_OFFSETS_SQL),
    (shop.purchase_window_frames, shop.PURCHASE_WINDOW_FRAMES_SQL),
    (shop.purchase_window_ranks_windowed, shop.PURCHASE_WINDOW_RANKS_SQL),
    (shop.purchase_window_offsets_windowed, shop.PURCHASE_WINDOW_OFFSETS_SQL),
    (shop.purchase_window_frames_windowed, shop.PURCHASE_WINDOW_FRAMES_SQL),
    (shop.purchase_partition_totals, shop.PURCHASE_PARTITION_TOTALS_SQL),
    (shop.product_snapshot_diff, shop.PRODUCT_SNAPSHOT_DIFF_SQL),
    (shop.top_revenue_lines, shop.TOP_REVENUE_LINES_SQL),
    (shop.product_regex_projection, shop.PRODUCT_REGEX_PROJECTION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, job, sql):
    assert_same_rows(job(spark, sf_dir), sql, sf_dir)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)


def test_sample_is_poisson_and_repeatable(spark, sf_dir):
    from ravelin.session import read_table

    n = read_table(spark, sf_dir, "purchases").count()
    a = shop.order_line_sample(spark, sf_dir)
    got = a.count()
    assert abs(got - 0.01 * n) <= 5 * (0.01 * n) ** 0.5
    assert sorted(a.collect()) == sorted(shop.order_line_sample(spark, sf_dir).collect())
