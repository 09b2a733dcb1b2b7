from pyspark.sql import functions as F

from ravelin.plans import vault
from ravelin.plans.reconciliation import SHOP_LOAD_RECONCILIATION_SQL, shop_load_reconciliation
from ravelin.session import read_table
from tests.helpers import assert_same_rows


def test_every_line_has_one_outcome(spark, sf_dir, odd_dir):
    for folder in (sf_dir, odd_dir):
        assert_same_rows(shop_load_reconciliation(spark, folder), SHOP_LOAD_RECONCILIATION_SQL, folder)
    found = {r.outcome: r for r in shop_load_reconciliation(spark, sf_dir).collect()}
    assert len(found) == 5
    assert sum(r.lines for r in found.values()) == read_table(spark, sf_dir, "purchases").select("id").distinct().count()
    mart = vault.mart_product_revenue(spark, sf_dir)
    units, revenue = mart.agg(*[F.sum(c) for c in mart.columns[-2:]]).first()
    assert found["in_marts"].units == units and abs(found["in_marts"].revenue - revenue) < 1e-6 * abs(revenue)
