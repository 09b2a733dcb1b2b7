import pytest

from ravelin.plans import vault
from tests.helpers import assert_same_rows, normalized

CASES = [
    (vault.purchases_incremental_stage, vault.PURCHASES_INCREMENTAL_STAGE_SQL),
    (vault.product_staging_merge, vault.PRODUCT_STAGING_MERGE_SQL),
    (vault.product_hub_load, vault.PRODUCT_HUB_LOAD_SQL),
    (vault.purchase_hub_load, vault.PURCHASE_HUB_LOAD_SQL),
    (vault.product_satellite_load, vault.PRODUCT_SATELLITE_LOAD_SQL),
    (vault.purchase_satellite_load, vault.PURCHASE_SATELLITE_LOAD_SQL),
    (vault.purchase_product_link_load, vault.PURCHASE_PRODUCT_LINK_LOAD_SQL),
    (vault.vault_full_load, vault.VAULT_FULL_LOAD_SQL),
    (vault.purchase_wide_refresh, vault.PURCHASE_WIDE_REFRESH_SQL),
    (vault.mart_category_monthly, vault.MART_CATEGORY_MONTHLY_SQL),
    (vault.mart_product_revenue, vault.MART_PRODUCT_REVENUE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, job, sql):
    assert_same_rows(job(spark, sf_dir), sql, sf_dir)


@pytest.mark.parametrize("job,sql", CASES[:8], ids=[c[0].__name__ for c in CASES[:8]])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)


def test_rerun_and_resume_change_nothing(spark, sf_dir):
    v = vault.VaultLoad(spark, sf_dir).load_all()
    before = {n: normalized(v.table(n).collect()) for n in vault.TABLES}
    for e in v.extracts():  # as after a crash before the extract was recorded as loaded
        v.load_extract(e)
    v.stage_purchases(e)
    v.load_link(e)
    after = {n: normalized(v.table(n).collect()) for n in vault.TABLES}
    assert before == after


def test_second_run_loads_nothing_and_keeps_the_bucket_count(spark, sf_dir, monkeypatch):
    first = vault.VaultLoad(spark, sf_dir, buckets=3).load_all()
    again = vault.VaultLoad(spark, sf_dir, database=first.db, buckets=5)
    assert again.buckets == 3
    monkeypatch.setattr(again, "load_extract", lambda e: pytest.fail(f"{e} was loaded before"))
    again.load_all()


def test_wide_table_stays_readable_through_refreshes(spark, sf_dir):
    v = vault.VaultLoad(spark, sf_dir).load_all()
    rows = v.refresh_wide().count()
    v.refresh_wide()
    assert rows and v.table("purchase_wide").count() == rows


def test_merge_upsert_rules(spark):
    from ravelin.operators.upsert import merge_upsert

    target = spark.createDataFrame([(1, "a", "t1"), (2, "b", "t1"), (3, "c", "t1")], "k int, h string, ts string")
    src = spark.createDataFrame([(2, "b", "t2"), (3, "x", "t2"), (4, "d", "t2")], "k int, h string, ts string")
    got = sorted(tuple(r) for r in merge_upsert(target, src, "k", "h").collect())
    assert got == [(1, "a", "t1"), (2, "b", "t1"), (3, "x", "t2"), (4, "d", "t2")]


def test_resume_with_a_new_loader_after_a_partial_extract(spark, sf_dir):
    clean = vault.VaultLoad(spark, sf_dir).load_all()
    partial = vault.VaultLoad(spark, sf_dir)
    e = partial.extracts()[0]
    partial.stage_purchases(e)
    batch = partial.product_batch(e)
    partial.stage_products(batch)
    partial.load_hub_products(batch)
    resumed = vault.VaultLoad(spark, sf_dir, database=partial.db).load_all()
    for name in vault.TABLES:
        assert normalized(resumed.table(name).collect()) == normalized(clean.table(name).collect()), name
