import datetime as dt
import random

from ravelin.plans import incidents, vault
from ravelin.plans.product_history import PRODUCT_HISTORY_LOAD_SQL, ProductHistory, product_history_load
from ravelin.session import run_dir
from tests.helpers import assert_same_rows, duckdb_rows, normalized

PRODUCT = "id bigint, brand_id bigint, name string, position_id bigint, extracted_at timestamp_ntz"


def test_history_matches_sql(spark, sf_dir, odd_dir):
    for folder in (sf_dir, odd_dir):
        assert_same_rows(product_history_load(spark, folder), PRODUCT_HISTORY_LOAD_SQL, folder)


def test_history_over_many_extracts_and_restarts(spark, tmp_path):
    made = random.Random(2)
    times = [dt.datetime(2025, 1, day) for day in range(1, 8)]
    rows = [(i, made.choice([None, 1]), made.choice(["a", "A", None]), 1, t) for t in times for i in range(12) if made.random() < 0.7]
    products, path = spark.createDataFrame(rows, PRODUCT), run_dir(spark, "history")
    products.coalesce(1).write.parquet(str(tmp_path / "products.parquet"))
    products.coalesce(1).toPandas().to_parquet(tmp_path / "flat.parquet")
    for t in times:
        for _ in range(2):  # a new loader each time; the second load changes nothing
            ProductHistory(spark, path).load(products.where(products.extracted_at == t), t)
    found = ProductHistory(spark, path).versions()
    (tmp_path / "sql").mkdir()
    (tmp_path / "flat.parquet").rename(tmp_path / "sql" / "products.parquet")
    assert normalized(found.collect()) == normalized(duckdb_rows(PRODUCT_HISTORY_LOAD_SQL, str(tmp_path / "sql"))[1])
    for t in times:  # the versions that hold at an extract are its rows
        held = [r for r in found.collect() if r.valid_from <= t and (r.valid_to is None or r.valid_to > t)]
        assert sorted((r.product_id, str(r.name), str(r.brand_id)) for r in held) == sorted((r[0], str(r[2]), str(r[1])) for r in rows if r[4] == t)


def test_offence_labels(spark, sf_dir, odd_dir):
    for folder in (sf_dir, odd_dir):
        assert_same_rows(incidents.incident_offence_labels(spark, folder), incidents.INCIDENT_OFFENCE_LABELS_SQL, folder)
    # Most rows have no code, a blank name or a code that is not listed.
    rows = [(None, "Y")] * 500 + [(-5, None), (7, None), (8, "Y"), (1, None), (2, "Y"), (2, None)]
    found = spark.createDataFrame(rows, "offense_code int, shooting string").repartition(4)
    codes = spark.createDataFrame([(1, "Theft - A"), (2, " theft - b"), (7, "  "), (None, "X"), (-5, None)], "code int, name string")
    assert sorted(map(tuple, incidents.labelled_offences(found, codes).collect())) == [("THEFT", 3, 1, 2), ("UNLISTED", 503, 501, 4)]


def test_purchases_wait_for_their_product(spark, sf_dir):
    """The link of a purchase whose product comes in a later extract is found without reading all purchases."""
    load = vault.VaultLoad(spark, sf_dir)
    first, second = load.extracts()[:2]
    load.load_extract(first)
    waiting = load.table("waiting_purchases")
    assert 0 < waiting.count() < load.table("staged_purchases").count() / 2
    load.load_extract(second)
    late = load.table("hub_products").where(f"load_dt = timestamp_ntz'{second}'").selectExpr("hk_id as product_hk_id")
    came = waiting.join(late, "product_hk_id", "left_semi")
    assert came.join(load.table("link_purchases_products"), ["product_hk_id", "purchase_hk_id"], "left_anti").count() == 0
    # A vault from before the table existed gets it filled.
    spark.sql(f"DROP TABLE {load.t('waiting_purchases')}")
    again = vault.VaultLoad(spark, sf_dir, database=load.db)
    assert again.table("waiting_purchases").count() == again.table("staged_purchases").count() - again.table("link_purchases_products").count()
