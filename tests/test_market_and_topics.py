import pytest
from pyspark.sql import functions as F

from ravelin.operators.hierarchy import fewest_steps
from ravelin.plans import churn, monitor, shop, wine
from tests.helpers import assert_same_rows

CASES = [
    (shop.product_basket_pairs, shop.PRODUCT_BASKET_PAIRS_SQL),
    (monitor.topic_dependency_map, monitor.TOPIC_DEPENDENCY_MAP_SQL),
    (wine.wine_market_summary, wine.WINE_MARKET_SUMMARY_SQL),
]


@pytest.fixture(params=["sf_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    assert_same_rows(job(spark, folder), sql, folder)


def test_fewest_steps_over_chain_cycle_and_shortcut(spark):
    links = spark.createDataFrame([(1, 2), (2, 3), (3, 4), (4, 5), (1, 4), (8, 9), (9, 8)], "start int, end int")
    got = {(r.start, r.end): r.steps for r in fewest_steps(links).collect()}
    assert got == {(1, 2): 1, (1, 3): 2, (1, 4): 1, (1, 5): 2, (2, 3): 1, (2, 4): 2, (2, 5): 3, (3, 4): 1, (3, 5): 2, (4, 5): 1,
                   (8, 9): 1, (9, 8): 1, (8, 8): 2, (9, 9): 2}
    assert fewest_steps(links.limit(0)).isEmpty()


def test_latency_percentiles_have_the_right_rank(spark, folder):
    latencies = monitor.delivery_latencies(monitor.monitor_records(spark, folder)).toPandas()
    hours = latencies.groupby(["group", "topic", latencies["produced"] // 3_600_000])["latency"].apply(list).to_dict()
    rows = monitor.delivery_latency_percentiles(spark, folder).withColumn("hour", F.expr("unix_millis(hour) div 3600000")).collect()
    assert {(r.group, r.topic, r.hour) for r in rows} == set(hours)
    for r in rows:
        values = hours[r.group, r.topic, r.hour]
        assert r.reads == len(values)
        for share, value in ((0.5, r.p50_ms), (0.95, r.p95_ms)):
            assert sum(v <= value for v in values) >= (share - 0.01) * len(values)
            assert sum(v < value for v in values) <= (share + 0.01) * len(values)


def test_churn_model_beats_the_larger_class_on_held_out_clients(spark, sf_dir):
    splits = {r.split: r for r in churn.churn_model_holdout(spark, sf_dir).collect()}
    assert set(splits) == {"train", "holdout"}
    assert splits["train"].accuracy >= splits["train"].majority_share
    assert splits["holdout"].clients < 200 or splits["holdout"].accuracy >= splits["holdout"].majority_share
