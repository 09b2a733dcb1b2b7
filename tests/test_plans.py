"""Physical-plan checks: no Python row evaluation, broadcasts where intended, pruning."""

import pytest

from ravelin.plans import categories, edits, incidents, monitor, shop, vault_checks
from ravelin.session import read_table

JOBS = [
    incidents.incident_grouping_sets, incidents.incident_distinct_counts, incidents.incident_district_month_grid,
    incidents.offense_code_audit, shop.order_line_coverage, shop.product_top_line, shop.purchase_partition_totals,
    shop.top_revenue_lines, shop.product_price_percentiles, shop.product_snapshot_diff, edits.edit_flag_share_series,
    edits.edit_top_channels, monitor.topic_lineage, monitor.consumer_lag, categories.category_flatten,
    vault_checks.vault_constraint_check,
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_evaluation(spark, sf_dir, job):
    plan = plan_of(job(spark, sf_dir))
    for marker in ["PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"]:
        assert marker not in plan


def test_profile_broadcasts_codes_and_prunes_columns(spark, sf_dir):
    df = incidents.incident_profile(read_table(spark, sf_dir, "incidents"), read_table(spark, sf_dir, "offense_codes"))
    df.collect()
    plan = plan_of(df)
    assert "BroadcastHashJoin" in plan
    assert "ReadSchema: struct<offense_code:int,district:string,year:int,month:int,lat:double,long:double>" in plan


def test_latest_extract_filter_reaches_the_scan(spark, sf_dir):
    plan = plan_of(shop.ordered_products(spark, sf_dir))
    assert "EqualTo(extracted_at,ScalarSubquery" in plan


def test_top_k_is_take_ordered(spark, sf_dir):
    assert "TakeOrderedAndProject" in plan_of(edits.edit_top_pages(spark, sf_dir))


def test_group_limit_before_shuffle(spark, sf_dir):
    df = incidents.incident_profile(read_table(spark, sf_dir, "incidents"), read_table(spark, sf_dir, "offense_codes"))
    assert "WindowGroupLimit" in df._jdf.queryExecution().optimizedPlan().toString() or "WindowGroupLimit" in plan_of(df)
