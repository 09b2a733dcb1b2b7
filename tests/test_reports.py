import pytest

from ravelin.plans import categories, edits, monitor, vault_checks
from tests.helpers import assert_same_rows

CASES = [
    (categories.category_flatten, categories.CATEGORY_FLATTEN_SQL),
    (categories.category_ancestor_paths, categories.CATEGORY_ANCESTOR_PATHS_SQL),
    (vault_checks.vault_constraint_check, vault_checks.VAULT_CONSTRAINT_CHECK_SQL),
    (edits.edit_top_channels, edits.EDIT_TOP_CHANNELS_SQL),
    (edits.edit_top_pages, edits.EDIT_TOP_PAGES_SQL),
    (edits.edit_top_editors, edits.EDIT_TOP_EDITORS_SQL),
    (edits.edit_pages_by_mean_bytes, edits.EDIT_PAGES_BY_MEAN_BYTES_SQL),
    (edits.edit_rate_series, edits.EDIT_RATE_SERIES_SQL),
    (edits.edit_bytes_series, edits.EDIT_BYTES_SERIES_SQL),
    (edits.edit_flag_share_series, edits.EDIT_FLAG_SHARE_SERIES_SQL),
    (monitor.topic_lineage, monitor.TOPIC_LINEAGE_SQL),
    (monitor.consumer_lag, monitor.CONSUMER_LAG_SQL),
    (monitor.delivery_audit, monitor.DELIVERY_AUDIT_SQL),
    (monitor.consumption_gap_alerts, monitor.CONSUMPTION_GAP_ALERTS_SQL),
    (monitor.log_replay_from_offset, monitor.LOG_REPLAY_FROM_OFFSET_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, job, sql):
    assert_same_rows(job(spark, sf_dir), sql, sf_dir)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)


def test_ancestor_walk_stops_on_cycles(spark):
    from ravelin.operators.hierarchy import ancestor_paths

    # Invented tree: 1 <- 2 <- 3, a two-node cycle 5 <-> 6, and 7 whose parent is missing.
    nodes = spark.createDataFrame([(1, 0), (2, 1), (3, 2), (5, 6), (6, 5), (7, 99)], "id bigint, parent_id bigint")
    got = sorted(tuple(r) for r in ancestor_paths(nodes).collect())
    assert got == [(2, 1, 1, 1), (3, 1, 2, 1), (3, 2, 1, 1), (5, 6, 1, 6), (6, 5, 1, 5)]
