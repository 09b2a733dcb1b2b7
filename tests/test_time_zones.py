import pytest

from ravelin.plans import churn, edits, monitor, vault
from tests.helpers import assert_same_rows

CASES = [
    (vault.purchase_satellite_load, vault.PURCHASE_SATELLITE_LOAD_SQL),
    (vault.product_hub_load, vault.PRODUCT_HUB_LOAD_SQL),
    (edits.edit_rate_series, edits.EDIT_RATE_SERIES_SQL),
    (monitor.delivery_audit, monitor.DELIVERY_AUDIT_SQL),
    (churn.churn_label, churn.CHURN_LABEL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_results_do_not_depend_on_session_zone(spark, sf_dir, job, sql):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        assert_same_rows(job(spark, sf_dir), sql, sf_dir)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
