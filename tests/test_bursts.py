import datetime as dt
from collections import defaultdict

import pytest

from ravelin.plans.bursts import burst_alerts, incident_burst_alerts
from ravelin.session import read_table

WEEK = dt.timedelta(days=7)


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_alerts_equal_a_plain_walk_over_all_times(spark, request, folder):
    folder = request.getfixturevalue(folder)
    groups = defaultdict(list)
    for row in read_table(spark, folder, "incidents").distinct().collect():
        district = (row.district or "").strip(" ").upper()
        if district and row.offense_code is not None:
            groups[district, row.offense_code].append(row.occurred_on_date)
    expected = []
    for group, times in groups.items():
        alerts = []
        for t in sorted(set(times)):
            near = sum(t - WEEK < other <= t for other in times)
            if near >= 3 and not any(t - WEEK < a for a in alerts):
                alerts.append(t)
                expected.append((*group, t, near))
    assert expected
    assert sorted(map(tuple, incident_burst_alerts(spark, folder).collect())) == sorted(expected)


def test_rows_without_a_time_are_ignored(spark):
    rows = [("A", 1, None, 5), ("A", 1, dt.datetime(2025, 1, 1), 1), ("A", 1, dt.datetime(2025, 3, 1), 2), ("A", 1, dt.datetime(2025, 3, 2), 1)]
    counts = spark.createDataFrame(rows, "district string, offense_code int, at timestamp_ntz, n bigint")
    assert [tuple(r) for r in burst_alerts(counts).collect()] == [("A", 1, dt.datetime(2025, 3, 2), 3)]
