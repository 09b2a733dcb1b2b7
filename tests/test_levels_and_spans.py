import datetime as dt
import itertools
from fractions import Fraction

import numpy as np

from ravelin.plans import levels, spans
from ravelin.plans.vault import purchases_incremental_stage
from ravelin.session import read_table
from tests.helpers import assert_same_rows


def plain_periods(counts, least=None):
    """Cuts by adding up all deviations for every place, in fractions."""
    def spread(part):
        mean = Fraction(sum(part), len(part))
        return sum((x - mean) ** 2 for x in part)

    least = 10 * spread(counts) / len(counts) if least is None else least
    gains = [spread(counts) - spread(counts[:k]) - spread(counts[k:]) for k in range(1, len(counts))]
    if not gains or max(gains) <= least:
        return [len(counts)]
    place = gains.index(max(gains)) + 1
    return plain_periods(counts[:place], least) + plain_periods(counts[place:], least)


def test_periods_equal_a_plain_search():
    rng = np.random.default_rng(4)
    series = [np.repeat(rng.integers(0, 9, 4), 15) + rng.integers(0, 3, 60) for _ in range(20)]
    series += [np.array([5]), np.zeros(30, int), np.array([0] * 20 + [9] * 20 + [0] * 20), np.arange(50)]
    for counts in series:
        assert [b - a for a, b in levels.steady_periods(counts)] == plain_periods(counts.tolist())


def test_district_periods_cover_every_day(spark, sf_dir, odd_dir):
    for folder in (sf_dir, odd_dir):
        rows = [r for r in read_table(spark, folder, "incidents").distinct().collect()]
        days = sorted(r.occurred_on_date.date() for r in read_table(spark, folder, "incidents").collect() if r.occurred_on_date)
        found = sorted(map(tuple, levels.incident_level_periods(spark, folder).collect()))
        expected = []
        for district in sorted({(r.district or "").strip(" ").upper() for r in rows} - {""}):
            counts = [0] * ((days[-1] - days[0]).days + 1)
            for r in rows:
                if (r.district or "").strip(" ").upper() == district:
                    counts[(r.occurred_on_date.date() - days[0]).days] += 1
            start = 0
            for a, b in [(a, b) for a, b in levels.steady_periods(np.array(counts))]:
                assert a == start
                start = b
                expected.append((district, days[0] + dt.timedelta(a), days[0] + dt.timedelta(b - 1), sum(counts[a:b]), sum(counts[a:b]) / (b - a)))
            assert start == len(counts)
        assert found == sorted(expected)


def test_distinct_reports_of_every_span(spark, sf_dir, odd_dir):
    for folder in (sf_dir, odd_dir):
        assert_same_rows(spans.incident_reports_by_span(spark, folder), spans.INCIDENT_REPORTS_BY_SPAN_SQL, folder)


def test_price_percentiles_stay_within_a_hundredth(spark, sf_dir):
    lines = [(r.created.date().replace(day=1), r.price) for r in purchases_incremental_stage(spark, sf_dir).select("created", "price").collect()]
    found = {(r.from_month, r.to_month): r for r in spans.price_percentiles_by_span(spark, sf_dir).collect()}
    months = sorted({m for m, _ in lines})
    for first, last in itertools.combinations_with_replacement(months, 2):
        row, prices = found[first, last], np.array([p for m, p in lines if first <= m <= last and p is not None])
        assert row.lines == sum(first <= m <= last for m, _ in lines)
        for value, p in ((row.p50, 0.5), (row.p90, 0.9)):
            assert (prices <= value).mean() >= p - 0.01 and (prices < value).mean() <= p + 0.01


def test_summaries_of_odd_lines(spark):
    rows = [(dt.datetime(2025, 1, 31, 23), None), (dt.datetime(2025, 3, 1), 2.0), (dt.datetime(2025, 3, 1), 4.0), (None, 1.0)]
    lines = spark.createDataFrame(rows, "created timestamp_ntz, price double")
    found = sorted(map(tuple, spans.percentiles_by_span(spans.price_summaries(lines)).collect()))
    jan, feb, mar = (dt.date(2025, m, 1) for m in (1, 2, 3))
    assert found == [(jan, jan, 1, None, None), (jan, feb, 1, None, None), (jan, mar, 3, 2.0, 4.0), (feb, mar, 2, 2.0, 4.0), (mar, mar, 2, 2.0, 4.0)]
    assert spans.percentiles_by_span(spans.price_summaries(lines.limit(0))).count() == 0
