from ravelin.plans import hotspots
from tests.helpers import assert_same_rows


def test_hot_spots_match_sql(spark, sf_dir, odd_dir):
    for folder in (sf_dir, odd_dir):
        assert_same_rows(hotspots.incident_hotspots(spark, folder), hotspots.INCIDENT_HOTSPOTS_SQL, folder)


def test_long_chains_and_corners_are_one_spot(spark):
    # Made-up places: a winding chain of hot cells around the zero meridian, one hot cell apart, and cold cells.
    chain = [(i, i % 7 - 3) for i in range(40)]
    chain = [(y, x) for i, (y, _) in enumerate(chain) for x in ([-3 + k for k in range(7)] if i % 2 == 0 else [3 if i % 4 == 1 else -3])]
    hot, cold = [*chain, (100, 0)], [(200 + 2 * i, 0) for i in range(400)]
    rows = [((y + 0.5) / 500, (x + 0.5) / 500) for y, x in hot for _ in range(9)] + [((y + 0.5) / 500, 0.5 / 500) for y, _ in cold]
    found = hotspots.hot_spots(spark.createDataFrame(rows, "lat double, long double")).collect()
    assert sorted((r.cell_y, r.cell_x, r.cells, r.offences) for r in found) == [(0, -3, len(chain), 9 * len(chain)), (100, 0, 1, 9)]
    assert hotspots.hot_spots(spark.createDataFrame([], "lat double, long double")).count() == 0
