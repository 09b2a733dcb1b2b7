import pytest

from ravelin.plans import incidents as inc
from tests.helpers import assert_same_rows

CASES = [
    (inc.offense_code_dedup, inc.OFFENSE_CODE_DEDUP_SQL),
    (inc.offense_code_audit, inc.OFFENSE_CODE_AUDIT_SQL),
    (inc.incident_grouping_sets, inc.INCIDENT_GROUPING_SETS_SQL),
    (inc.incident_distinct_counts, inc.INCIDENT_DISTINCT_COUNTS_SQL),
    (inc.incident_monthly_running_total, inc.INCIDENT_MONTHLY_RUNNING_TOTAL_SQL),
    (inc.incident_district_month_grid, inc.INCIDENT_DISTRICT_MONTH_GRID_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_reports_match_sql(spark, sf_dir, job, sql):
    assert_same_rows(job(spark, sf_dir), sql, sf_dir)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_reports_match_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)


def test_profile_matches_sql(spark, sf_dir):
    from ravelin.session import read_table

    df = inc.incident_profile(read_table(spark, sf_dir, "incidents"), read_table(spark, sf_dir, "offense_codes"))
    assert_same_rows(df, inc.INCIDENT_PROFILE_SQL, sf_dir)


def test_profile_edge_cases(spark):
    # Invented rows: NULL district, unknown and NULL codes, a repeated code, ties, few types.
    incidents = spark.createDataFrame(
        [
            ("I1", 1, None, 2024, 1, 42.0, -71.0),
            ("I2", 1, None, 2024, 2, None, None),
            ("I3", 2, None, 2024, 2, 42.5, -71.5),
            ("I4", 3, " b2", 2024, 1, -1.0, -1.0),
            ("I5", 9, " b2", 2024, 1, 1.0, 1.0),
            ("I6", None, "A", 2024, 1, 1.0, 1.0),
            ("I7", 4, "A", 2024, 3, None, None),
        ],
        "incident_number string, offense_code int, district string, year int, month int, lat double, long double",
    )
    codes = spark.createDataFrame(
        [(1, "THEFT - CAR"), (1, "ALARM - X"), (2, "BURGLARY"), (3, "ASSAULT - A"), (4, None)],
        "code int, name string",
    )
    rows = {r["district"]: r for r in inc.incident_profile(incidents, codes).collect()}
    assert set(rows) == {None, " b2", "A"}
    n = rows[None]
    assert n["crimes_total"] == 3
    assert n["crimes_monthly"] == 1
    assert n["frequent_crime_types"] == "ALARM, BURGLARY"
    assert n["lat"] == pytest.approx(42.25)
    b2 = rows[" b2"]
    assert b2["crimes_total"] == 1 and b2["lat"] == -1.0 and b2["frequent_crime_types"] == "ASSAULT"
    a = rows["A"]
    assert a["crimes_total"] == 1 and a["frequent_crime_types"] is None and a["lat"] is None


def test_report_from_csv_files(spark, odd_dir, tmp_path):
    from ravelin.session import read_table

    for name in ["incidents", "offense_codes"]:
        (read_table(spark, odd_dir, name).write.option("header", True).option("nullValue", "\\N")
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .csv(str(tmp_path / name)))
    out = str(tmp_path / "report")
    df = inc.incident_profile_report(spark, str(tmp_path / "incidents"), str(tmp_path / "offense_codes"), out,
                                     null_value="\\N")
    assert_same_rows(df, inc.INCIDENT_PROFILE_SQL, odd_dir)
    assert len([p for p in (tmp_path / "report").iterdir() if p.name.endswith(".parquet")]) == 1
    with pytest.raises(Exception):
        inc.incident_profile_report(spark, str(tmp_path / "incidents"), str(tmp_path / "offense_codes"), out)
