import datetime as dt

from ravelin.plans import clients
from tests.helpers import assert_same_rows


def test_jobs_match_sql(spark, sf_dir, odd_dir):
    for folder in (sf_dir, odd_dir):
        assert_same_rows(clients.client_retention_cohorts(spark, folder), clients.CLIENT_RETENTION_COHORTS_SQL, folder)
        assert_same_rows(clients.rival_offer_followups(spark, folder), clients.RIVAL_OFFER_FOLLOWUPS_SQL, folder)


def test_follow_ups_at_the_edges(spark):
    """Made-up messages and visits: at the same time, just within two weeks, and just too late."""
    day = lambda n: dt.datetime(2025, 1, 1) + dt.timedelta(n)
    contacts = [(1, 7, day(0), "message", "VELORA and kandor"), (1, 7, day(0), "message", "VELORA and kandor"), (2, 7, day(20), "message", "velora"), (3, 7, day(3), "call", "velora"), (4, None, day(3), "message", "velora"), (5, 7, day(3), "message", None)]
    visits = [(1, 7, day(0), "www.Velora.example"), (2, 7, day(14), "kandor.example"), (3, 7, day(33.9), "m.velora.example"), (4, 8, day(1), "kandor.example"), (5, 7, day(21), None)]
    found = clients.follow_ups(spark.createDataFrame(contacts, "id long, client_id long, contacted_at timestamp_ntz, kind string, body string"),
                               spark.createDataFrame(visits, "id long, client_id long, visited_at timestamp_ntz, host string"))
    assert sorted((r.contact_id, r.rival, r.visited_at) for r in found.collect()) == [(1, "kandor", None), (1, "velora", day(0)), (2, "velora", day(33.9))]
