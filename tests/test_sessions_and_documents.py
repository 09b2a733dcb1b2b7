import datetime as dt

import pytest
from pyspark.sql import functions as F

from ravelin.operators.relational import hot_keys, salted_join
from ravelin.plans import order_documents, sessions, shop
from ravelin.session import read_table
from tests.helpers import assert_same_rows
from tests.test_plans import plan_of


@pytest.fixture(params=["sf_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_edit_sessions(spark, folder):
    assert_same_rows(sessions.edit_sessions(spark, folder), sessions.EDIT_SESSIONS_SQL, folder)


def test_skew_join_report(spark, folder):
    assert_same_rows(shop.purchase_skew_join_report(spark, folder), shop.PURCHASE_SKEW_JOIN_REPORT_SQL, folder)


def test_order_documents(spark, folder):
    documents = order_documents.order_documents(spark, folder)
    assert_same_rows(documents.select("order_id", "header.*", "line_ids", "units", "variants", "part_year", "part_month"),
                     order_documents.ORDER_DOCUMENTS_FLAT_HEADER_SQL, folder)


def test_documents_of_odd_orders(spark, tmp_path):
    day = dt.datetime(2024, 2, 29, 12)
    orders = [(1, day, 5.0), (1, day, 5.0), (2, None, None), (3, day, None), (4, day, 1.0)]
    lines = [(10, 1, 7, "b", 2, day), (10, 1, 7, "a", 3, day + dt.timedelta(1)), (11, 1, 7, None, None, day), (12, 1, 8, "", -1, day),
             (13, 2, 7, None, 4, day), (14, 4, 7, "x", None, day), (15, None, 7, "x", 1, day), (16, 99, 7, "x", 1, day)]
    orders = spark.createDataFrame(orders, "id long, created timestamp_ntz, total_price double")
    lines = spark.createDataFrame(lines, "id long, order_id long, product_id long, variant_name string, amount long, extracted_at timestamp_ntz")
    for name, some in {"odd": lines, "no lines": lines.limit(0)}.items():
        orders.repartition(2).write.parquet(str(tmp_path / name / "shop_orders.parquet"))
        some.repartition(3).write.parquet(str(tmp_path / name / "purchases.parquet"))
        documents = order_documents.order_documents(spark, str(tmp_path / name))
        assert documents.count() == 4
        assert_same_rows(documents.select("order_id", "header.*", "line_ids", "units", "variants", "part_year", "part_month"),
                         order_documents.ORDER_DOCUMENTS_FLAT_HEADER_SQL, str(tmp_path / name))


def test_documents_shuffle_lines_once(spark, sf_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # a join of two large sides
    try:
        plan = plan_of(order_documents.nested_orders(read_table(spark, sf_dir, "shop_orders"), read_table(spark, sf_dir, "purchases")))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("Exchange hashpartitioning") == 2  # orders and lines


def test_large_months_are_split_into_files_sorted_by_order(spark, sf_dir):
    settings = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k", "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        documents = order_documents.order_documents(spark, sf_dir)
    finally:
        for name in settings:
            spark.conf.unset(name)
    files = {}
    for path in documents.inputFiles():
        ids = [r[0] for r in spark.read.parquet(path).select("order_id").collect()]
        assert ids == sorted(ids)
        files.setdefault(path.rsplit("/", 1)[0], []).append(path)
    assert max(map(len, files.values())) > 1


def test_session_goes_on_after_a_gap_of_exactly_the_limit(spark, tmp_path):
    hour, rows = 3_600_000, []
    for user, times in {"a": [5, hour + 5, 2 * hour + 6], "b": [hour - 1, hour, 3 * hour]}.items():
        rows += [(user, t, "#x", "p", 2) for t in times]
    edits = spark.createDataFrame(rows + rows[:1], "username string, createdat long, channel string, wikipage string, bytechange int")
    edits.write.parquet(str(tmp_path / "wiki_edits.parquet"))
    got = sessions.edit_sessions(spark, str(tmp_path)).select("username", F.unix_millis("session_start"), "edits", "pages", "net_bytes")
    assert sorted(map(tuple, got.collect())) == [("a", 5, 2, 1, 4), ("a", 2 * hour + 6, 1, 1, 2), ("b", hour - 1, 2, 1, 4), ("b", 3 * hour, 1, 1, 2)]


def test_sessions_of_odd_edits(spark, tmp_path):
    edit = (5, "#x", "p", "a", "text", 2, True)
    rows = [edit, edit, edit[:4] + (None, 2, True), edit[:4] + (None, 2, True), edit[:4] + ("", 2, True), edit[:6] + (None,),
            (6, None, "p", "a", "text", None, True), (7, "#x", None, "a", "text", 1, True), (8, "#x", "p", "", "text", 1, True),
            (None, "#x", "p", "a", "text", 2, True), (5, "#x", "p", None, "text", 2, True)]
    edits = spark.createDataFrame(rows, "createdat long, channel string, wikipage string, username string, commitmessage string, bytechange int, isbot boolean")
    for name, frame in {"odd": edits, "empty": edits.limit(0)}.items():
        frame.repartition(3).write.parquet(str(tmp_path / name / "wiki_edits.parquet"))
        assert_same_rows(sessions.edit_sessions(spark, str(tmp_path / name)), sessions.EDIT_SESSIONS_SQL, str(tmp_path / name))
    got = sessions.edit_sessions(spark, str(tmp_path / "odd")).select("username", "edits", "pages", "net_bytes")
    assert sorted(map(tuple, got.collect())) == [("", 1, 1, 1), ("a", 6, 1, 9)]


def test_sessions_shuffle_whole_edits_once_for_copies_and_join(spark, sf_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # a join of two large sides
    try:
        plan = plan_of(sessions.edit_sessions(spark, sf_dir))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(shuffles) == 6 and not any("commitmessage" in line for line in shuffles)


def test_hot_key_is_joined_in_many_tasks(spark):
    lines = spark.range(4000).withColumn("k", F.when(F.col("id") % 2 == 0, 1).otherwise(F.col("id")))
    lookup = spark.range(4000).select(F.col("id").alias("k"), (F.col("id") * 10).alias("v"))
    hot = hot_keys(lines.groupBy("k").count(), "k")
    assert [r[0] for r in hot.collect()] == [1]
    joined = salted_join(lines, lookup, "k", "id", hot)
    assert sorted(map(tuple, joined.collect())) == sorted(map(tuple, lines.join(lookup, "k").collect()))
    plain = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}  # a join of two large sides
    for name, value in plain.items():
        spark.conf.set(name, value)
    try:
        tasks = joined.where("k = 1").select(F.spark_partition_id()).distinct().count()
    finally:
        for name in plain:
            spark.conf.unset(name)
    assert tasks > 4
