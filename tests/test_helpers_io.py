from pyspark.sql import functions as F

from ravelin.functions import nested_employee, register_label_prefix, split_part
from ravelin.operators.relational import join_on_expressions
from ravelin.plans import sql_views
from tests.helpers import assert_same_rows


def test_type_counts_sql_matches(spark, sf_dir):
    assert_same_rows(sql_views.incident_type_counts(spark, sf_dir), sql_views.INCIDENT_TYPE_COUNTS_SQL, sf_dir)


def test_type_counts_sql_on_odd_rows(spark, odd_dir):
    assert_same_rows(sql_views.incident_type_counts(spark, odd_dir), sql_views.INCIDENT_TYPE_COUNTS_SQL, odd_dir)


def test_label_prefix_sql_function(spark):
    register_label_prefix(spark)
    row = spark.sql("SELECT label_prefix('LARCENY - CAR') AS a, label_prefix('TOWED') AS b, "
                    "label_prefix(CAST(NULL AS STRING)) AS c").first()
    assert (row["a"], row["b"], row["c"]) == ("LARCENY", "TOWED", None)


def test_top_types_by_grouped_pandas_function(spark, sf_dir):
    """The three commonest prefixes per district, computed per group in pandas, equal the
    profile's ranking."""
    counts = sql_views.incident_type_counts(spark, sf_dir)

    def top3(pdf):
        pdf = pdf.sort_values(["rows", "prefix"], ascending=[False, True]).head(3)
        return pdf[["district"]].head(1).assign(types=", ".join(pdf["prefix"]))

    by_pandas = counts.groupBy("district").applyInPandas(top3, "district string, types string")
    ranked = counts.where("type_pos <= 3").groupBy("district").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("type_pos", "prefix"))), lambda s: s["prefix"]),
                     ", ").alias("types"))
    assert sorted(map(tuple, by_pandas.collect()), key=repr) == sorted(map(tuple, ranked.collect()), key=repr)


def test_expression_join(spark):
    left = spark.createDataFrame([(1, "M"), (2, "F"), (3, None)], "id int, g string")
    right = spark.createDataFrame([("male", 10), ("female", 20), ("other", 30)], "label string, v int")
    lk = F.when(F.col("g") == "M", "male").when(F.col("g") == "F", "female").otherwise("other")
    out = join_on_expressions(left, right, lk, F.col("label"))
    assert sorted((r["id"], r["v"]) for r in out.collect()) == [(1, 10), (2, 20), (3, 30)]


def test_nested_construction_and_split_part(spark):
    flat = spark.createDataFrame([("Ann", "Toronto", "Ottawa", "Female", 30, 80, "Lead")],
                                 "name string, w1 string, w2 string, g string, age int, py int, t string")
    row = flat.select(nested_employee("name", ["w1", "w2"], "g", "age", {"Python": "py"},
                                      {"Product": F.array("t")}).alias("e")).first()["e"]
    assert row["work_place"] == ["Toronto", "Ottawa"] and row["gender_age"]["age"] == 30
    assert row["skills_score"] == {"Python": 80} and row["depart_title"] == {"Product": ["Lead"]}
    parts = spark.createDataFrame([("a.b.c",)], "s string").select(
        split_part("s", ".", 1).alias("x"), split_part("s", ".", 5).alias("y")).first()
    assert (parts["x"], parts["y"]) == ("b", None)
