"""Churn pipeline: bronze ingest, weekly activity flags (silver), label, gold feature table,
a classifier with a CSV export of customers predicted to leave, and a resumable nightly run.

Features only use activity dated before the cut-off `as_of`; the label only uses activity in
the horizon after it, so the two never overlap.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ravelin.functions import hash_key, ntz_literal
from ravelin.session import read_table, scratch_root
from ravelin.streaming.common import new_attempt

AS_OF = dt.datetime(2001, 1, 1)
HORIZON_DAYS = 182
WEEKS = 4


def ntz(t: dt.datetime) -> Column:
    """A timestamp_ntz literal, independent of the session time zone."""
    return ntz_literal(t)


# -- bronze -------------------------------------------------------------------------------

STATE_SCHEMA = T.StructType([
    T.StructField("load_batch", T.StringType()),
    T.StructField("loaded_after", T.TimestampNTZType()),
    T.StructField("high_water", T.TimestampNTZType()),
])


def read_if_present(spark: SparkSession, schema: T.StructType, path: str) -> DataFrame | None:
    """The table at `path`, or None if nothing was written there yet; other read errors are raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _state(spark: SparkSession, state_path: str) -> DataFrame | None:
    return read_if_present(spark, STATE_SCHEMA, state_path)


def high_water_mark(spark: SparkSession, state_path: str):
    """Latest recorded high-water mark, or None before the first successful load."""
    state = _state(spark, state_path)
    return None if state is None else state.agg(F.max("high_water")).first()[0]


def ingest_since(spark: SparkSession, src: DataFrame, ts_col: str, bronze_path: str, state_path: str,
                 last_loaded: dt.datetime | None = None) -> DataFrame:
    """Append, unchanged, the rows created strictly after `last_loaded` (default: the recorded
    high-water mark). Each run writes a batch folder of its own; the batch, where it started and the
    new mark are recorded only after the write has committed, and nothing is overwritten. A run that
    starts again from an earlier time takes the place of what was loaded from there on (`read_bronze`)."""
    if last_loaded is None:
        last_loaded = high_water_mark(spark, state_path)
    batch = src.where(F.col(ts_col).isNotNull())
    if last_loaded is not None:
        batch = batch.where(F.col(ts_col) > ntz(last_loaded))
    bid = new_attempt()
    path = f"{bronze_path}/load_batch={bid}"
    batch.write.mode("errorifexists").parquet(path)
    mark = spark.read.parquet(path).agg(F.max(ts_col)).first()[0]
    spark.createDataFrame([(bid, last_loaded, mark or last_loaded)], STATE_SCHEMA).write.mode("append").parquet(state_path)
    return read_bronze(spark, bronze_path, state_path, src.columns, ts_col)


def read_bronze(spark: SparkSession, bronze_path: str, state_path: str, columns: list[str], ts_col: str) -> DataFrame:
    """The bronze rows of recorded batches, each once. A batch holds all rows created after its start, so
    of earlier batches only the rows up to that start count. The state has one row per run."""
    start = F.coalesce("loaded_after", ntz(dt.datetime(1000, 1, 1)))
    later = Window.orderBy(F.desc("load_batch")).rowsBetween(Window.unboundedPreceding, -1)
    batches = _state(spark, state_path).select("load_batch", F.min(start).over(later).alias("_restart"))
    rows = spark.read.parquet(bronze_path).withColumn("load_batch", F.col("load_batch").cast("string")).join(batches, "load_batch")
    return rows.where(F.col("_restart").isNull() | (F.col(ts_col) <= F.col("_restart"))).select(*columns)


# -- label --------------------------------------------------------------------------------

def churn_label_frame(tx: DataFrame, key: str, ts: str, as_of: dt.datetime = AS_OF,
                      horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Customers active before `as_of`: their last transaction before it and churn = 1 when
    they have none in [as_of, as_of + horizon). One aggregation pass."""
    start, end = ntz(as_of), ntz(as_of + dt.timedelta(days=horizon_days))
    rows = tx.where(F.col(key).isNotNull() & F.col(ts).isNotNull())
    agg = rows.groupBy(key).agg(
        F.max(F.when(F.col(ts) < start, F.col(ts))).alias("last_before"),
        F.max(F.when((F.col(ts) >= start) & (F.col(ts) < end), 1).otherwise(0)).alias("_active"),
    )
    return agg.where(F.col("last_before").isNotNull()).select(
        key, "last_before", (1 - F.col("_active")).cast("int").alias("churn"))


def churn_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn label of every customer with an order before the cut-off."""
    return churn_label_frame(read_table(spark, data_dir, "orders"), "o_custkey", "o_orderdate")


# -- silver and gold ------------------------------------------------------------------------

def _tagged(sources: Mapping[str, DataFrame]) -> DataFrame:
    frames = [df.select(F.col("key"), F.col("ts"), F.lit(name).alias("src")) for name, df in sources.items()]
    u = frames[0]
    for f in frames[1:]:
        u = u.unionByName(f)
    return u.where(F.col("key").isNotNull() & F.col("ts").isNotNull())


def weekly_activity_flags(sources: Mapping[str, DataFrame], customers: DataFrame, key: str,
                          as_of: dt.datetime = AS_OF, weeks: int = WEEKS) -> DataFrame:
    """One row per customer; `<src>_w<i>` is 1 when the source has a row in week i before
    `as_of` (week i = [as_of - 7i days, as_of - 7(i-1) days)). Sources are (key, ts) frames.
    The rows are cut to the flagged weeks before one grouped max() per customer."""
    rows = _tagged(sources).where((F.col("ts") >= ntz(as_of - dt.timedelta(days=7 * weeks))) & (F.col("ts") < ntz(as_of)))
    flags = []
    for name in sources:
        for i in range(1, weeks + 1):
            lo, hi = ntz(as_of - dt.timedelta(days=7 * i)), ntz(as_of - dt.timedelta(days=7 * (i - 1)))
            hit = (F.col("src") == name) & (F.col("ts") >= lo) & (F.col("ts") < hi)
            flags.append(F.max(F.when(hit, 1).otherwise(0)).alias(f"{name}_w{i}"))
    per_key = rows.groupBy("key").agg(*flags)
    cust = customers.select(F.col(key)).distinct()
    out = cust.join(per_key, cust[key] == per_key["key"], "left")
    return out.select(key, *[F.coalesce(F.col(f"{n}_w{i}"), F.lit(0)).alias(f"{n}_w{i}")
                             for n in sources for i in range(1, weeks + 1)])


def source_presence(sources: Mapping[str, DataFrame], as_of: dt.datetime = AS_OF) -> DataFrame:
    """Keys that have at least one row of every source before `as_of`."""
    rows = _tagged(sources).where(F.col("ts") < ntz(as_of))
    per_key = rows.groupBy("key").agg(F.count_distinct("src").alias("_n"))
    return per_key.where(F.col("_n") == len(sources)).select("key")


def feature_table(flags: DataFrame, presence: DataFrame, label: DataFrame, key: str, label_key: str) -> DataFrame:
    """Gold: the flags of customers present in every source, inner-joined to the label."""
    gold = flags.join(presence, flags[key] == presence["key"], "left_semi")
    lab = label.select(F.col(label_key).alias("_lk"), "churn")
    return gold.join(lab, gold[key] == lab["_lk"]).drop("_lk")


# -- model and export -----------------------------------------------------------------------

def fit_churn_model(gold: DataFrame, key: str, label: str = "churn", max_depth: int = 5):
    """A decision tree on the week flags. Leaves predict their majority class, so its accuracy
    on the training table is never below the majority-class share."""
    feats = [c for c in gold.columns if c not in (key, label)]
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=feats, outputCol="features"),
        DecisionTreeClassifier(labelCol=label, featuresCol="features", maxDepth=max_depth, seed=7),
    ])
    return pipe.fit(gold)


def score_churn(model, gold: DataFrame) -> DataFrame:
    """Class-1 probability and the 0/1 prediction (1 exactly when it exceeds 0.5)."""
    out = model.transform(gold)
    p1 = F.get(vector_to_array("probability"), 1)
    return out.withColumn("probability_1", p1).withColumn("prediction", (F.col("probability_1") > 0.5).cast("int"))


EXPORT_SCHEMA = T.StructType([T.StructField("c_custkey", T.LongType()), T.StructField("probability_1", T.DoubleType())])


def predict_export(spark: SparkSession, gold: DataFrame, key: str, path: str) -> DataFrame:
    """Train on the gold table, write the keys predicted to churn as CSV with a header and
    return the export read back."""
    scored = score_churn(fit_churn_model(gold, key), gold)
    export = scored.where(F.col("prediction") == 1).select(F.col(key).alias("c_custkey"), "probability_1")
    export.write.mode("errorifexists").option("header", True).csv(path)
    return spark.read.schema(EXPORT_SCHEMA).option("header", True).csv(path)


# -- held-out accuracy --------------------------------------------------------------------------

def client_activity(spark: SparkSession, data_dir: str, as_of: dt.datetime) -> DataFrame:
    """Per client with a payment before `as_of`: churn, and weekly flags for payments, support calls,
    messages that name a rival bank, and visits to a rival's site."""
    payments, contacts, visits = (read_table(spark, data_dir, name) for name in ("client_payments", "client_contacts", "site_visits"))
    names_rival = lambda text: F.lower(text).rlike("velora|kandor")
    dated = lambda df, time: df.select(F.col("client_id").alias("key"), F.col(time).alias("ts"))
    sources = {
        "payment": dated(payments, "paid_at"),
        "call": dated(contacts.where("kind = 'call'"), "contacted_at"),
        "rival_message": dated(contacts.where((F.col("kind") == "message") & names_rival("body")), "contacted_at"),
        "rival_visit": dated(visits.where(names_rival("host")), "visited_at"),
    }
    label = churn_label_frame(payments, "client_id", "paid_at", as_of).select("client_id", "churn")
    return weekly_activity_flags(sources, label, "client_id", as_of).join(label, "client_id")


def churn_model_holdout(spark: SparkSession, data_dir: str, as_of: dt.datetime = dt.datetime(2025, 7, 1)) -> DataFrame:
    """Accuracy of the churn model on the clients it was trained on and on the fifth that was held out by a
    hash of their id, each next to the share of the larger class."""
    scratch_root(spark)
    clients = client_activity(spark, data_dir, as_of).withColumn("split", F.when(hash_key("client_id") % 5 == 0, "holdout").otherwise("train")).checkpoint()
    model = fit_churn_model(clients.where("split = 'train'").drop("split"), "client_id", max_depth=3)
    right = F.avg((F.col("prediction") == F.col("churn")).cast("double"))
    counted = score_churn(model, clients).groupBy("split").agg(F.count("*").alias("clients"), F.sum("churn").alias("churned"), right.alias("accuracy"))
    majority = F.greatest("churned", F.col("clients") - F.col("churned")) / F.col("clients")
    return counted.select("split", "clients", "churned", majority.alias("majority_share"), "accuracy")


# -- nightly run ------------------------------------------------------------------------------

LAYERS = ["bronze", "silver", "label", "gold", "export"]
LOG_SCHEMA = T.StructType([
    T.StructField("layer", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("path", T.StringType()),
])


def completed_layers(spark: SparkSession, log_path: str) -> dict:
    """Layers recorded as finished in the run log: layer -> (row_count, output folder)."""
    log = read_if_present(spark, LOG_SCHEMA, log_path)
    done = {}
    for r in sorted(log.collect() if log is not None else [], key=lambda r: r["path"]):
        done.setdefault(r["layer"], (r["row_count"], r["path"]))
    return done


def nightly_run(spark: SparkSession, night_root: str, steps: Mapping, fail_at: str | None = None) -> DataFrame:
    """Run the layers in dependency order. A step is called with a fresh output folder and the
    folders of the layers already finished, writes its layer there and returns its row count;
    the run log then records the layer. A rerun skips recorded layers; a failed run resumes at
    the failed layer in a new folder (its partial attempt is never read). `fail_at` stops before
    a layer, for exercising resumption."""
    log_path = f"{night_root}/_run_log"
    done = completed_layers(spark, log_path)
    paths = {layer: p for layer, (_, p) in done.items()}
    for layer in LAYERS:
        if layer in done:
            continue
        if layer == fail_at:
            raise RuntimeError(f"stopped before layer {layer}")
        out = f"{night_root}/{layer}/attempt={uuid.uuid4().hex[:12]}"
        n = steps[layer](out, paths)
        spark.createDataFrame([(layer, int(n), out)], LOG_SCHEMA).write.mode("append").parquet(log_path)
        paths[layer] = out
    done = completed_layers(spark, log_path)
    return spark.createDataFrame([(k, v[0]) for k, v in done.items()], "layer string, row_count bigint")


CHURN_LABEL_SQL = """
SELECT o_custkey, max(o_orderdate) FILTER (WHERE o_orderdate < TIMESTAMP '2001-01-01') AS last_before,
       CASE WHEN count(*) FILTER (WHERE o_orderdate >= TIMESTAMP '2001-01-01'
                                   AND o_orderdate < TIMESTAMP '2001-01-01' + INTERVAL 182 DAY) > 0 THEN 0 ELSE 1 END AS churn
FROM orders WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL
GROUP BY o_custkey HAVING count(*) FILTER (WHERE o_orderdate < TIMESTAMP '2001-01-01') > 0
"""
