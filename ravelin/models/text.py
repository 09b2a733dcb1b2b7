"""Sentiment text models: lower-case whitespace tokens, 1,000 hashed term counts (no IDF), and a
random forest or logistic regression. The text clean-up is a pipeline stage, so a saved model
applies the same steps to batch tables and to streams."""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import HashingTF, SQLTransformer, Tokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger(__name__)

NUM_FEATURES = 1000

LABELLED_SCHEMA = T.StructType([
    T.StructField("target", T.IntegerType()),
    T.StructField("id", T.LongType()),
    T.StructField("raw_timestamp", T.StringType()),
    T.StructField("query_status", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("tweet", T.StringType()),
])


def read_labelled_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Headerless CSV of labelled posts with the declared six-column schema.

    Posts may hold line breaks, so each file is read by one task. If none do, set `multi_line` to False:
    large files are then split over many tasks."""
    return spark.read.schema(LABELLED_SCHEMA).option("header", False).option("multiLine", multi_line).option(
        "escape", '"').csv(path)


def with_label(df: DataFrame, target: str = "target", positive: int = 4) -> DataFrame:
    """label 1 when the target is the positive class, else 0 (NULL target included)."""
    return df.withColumn("label", F.when(F.col(target) == positive, 1).otherwise(0))


def label_balance(df: DataFrame) -> DataFrame:
    return with_label(df).groupBy("label").agg(F.count(F.lit(1)).alias("rows"))


def feature_stages(text_col: str = "tweet") -> list:
    return [
        SQLTransformer(statement=f"SELECT *, coalesce({text_col}, '') AS text FROM __THIS__"),
        Tokenizer(inputCol="text", outputCol="words"),
        HashingTF(numFeatures=NUM_FEATURES, inputCol="words", outputCol="features"),
    ]


def term_frequency(df: DataFrame, key: str = "id", text_col: str = "tweet") -> DataFrame:
    """One row per (key, bucket) with tf > 0: token counts in the hashed buckets. Only the
    entries that the sparse vector holds are exploded."""
    pipe = PipelineModel(stages=feature_stages(text_col))
    vector = pipe.transform(df).select(key, F.unwrap_udt("features").alias("v"))
    entries = vector.select(key, F.explode(F.arrays_zip("v.indices", "v.values")).alias("e"))
    return entries.select(key, F.col("e.indices").alias("bucket"), F.col("e.values").alias("tf")).where("tf > 0")


def forest(seed: int = 42, trees: int = 10) -> RandomForestClassifier:
    return RandomForestClassifier(numTrees=trees, seed=seed, labelCol="label", featuresCol="features")


def logistic(max_iter: int = 10, reg: float = 0.001) -> LogisticRegression:
    return LogisticRegression(maxIter=max_iter, regParam=reg, labelCol="label", featuresCol="features")


def fit(df: DataFrame, classifier, text_col: str = "tweet") -> PipelineModel:
    """Fit the feature stages and `classifier` on all labelled rows (no hold-out)."""
    labelled = with_label(df)
    counts = {r["label"]: r["rows"] for r in labelled.groupBy("label").agg(F.count(F.lit(1)).alias("rows")).collect()}
    log.info("class counts: %s", counts)
    return Pipeline(stages=feature_stages(text_col) + [classifier]).fit(labelled)


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add probability_1 (class-1 probability) and prediction = 1 exactly when it exceeds 0.5."""
    out = model.transform(df)
    p1 = F.get(vector_to_array("probability"), 1)
    keep = [c for c in df.columns]
    return out.select(*keep, p1.alias("probability_1")).withColumn(
        "prediction", (F.col("probability_1") > 0.5).cast("int"))


def save(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load(path: str) -> PipelineModel:
    return PipelineModel.load(path)
