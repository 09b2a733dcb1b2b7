"""Sentiment jobs over labelled posts (`tweets_labelled`): label balance, term frequencies,
forest and logistic models, and rescoring a saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ravelin.models import text
from ravelin.session import has_files, read_table, run_dir
from ravelin.streaming.tweets import run_sliding_counts, score_stream, scoring_report


def labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled posts with their declared schema."""
    return read_table(spark, data_dir, "tweets_labelled", schema=text.LABELLED_SCHEMA)


def tweet_label_balance_from_csv(spark: SparkSession, csv_path: str, multi_line: bool = True) -> DataFrame:
    """Class counts of the binary label, from the headerless CSV export of the posts."""
    return text.label_balance(text.read_labelled_csv(spark, csv_path, multi_line))


def tweet_term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashed term counts (1,000 buckets) of each distinct post, one row per non-empty bucket."""
    posts = labelled(spark, data_dir).dropDuplicates(["id"])
    return text.term_frequency(posts).select("id", F.col("bucket").cast("int"), "tf")


def _train(spark, data_dir, classifier, label):
    posts = labelled(spark, data_dir)
    model = text.fit(posts, classifier)
    text.save(model, run_dir(spark, label) + "/model")
    scored = text.score(model, text.with_label(posts))
    return scored.select("id", F.col("label").cast("int"), "prediction", "probability_1")


def tweet_forest_train(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Fit the 10-tree forest on all posts, save it, and return every post scored."""
    return _train(spark, data_dir, text.forest(seed), "tweet-forest")


def tweet_logistic_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression on the same features: 10 iterations, regularization 0.001."""
    return _train(spark, data_dir, text.logistic(), "tweet-logistic")


def fit_save_reload(spark: SparkSession, data_dir: str, seed: int = 42):
    """Fit the forest, save it, and reload it from its path; returns posts, fitted, reloaded, path."""
    posts = labelled(spark, data_dir)
    model = text.fit(posts, text.forest(seed))
    path = run_dir(spark, "tweet-model") + "/model"
    text.save(model, path)
    return posts, model, text.load(path), path


def tweet_model_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all posts with the model reloaded from its saved path."""
    posts, _, reloaded, _ = fit_save_reload(spark, data_dir)
    return text.score(reloaded, posts).select("id", "prediction", "probability_1")


def deploy_scoring(spark: SparkSession, posts: DataFrame, incoming: str, root: str, seed: int = 42) -> DataFrame:
    """Train and save the forest on `posts`, score the files of posts under `<incoming>/week=<Monday>` as a stream, and
    count the predictions of the last ten seconds. Returns one row per file, with the running total.

    A second call with the same `root` uses the saved model and scores files that are new."""
    if not has_files(spark, f"{root}/model"):
        text.save(text.fit(posts, text.forest(seed)), f"{root}/model")
    score_stream(spark, incoming, f"{root}/model", f"{root}/scored", f"{root}/report", f"{root}/checkpoints/scoring", label="week")
    run_sliding_counts(spark, f"{root}/scored", f"{root}/sliding", f"{root}/checkpoints/sliding")
    return scoring_report(spark, f"{root}/report").select(F.col("label").alias("week"), "posts", "running_total", "positive")


TWEET_LABEL_BALANCE_SQL = """
SELECT CASE WHEN target = 4 THEN 1 ELSE 0 END AS label, count(*) AS rows FROM tweets_labelled GROUP BY 1
"""
