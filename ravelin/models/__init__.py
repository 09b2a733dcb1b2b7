"""Classifiers built on pyspark.ml pipelines."""
