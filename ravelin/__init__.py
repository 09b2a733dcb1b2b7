"""ravelin: batch and streaming analytics jobs expressed as Spark DataFrame plans.

Subpackages:
  sources    readers and writers for CSV, JSON lines, nested delimited text and table layouts
  functions  Column helpers (hash keys, fingerprints, epoch conversions, nested lookups)
  operators  reusable DataFrame transforms (per-key picks, top-k, hierarchies, upserts)
  plans      the analytical jobs, each a function of (spark, data_dir)
  streaming  Structured Streaming jobs over the edit feed and the scored text stream
  models     text and churn classifiers built on pyspark.ml
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming", "models"]
