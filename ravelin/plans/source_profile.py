"""Profile of the shop's CSV extracts where they lie, before anything is loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ravelin.session import run_database
from ravelin.sources.tables import csv_scan_inferred, external_csv_table

#: Columns of the extracts in file order.
SHOP_EXTRACTS = {
    "shop_orders": "id bigint, created timestamp_ntz, total_price double",
    "purchases": "id bigint, order_id bigint, product_id bigint, variant_id bigint, product_name string, variant_name string, price double, amount bigint, sku string, extracted_at timestamp_ntz",
    "products": "id bigint, brand_id bigint, name string, position_id bigint, extracted_at timestamp_ntz",
    "product_categories": "product_id bigint, category_id bigint, position bigint",
    "categories": "id bigint, parent_id bigint, name string, position_id bigint",
}

#: The reader puts the null value where nothing stands; as a character that no text is, it leaves "" an empty text.
_CSV = {"escape": '"', "multiLine": "true", "nullValue": "\0"}


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: rows, missing values and exact number of distinct values.

    Each row becomes one row per column, and equal values are counted before they are shuffled, so that all
    columns of all tables are measured in one pass and a common value costs one record per task."""
    spark = next(iter(tables.values())).sparkSession
    fields = "source string, column_name string, value string, rows bigint"
    # A column of an empty table has a row as well.
    values = spark.createDataFrame([(source, column, None, 0) for source, df in tables.items() for column in df.columns], fields)
    for source, df in tables.items():
        # Adding zero turns -0.0 into 0.0, which is the same number.
        text = lambda f: (F.col(f.name) + 0.0 if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else F.col(f.name)).cast("string")
        cells = F.array(*[F.struct(F.lit(f.name).alias("column_name"), text(f).alias("value")) for f in df.schema.fields])
        values = values.unionByName(df.select(F.lit(source).alias("source"), F.explode(cells).alias("c")).select("source", "c.*", F.lit(1).cast("long").alias("rows")))
    counted = values.groupBy("source", "column_name", "value").agg(F.sum("rows").alias("rows"))
    return counted.groupBy("source", "column_name").agg(
        F.sum("rows").alias("row_count"), F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("rows"))), F.lit(0)).alias("null_count"),
        F.count("value").alias("distinct_count"))


def profile_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of the extracts `<folder>/<table>` (CSV with a header; a quote inside quotes is doubled, nothing between
    two commas is NULL and two quotes are an empty text), read in place through external tables."""
    database = run_database(spark, "extracts")
    return column_profile({
        name: external_csv_table(spark, f"{database}.{name}", f"{folder.rstrip('/')}/{name}", T.StructType.fromDDL(columns), **_CSV)
        for name, columns in SHOP_EXTRACTS.items()})


def inferred_types(spark: SparkSession, folder: str) -> DataFrame:
    """The type that the values of every column of the extracts suggest, beside the declared one, to see where a file does
    not hold what its schema says. Every file is read whole."""
    rows = []
    for name, columns in SHOP_EXTRACTS.items():
        declared = {f.name: f.dataType.simpleString() for f in T.StructType.fromDDL(columns).fields}
        found = csv_scan_inferred(spark, f"{folder.rstrip('/')}/{name}", **_CSV)
        rows += [(name, column, declared.get(column), kind) for column, kind in found.dtypes]
    return spark.createDataFrame(rows, "source string, column_name string, declared_type string, inferred_type string")


_COUNTS = "SELECT '{0}' AS source, '{1}' AS column_name, count(*) AS row_count, count(*) - count({1}) AS null_count, count(DISTINCT {1}) AS distinct_count FROM {0}"
SHOP_SOURCE_PROFILE_SQL = "\nUNION ALL ".join(_COUNTS.format(table, column.split()[0]) for table, columns in SHOP_EXTRACTS.items() for column in columns.split(", "))
