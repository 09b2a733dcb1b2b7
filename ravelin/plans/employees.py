"""Employee records stored as nested delimited text:
`name|employee_id|work_place|gender_age|skills_score|depart_title` where work_place is an
array, gender_age a struct, skills_score a map of ints and depart_title a map of title arrays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ravelin.session import read_table, run_database, run_dir
from ravelin.sources import nested_text as nt


def parse_employee_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse nested delimited lines into typed nested columns (see the module docstring)."""
    f = F.split(F.col(line_col), "\\|", -1)
    return lines.select(
        F.get(f, 0).alias("name"),
        F.get(f, 1).try_cast("bigint").alias("employee_id"),
        nt.parse_array(F.get(f, 2)).alias("work_place"),
        nt.parse_struct(F.get(f, 3), ["gender", "age"], ["string", "int"]).alias("gender_age"),
        nt.parse_map(F.get(f, 4), nt.int_value).alias("skills_score"),
        nt.parse_map(F.get(f, 5), nt.inner_array_value).alias("depart_title"),
    )


def render_employee_lines(df: DataFrame) -> DataFrame:
    """The inverse of parse_employee_lines: one `line` per row."""
    skills = nt.render_map(
        F.col("skills_score"), lambda v: F.concat(F.lit(nt.KEY_SEP), F.coalesce(v.cast("string"), F.lit(nt.NULL_MARKER)))
    )
    titles = nt.render_map(
        F.col("depart_title"),
        lambda v: F.when(v.isNull(), F.lit("")).otherwise(F.concat(F.lit(nt.KEY_SEP), nt.render_array(v, nt.INNER_SEP))),
    )
    fields = [
        F.col("name"),
        F.coalesce(F.col("employee_id").cast("string"), F.lit(nt.NULL_MARKER)),
        nt.render_array(F.col("work_place")),
        F.when(F.col("gender_age").isNotNull(), nt.render_struct(F.col("gender_age"), ["gender", "age"])),
        F.when(F.col("skills_score").isNotNull(), skills),
        # A map holding only ('', NULL) would render as an empty field, which reads back as an
        # empty map; ',' reads back as exactly that entry.
        F.when(F.col("depart_title").isNotNull(),
               F.when((F.size("depart_title") > 0) & (titles == ""), F.lit(nt.ITEM_SEP)).otherwise(titles)),
    ]
    return df.select(nt.join_fields(fields).alias("line"))


def employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """The employee lines table parsed into nested columns."""
    return parse_employee_lines(read_table(spark, data_dir, "employee_lines"))


def employee_nested_load(spark: SparkSession, data_dir: str, table: str = "employee") -> DataFrame:
    """Parse the lines and overwrite the employee table with them; return the table."""
    db = run_database(spark, "employees")
    employees(spark, data_dir).write.mode("overwrite").saveAsTable(f"{db}.{table}")
    return spark.table(f"{db}.{table}")


def employee_nested_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single elements of the nested columns; anything absent gives NULL."""
    e = employees(spark, data_dir)
    return e.select(
        "name", "employee_id",
        F.get("work_place", 0).alias("wp0"),
        F.get("work_place", 3).alias("wp3"),
        F.col("gender_age.gender").alias("gender"),
        F.col("gender_age.age").alias("age"),
        F.try_element_at("skills_score", F.lit("Python")).alias("python"),
        F.try_element_at("skills_score", F.lit("SQL")).alias("sql"),
        F.get(F.try_element_at("depart_title", F.lit("Product")), 0).alias("product_title0"),
        F.array_contains("work_place", "Toronto").alias("in_toronto"),
    )


def employee_workplace_sets(spark: SparkSession, data_dir: str, gender: str = "Female") -> DataFrame:
    """Distinct work-place lists among employees of one gender, with how many share each."""
    e = employees(spark, data_dir).where((F.col("gender_age.gender") == gender) & F.col("work_place").isNotNull())
    return e.groupBy("work_place").agg(F.count(F.lit(1)).alias("employees"))


def employee_nested_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the parsed rows back as nested text and return them read back and parsed again."""
    path = run_dir(spark, "employee-export")
    nt.write_lines(render_employee_lines(employees(spark, data_dir)), "line", path)
    return parse_employee_lines(nt.read_lines(spark, path))
