"""Exports for charts and the API, and profiles of the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandsmith import schemas
from demandsmith.sources.tables import read_table


def plan_json_records(plan: DataFrame) -> DataFrame:
    """One JSON object per plan row with all ten columns present, nulls as JSON null.

    Expects the output of ``scan_plan_file`` (finite numbers, '' for no log).
    """
    obj = F.to_json(F.struct(*[F.col(c) for c in schemas.PLAN_COLUMNS]),
                    {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"})
    return plan.select(obj.alias("json"))


def write_json_records(records: DataFrame, folder: str) -> None:
    """Overwrite ``folder`` with the records as JSON lines (one object per line)."""
    records.write.mode("overwrite").text(folder)


def read_json_records(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.text(folder).withColumnRenamed("value", "json")


def table_profile(spark: SparkSession, folder: str, names=tuple(schemas.TABLES)) -> DataFrame:
    """Row count, column count and column names of each named table, in schema order.

    Counts come from one aggregate per table (Parquet counts read no column
    data); the schema is the file's own.
    """
    parts = []
    for name in names:
        df = read_table(spark, folder, name)
        file_cols = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet").columns
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count",
            F.lit(len(file_cols)).cast("int").alias("column_count"),
            F.array(*[F.lit(c) for c in file_cols]).alias("column_names")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
