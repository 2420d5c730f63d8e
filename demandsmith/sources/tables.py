"""Reading the raw planning tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandsmith import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw table read with its declared schema, never an inferred one."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(folder, name))


def site_sales(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "site_sales")


def saved_plan(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "saved_plan")


def segment_overrides(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "segment_overrides")


def dated_events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "dated_events")


def offset_events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "offset_events")


def cut_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "cut_requests")


def strategic_skus(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "strategic_skus")
