"""Chart data and dashboard figures over the history and the plan."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandsmith.operators import reports


def chart_series(timeline: DataFrame, sku: str, last_months: int = 6, grain: str = "month",
                 max_periods: int = 500) -> DataFrame:
    """SKU filter with fallback, anchor, trailing months, period totals, first periods.

    The anchor is taken over the rows kept by the SKU filter; the period
    totals run from the first to the last kept period, 0 where empty.
    """
    kept = reports.filter_sku_or_all(timeline, sku)
    ranged = reports.filter_last_months(kept, last_months, reports.history_anchor_value(kept))
    totals = reports.resample(ranged, grain)
    return totals.orderBy("period").limit(max_periods)


@dataclass(frozen=True)
class ChartRequest:
    """What to chart: a SKU (None: all), any of three ranges that all hold, and monthly, quarterly or no totals."""

    name: str
    sku: str | None = None
    year: int | None = None
    last_months: int | None = None
    next_months: int | None = None
    grain: str | None = None


def requested_series(timeline: DataFrame, request: ChartRequest) -> DataFrame:
    """The rows or totals of one request. The anchor of relative ranges is taken over the SKU's rows, before any range."""
    kept = reports.filter_sku_or_all(timeline, request.sku) if request.sku else timeline
    anchor = reports.history_anchor_value(kept)
    rows = kept.where(reports.year_range(request.year)) if request.year else kept
    rows = reports.filter_last_months(rows, request.last_months, anchor) if request.last_months else rows
    rows = reports.filter_next_months(rows, request.next_months, anchor) if request.next_months else rows
    if request.grain:
        rows = reports.resample(rows, request.grain).withColumn("SKU", F.lit(None).cast("string"))
    else:
        rows = rows.withColumnRenamed("Date", "period")
    numbers = [F.col(c).cast(t).alias(c) for c, t in reports.RESAMPLE_TYPES.items()]
    return rows.select(F.lit(request.name).alias("request"), "period", "SKU", *numbers)


def dashboard_data(history: DataFrame, plan: DataFrame, weeks: int = 12, k: int = 5) -> DataFrame:
    """Three sections: trailing weekly sales, weekly constrained plan, top planned SKUs."""
    sales = reports.weekly_sales_totals(history, weeks).select(
        F.lit("weekly_sales").alias("section"), F.date_format("Date", "yyyy-MM-dd").alias("label"),
        F.col("total_sales").cast("double").alias("value"), F.lit(None).cast("int").alias("rank"))
    plan_weeks = reports.weekly_plan_totals(plan).select(
        F.lit("weekly_plan").alias("section"), F.date_format("Date", "yyyy-MM-dd").alias("label"),
        F.col("total").alias("value"), F.lit(None).cast("int").alias("rank"))
    top = reports.top_planned_skus(plan, k).select(
        F.lit("top_skus").alias("section"), F.col("SKU").alias("label"),
        F.col("total").alias("value"), "rank")
    return sales.unionByName(plan_weeks).unionByName(top)
