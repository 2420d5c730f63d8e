"""Finding SKUs whose sales drift away from their plan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandsmith.operators.plan_review import version_rows

#: Deviations a week that are no drift, and the sum of all others that is one.
ALLOWANCE, LIMIT = 0.5, 5.0


def forecast_drift(plan_versions: DataFrame, history: DataFrame) -> DataFrame:
    """SKUs whose sales have drifted from the plan: the week in which that was certain, which way, and since when.

    Each week's error against the latest plan is measured in the SKU's own standard deviations. What exceeds the allowance is added up in each direction, and a
    sum that would fall below zero starts anew. The first sum above the limit is a drift.
    """
    latest = version_rows(plan_versions).groupBy("SKU", "Date").agg(F.max_by("Plan", F.struct("Created_At", "Run_Id")).alias("Plan"))
    errors = latest.join(history.select("SKU", "Date", "Sales"), ["SKU", "Date"]).select("SKU", "Date", (F.col("Sales") - F.col("Plan")).alias("e")).where("e IS NOT NULL")
    # One error a week.
    series = errors.groupBy("SKU").agg(F.stddev_samp("e").alias("sd"), F.sort_array(F.collect_list(F.struct("Date", "e"))).alias("points")).where("sd >= 1e-9")

    def grown(total: Column, since: Column, step: Column, day: Column) -> tuple[Column, Column]:
        """A sum after one more week, and the week after it was last zero."""
        return F.greatest(F.lit(0.0), total + step), F.when(total == 0, day).otherwise(since)

    def week(state: Column, point: Column) -> Column:
        z = F.try_divide(point["e"], F.col("sd"))
        high, high_since = grown(state["high"], state["high_since"], z - ALLOWANCE, point["Date"])
        low, low_since = grown(state["low"], state["low_since"], -z - ALLOWANCE, point["Date"])
        going = F.struct(high.alias("high"), high_since.alias("high_since"), low.alias("low"), low_since.alias("low_since"), point["Date"].alias("date"))
        return F.when((state["high"] > LIMIT) | (state["low"] > LIMIT), state).otherwise(going)

    no_day = F.lit(None).cast("date")
    start = F.struct(F.lit(0.0).alias("high"), no_day.alias("high_since"), F.lit(0.0).alias("low"), no_day.alias("low_since"), no_day.alias("date"))
    found = series.withColumn("s", F.aggregate("points", start, week)).where((F.col("s.high") > LIMIT) | (F.col("s.low") > LIMIT))
    above = F.col("s.high") > LIMIT
    found = found.select("SKU", "points", F.col("s.date").alias("drift_date"), F.when(above, "above plan").otherwise("below plan").alias("direction"), F.when(above, F.col("s.high_since")).otherwise(F.col("s.low_since")).alias("start"))
    within = F.filter("points", lambda p: p["Date"].between(F.col("start"), F.col("drift_date")))
    mean = F.aggregate(within, F.lit(0.0), lambda total, p: total + p["e"]) / F.size(within)
    return found.select("SKU", "drift_date", "direction", "start", mean.alias("mean_error"))
