"""Segment overrides over time: how often planners changed their minds, and which override was in force at a moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandsmith.operators.plan_review import readable_overrides

NOT_OVERRIDDEN = "not overridden"


def override_history(override_log: DataFrame) -> DataFrame:
    """Per SKU: its overrides, how many changed the label, how many of those went back to an earlier label, and all labels.

    Labels are compared within each day first, then from day to day, so that a SKU with very many overrides is no single task.
    """
    order = ("Loaded_At", "Override_Id")
    log = readable_overrides(override_log).where("segment IS NOT NULL").select("SKU", "segment", *order, F.to_date("Loaded_At").alias("day"))
    before = F.lag("segment").over(Window.partitionBy("SKU", "day").orderBy(*order))
    place = F.struct(*order)
    days = log.withColumn("changed", before != F.col("segment")).groupBy("SKU", "day").agg(
        F.count("*").alias("overrides"), F.count_if("changed").alias("changes"), F.max(F.when(F.col("changed"), F.col("Loaded_At"))).alias("last_change"),
        F.min("Loaded_At").alias("first_at"), F.min_by("segment", place).alias("first"), F.max_by("segment", place).alias("last"), F.collect_set("segment").alias("labels"))
    overnight = F.lag("last").over(Window.partitionBy("SKU").orderBy("day")) != F.col("first")
    days = days.withColumn("overnight", F.coalesce(overnight, F.lit(False)))
    found = days.groupBy("SKU").agg(
        F.sum("overrides").alias("overrides"), (F.sum("changes") + F.count_if("overnight")).alias("changes"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("labels")))).alias("labels"),
        F.max_by("last", "day").alias("segment"), F.max(F.greatest("last_change", F.when(F.col("overnight"), F.col("first_at")))).alias("last_change"))
    # Every label but the first comes in with a change; all other changes are returns.
    returns = (F.col("changes") - F.size("labels") + 1).alias("returns")
    return found.select("SKU", "overrides", "changes", returns, "labels", "segment", "last_change")


def overrides_in_force(override_log: DataFrame, moments: DataFrame) -> DataFrame:
    """The override of each SKU that was in force at each of ``moments`` (columns ``moment`` and ``at``): (moment, SKU, segment).

    That is the last readable one loaded up to and including the moment, ties to the larger id. SKUs without one have no row for the moment. An override falls between
    two moments; only the last of a SKU in each such interval counts, so what is sorted is as long as the list of moments, not as the log.
    """
    at = F.unix_micros("at")
    # One number a moment.
    times = sorted(r[0] for r in moments.where("at IS NOT NULL").select(at).distinct().collect())
    known = F.lit(times) if times else F.array().cast("array<long>")
    log = readable_overrides(override_log).withColumn("slot", F.size(F.filter(known, lambda t: t < F.unix_micros("Loaded_At")))).where(F.col("slot") < len(times))
    last = log.groupBy("SKU", "slot").agg(F.max_by("segment", F.struct("Loaded_At", "Override_Id")).alias("segment"))
    until = F.coalesce(F.lead("slot").over(Window.partitionBy("SKU").orderBy("slot")), F.lit(len(times))) - 1
    valid = last.withColumn("until", until).select("SKU", "segment", F.explode(F.sequence("slot", "until")).alias("slot"))
    return valid.join(moments.select("moment", (F.array_position(known, at) - 1).cast("int").alias("slot")), "slot").select("moment", "SKU", "segment")


def accuracy_by_override(accuracy: DataFrame, plan_versions: DataFrame, override_log: DataFrame) -> DataFrame:
    """The errors of past planning runs by the segment override that was in force when the run was made.

    ``accuracy`` has a row for each run and SKU, as ``plan_review.plan_accuracy`` gives it.
    """
    runs = plan_versions.groupBy(F.col("Run_Id").alias("moment")).agg(F.max("Created_At").alias("at"))
    known = overrides_in_force(override_log, runs).withColumnRenamed("moment", "Run_Id")
    labelled = accuracy.join(known, ["Run_Id", "SKU"], "left").withColumn("segment", F.coalesce("segment", F.lit(NOT_OVERRIDDEN)))
    sums = labelled.groupBy("Run_Id", "segment").agg(
        F.count("*").alias("skus"), F.sum("weeks").alias("weeks"), *(F.sum(c).alias(c) for c in ("actual_total", "baseline_error", "plan_error")))
    return sums.withColumn("error_share", F.when(F.col("actual_total") > 0, F.col("plan_error") / F.col("actual_total")))
