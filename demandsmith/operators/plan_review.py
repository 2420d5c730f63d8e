"""Looking back at plans and stressing them: versions, accuracy, sites, scenarios and single weeks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandsmith.functions.columns import finite_or_null
from demandsmith.operators import capacity as limits
from demandsmith.policy import DEFAULT_POLICY, Policy
from demandsmith.sources.segments import parse_segment_text

VERSION_NUMBERS = ("Baseline_P50", "Plan", "Constrained_Plan")


def version_rows(plan_versions: DataFrame) -> DataFrame:
    """Distinct rows of saved planning runs, with NaN and infinities as null."""
    return plan_versions.withColumns({c: finite_or_null(c) for c in VERSION_NUMBERS}).distinct()


def compare_plan_versions(plan_versions: DataFrame) -> DataFrame:
    """What the latest planning run changed against the one before, over the weeks that both cover.

    One row per SKU and week: added, dropped, changed or unchanged, with the change of each stage. Runs are ordered by their latest
    creation time, then by id.
    """
    rows = version_rows(plan_versions)
    runs = rows.groupBy("Run_Id").agg(F.max("Created_At").alias("t"), F.min("Date").alias("lo"), F.max("Date").alias("hi"))
    last = runs.orderBy(F.desc("t"), F.desc("Run_Id")).limit(2).withColumn("age", F.row_number().over(Window.orderBy(F.desc("t"), F.desc("Run_Id"))))
    # Two rows at most.
    both = last.withColumns({"from": F.max("lo").over(Window.partitionBy()), "to": F.min("hi").over(Window.partitionBy()), "n": F.count("*").over(Window.partitionBy())})
    picked = rows.join(F.broadcast(both.where("n = 2").select("Run_Id", "age", "from", "to")), "Run_Id").where("Date BETWEEN `from` AND `to`")

    def of(age: int, column: str) -> Column:
        return F.max(F.when(F.col("age") == age, F.col(column)))

    wide = picked.groupBy("SKU", "Date").agg(F.bool_or(F.col("age") == 1).alias("now"), F.bool_or(F.col("age") == 2).alias("then"),
                                             *(of(a, c).alias(f"{c}_{a}") for a in (1, 2) for c in VERSION_NUMBERS))
    differs = ~(F.col("Baseline_P50_1").eqNullSafe(F.col("Baseline_P50_2")) & F.col("Plan_1").eqNullSafe(F.col("Plan_2")) & F.col("Constrained_Plan_1").eqNullSafe(F.col("Constrained_Plan_2")))
    status = F.when(~F.col("then"), "added").when(~F.col("now"), "dropped").when(differs, "changed").otherwise("unchanged")
    return wide.select("SKU", "Date", status.alias("status"), F.col("Constrained_Plan_2").alias("previous_plan"), F.col("Constrained_Plan_1").alias("current_plan"),
                       *((F.col(f"{c}_1") - F.col(f"{c}_2")).alias(n) for c, n in zip(VERSION_NUMBERS, ("baseline_change", "plan_change", "constrained_change"))))


def plan_accuracy(plan_versions: DataFrame, history: DataFrame) -> DataFrame:
    """How far each past run missed actual sales per SKU, before and after events."""
    met = version_rows(plan_versions).select("Run_Id", "SKU", "Date", "Baseline_P50", "Plan").join(history.select("SKU", "Date", "Sales"), ["SKU", "Date"])
    met = met.where("Sales IS NOT NULL AND Baseline_P50 IS NOT NULL AND Plan IS NOT NULL")
    return met.groupBy("Run_Id", "SKU").agg(
        F.count("*").cast("int").alias("weeks"), F.sum("Sales").alias("actual_total"), F.sum("Baseline_P50").alias("baseline_total"), F.sum("Plan").alias("plan_total"),
        F.sum(F.abs(F.col("Baseline_P50") - F.col("Sales"))).alias("baseline_error"), F.sum(F.abs(F.col("Plan") - F.col("Sales"))).alias("plan_error"))


def plan_by_site(plan: DataFrame, reports: DataFrame, weeks: int = 12) -> DataFrame:
    """Spreads each SKU's constrained plan over its sites by their sales of the last ``weeks`` weeks.

    SKUs that no site sold get one row for the site 'unassigned'.
    """
    last = reports.agg(F.max("Date")).scalar()
    volume = reports.where(F.col("Date") > F.date_sub(last, 7 * weeks)).groupBy("SKU", "Site").agg(F.sum(F.coalesce("Sales", F.lit(0))).alias("v")).where("v > 0")
    share = volume.withColumn("share", F.col("v") / F.sum("v").over(Window.partitionBy("SKU"))).select("SKU", "Site", "share")
    spread = plan.select("SKU", "Date", "Constrained_Plan").join(share, "SKU", "left").withColumn("share", F.coalesce("share", F.lit(1.0)))
    return spread.select("SKU", "Date", F.coalesce("Site", F.lit("unassigned")).alias("Site"), "share", (F.col("Constrained_Plan") * F.col("share")).alias("site_plan"))


def scenario_stress_test(plan: DataFrame, strategic: DataFrame, capacity: Column, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """What each week would lose to capacity if the plan, its upside or its downside came true."""
    names = {"Plan": "plan", "Upside": "upside", "Downside": "downside"}
    found = None
    for column, name in names.items():
        cut = limits.allocate_capacity(plan.select("Date", "SKU", F.col(column).alias("Plan")), strategic, capacity, policy)
        one = cut.groupBy("Date").agg(
            F.sum(F.coalesce("Plan", F.lit(0.0))).alias("demand"), F.sum("Cut").alias("cut_volume"), F.count_if(F.col("Cut") > policy.cut_epsilon).alias("skus_cut"),
            F.coalesce(F.sum(F.when(F.col("is_strategic"), F.col("Cut"))), F.lit(0.0)).alias("strategic_cut"))
        one = one.select(F.lit(name).alias("scenario"), "Date", "demand", capacity.alias("capacity"), "cut_volume", "skus_cut", "strategic_cut")
        found = one if found is None else found.union(one)
    return found


def single_week_capacity_check(plan: DataFrame, week: str, capacity: Column) -> DataFrame:
    """Capacity status of one plan week, named as 'yyyy-MM-dd'; other text raises ``ValueError``."""
    day = F.col("Date") == F.lit(dt.date.fromisoformat(week))
    total = plan.where(day).groupBy("Date").agg(F.sum(F.coalesce("Plan", F.lit(0.0))).alias("demand"), F.bool_or(F.coalesce(F.col("Negotiation_Log") != "", F.lit(False))).alias("was_cut"))
    return total.select("Date", "demand", capacity.alias("capacity"), F.greatest(F.col("demand") - capacity, F.lit(0.0)).alias("shortage"), "was_cut")


def readable_overrides(override_log: DataFrame) -> DataFrame:
    """Overrides whose text can be read, with their playbook's columns; SKUs are trimmed and upper-cased, and blank ones left out."""
    read = parse_segment_text(override_log.withColumn("SKU", F.upper(F.regexp_replace("SKU", r"^\s+|\s+$", "")))).where("parse_ok AND SKU <> ''")
    return read.select("SKU", "_p.segment", "_p.is_strategic", "_p.model_family", "_p.features", "Loaded_At", "Override_Id")


def current_overrides(override_log: DataFrame) -> DataFrame:
    """The latest readable override of every SKU: the last loaded, ties to the larger id.

    The choice is a maximum, so overrides can arrive in any order and number of batches.
    """
    return latest_overrides(readable_overrides(override_log))


def latest_overrides(overrides: DataFrame) -> DataFrame:
    """Of parsed overrides, each SKU's last."""
    facts = ("segment", "is_strategic", "model_family", "features")
    best = overrides.groupBy("SKU").agg(F.max(F.struct("Loaded_At", "Override_Id", *facts)).alias("b"))
    return best.select("SKU", *(f"b.{c}" for c in facts), "b.Loaded_At", "b.Override_Id")
