"""Cutting each plan week back to capacity by what its volume is worth, not by size.

Every plan row has an importance between 0 and 1, the weighted mean of four scores that the plan itself gives:

* revenue: volume, against the week's mean;
* margin: the part of the plan that sells without events, for promotions cost margin;
* service: 1 for strategic SKUs, else 0;
* inventory: how sure demand is, the low forecast as a part of the high one, for unsure demand ends in stock.

Cuts take little from many: they have the least sum of importance x cut² / plan among all that bring the week to capacity. Such cuts follow one price a week:
each row loses the share price / importance of its plan, and no more than all of it. The price comes from the week's volume by
importance, which has three decimals, so that a week has a thousand sums at most, whatever the number of SKUs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandsmith.operators.capacity import capacity_log
from demandsmith.operators.segmentation import flag_strategic
from demandsmith.policy import DEFAULT_POLICY, Policy


def _share(part: Column, whole: Column) -> Column:
    """A part of a whole, between 0 and 1; 0 if either is unknown."""
    return F.coalesce(F.when(whole > 0, F.least(F.lit(1.0), F.greatest(F.lit(0.0), part / whole))), F.lit(0.0))


def with_importance(plan: DataFrame, strategic: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Adds ``revenue``, ``margin``, ``service`` and ``inventory`` scores and the ``importance`` that the policy's weights give them, at least 0.001."""
    volume = F.greatest(F.coalesce("Plan", F.lit(0.0)), F.lit(0.0))
    mean = plan.groupBy("Date").agg(F.avg(volume).alias("mean"))
    rows = flag_strategic(plan, strategic).join(mean, "Date")
    scores = {"revenue": _share(volume, volume + F.col("mean")), "margin": _share(F.col("Baseline_P50"), F.col("Plan")),
              "service": F.col("is_strategic").cast("double"), "inventory": _share(F.col("Baseline_P10"), F.col("Baseline_P90"))}
    weights = {name: getattr(policy, f"{name}_weight") for name in scores}
    total = sum(F.lit(weights[name]) * F.col(name) for name in scores) / sum(weights.values())
    return rows.withColumns(scores).withColumn("importance", F.greatest(F.round(total, 3), F.lit(0.001))).drop("mean")


def policy_weighted_cuts(plan: DataFrame, strategic: DataFrame, capacity: Column, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Every plan row with its scores, ``Cut``, ``Constrained_Plan`` and ``Negotiation_Log``. Weeks within capacity are not cut; rows without volume never are."""
    rows = with_importance(plan.select("Date", "SKU", "Baseline_P10", "Baseline_P50", "Baseline_P90", "Plan"), strategic, policy)
    volume = F.greatest(F.coalesce("Plan", F.lit(0.0)), F.lit(0.0))
    levels = rows.groupBy("Date", "importance").agg(F.sum(volume).alias("volume"), F.sum(F.coalesce("Plan", F.lit(0.0))).alias("demand"))
    week = Window.partitionBy("Date")
    upward = week.orderBy("importance")
    gone = F.coalesce(F.sum("volume").over(upward.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum(F.col("volume") / F.col("importance")).over(upward.rowsBetween(0, Window.unboundedFollowing))
    levels = levels.select("Date", "importance", gone.alias("gone"), left.alias("left"), (F.sum("demand").over(week) - capacity).alias("excess"))
    # At a price equal to a level's importance, all levels up to it are cut whole.
    enough = (F.col("left") > 0) & (F.col("gone") + F.col("importance") * F.col("left") >= F.col("excess"))
    price = F.min_by(F.when(enough, (F.col("excess") - F.col("gone")) / F.col("left")), F.when(enough, F.col("importance")))
    prices = levels.groupBy("Date").agg(F.when(F.max("excess") > 0, F.coalesce(price, F.lit(1.0))).otherwise(0.0).alias("price"))
    cut = volume * F.least(F.lit(1.0), F.col("price") / F.col("importance"))
    done = rows.join(prices, "Date").withColumn("Cut", cut).withColumn("Constrained_Plan", F.col("Plan") - F.col("Cut"))
    return done.select("Date", "SKU", "Plan", "revenue", "margin", "service", "inventory", "importance", "Cut", "Constrained_Plan", capacity_log(F.col("Cut"), policy).alias("Negotiation_Log"))
