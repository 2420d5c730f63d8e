"""Plans whose weeks stay within a given change from one to the next, altered as little as possible.

For each SKU this is the series nearest to the plan, by squared differences, in which every week lies within a share of the week before. It is found exactly, by going
through the weeks once and keeping the slope of the least cost as a function of the last week's value. That slope rises in straight lines, so it is held as
its corners. Going on by one week stretches what lies beyond the cheapest value upward, what lies below it downward, and leaves a flat piece
between them. Going back from the last week then gives each value. All SKUs of a batch go through these steps together.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandsmith.policy import DEFAULT_POLICY, Policy
from demandsmith.session import ship_package


def nearest_within_change(plan: np.ndarray, share: float) -> np.ndarray:
    """The nearest series to each row of ``plan`` in which no value differs from the one before by more than ``share`` of that."""
    rows, weeks = plan.shape
    if weeks < 2:
        return plan.copy()
    low, high = 1 - share, 1 + share
    # Corners (place, slope) of the cost's slope, and how steep it is beyond the first and the last one.
    place, slope = plan[:, :1].copy(), np.zeros((rows, 1))
    first, last = np.full((2, rows), 2.0)
    cheapest = np.zeros((weeks, rows))
    every = np.arange(rows)

    def root() -> np.ndarray:
        """Where the slope is zero."""
        right = (slope < 0).sum(1)
        a, b = np.clip(right - 1, 0, None), np.clip(right, None, slope.shape[1] - 1)
        rise = slope[every, b] - slope[every, a]
        inside = place[every, a] - slope[every, a] * (place[every, b] - place[every, a]) / np.where(rise > 0, rise, 1)
        before, after = place[:, 0] - slope[:, 0] / first, place[:, -1] - slope[:, -1] / last
        return np.where(right == 0, before, np.where(right == slope.shape[1], after, inside))

    for t in range(1, weeks):
        at = root()
        cheapest[t - 1] = np.maximum(0, at)
        # A week after one below zero can't exist: there, only stretching upward is of use.
        down = np.where(at > 0, low, high)
        factor = np.where(place < at[:, None], down[:, None], high)
        place = np.c_[place * factor, at * down, at * high]
        slope = np.c_[slope / factor, np.zeros((rows, 2))]
        order = np.lexsort((slope, place), axis=1)
        place, slope = np.take_along_axis(place, order, 1), np.take_along_axis(slope, order, 1)
        slope += 2 * (place - plan[:, t:t + 1])
        first, last = first / down**2 + 2, last / high**2 + 2
    out = np.empty_like(plan)
    out[:, -1] = np.maximum(0, root())
    for t in range(weeks - 2, -1, -1):
        out[:, t] = np.clip(cheapest[t], out[:, t + 1] / high, out[:, t + 1] / low)
    # A plan within the limit is its own nearest series, to the last digit.
    fits = (np.abs(np.diff(plan, axis=1)) <= share * plan[:, :-1]).all(1)
    return np.where(fits[:, None], plan, out)


def limit_weekly_plan_change(plan: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """``Limited_Plan`` beside each ``Plan``: no week moves by more than the policy's share of the week before.

    Weeks without a plan stay without, and the limit holds between the weeks around them.
    """
    ship_package(plan.sparkSession)

    @F.arrow_udf("array<double>")
    def limited(plans: pa.Array) -> pa.Array:
        lengths = plans.value_lengths().to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths)
        values = plans.flatten().to_numpy(zero_copy_only=False).astype(float)
        for n in np.unique(lengths[lengths > 0]):
            places = (ends[lengths == n] - n)[:, None] + np.arange(n)
            values[places] = nearest_within_change(values[places], policy.max_weekly_change)
        return pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()), pa.array(values))

    # A SKU has a row a week of the plan.
    series = plan.where("Plan IS NOT NULL").groupBy("SKU").agg(F.sort_array(F.collect_list(F.struct("Date", "Plan"))).alias("points"))
    found = series.withColumn("limited", limited(F.col("points.Plan"))).select("SKU", F.explode(F.arrays_zip("points", "limited")).alias("p"))
    known = found.select("SKU", "p.points.Date", "p.points.Plan", F.col("p.limited").alias("Limited_Plan"))
    return known.unionByName(plan.where("Plan IS NULL").select("SKU", "Date", "Plan", F.lit(None).cast("double").alias("Limited_Plan")))
