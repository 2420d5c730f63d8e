"""Estimating the sales that site reports lack.

A site's sales of a SKU are taken as a level plus noise. The level moves a little every week, and nothing is known of where it starts. How much it moves,
relative to the noise, is chosen for each series by likelihood from a few values. A missing week gets the level expected from all known weeks, before
and after it: a Kalman filter forward in time, then a smoother backward, for many series at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandsmith.operators.history import full_grid, latest_report_per_key, valid_reports
from demandsmith.session import ship_package

#: Variances of the level's weekly step that are tried, as multiples of the noise's variance.
STEP_VARIANCES = np.array([0.0, 0.01, 0.1, 1.0])
#: Log-likelihoods that differ by less are equal; the steadier level wins.
EQUAL = 1e-6


def expected_levels(weeks: np.ndarray, sales: np.ndarray) -> np.ndarray:
    """The expected level of every week, given all known sales of its series.

    One row a series, one column a report in order of time; ``weeks`` has their times, ``sales`` is NaN where unknown. Shorter series are
    filled up with their last week and NaN. Series without known sales stay NaN.
    """
    series, length = sales.shape
    gaps = np.diff(weeks, axis=1, prepend=weeks[:, :1])[:, :, None]
    known = ~np.isnan(sales)
    begun = np.zeros((series, 1), bool)
    # Level and its variance in units of the noise's, for every step variance.
    level, variance = np.zeros((2, series, len(STEP_VARIANCES)))
    levels, variances = np.zeros((2, length, series, len(STEP_VARIANCES)))
    errors, spread = np.zeros_like(level), np.zeros_like(level)
    for t in range(length):
        seen = known[:, t:t + 1]
        value = np.where(seen, sales[:, t:t + 1], 0.0)
        variance = variance + STEP_VARIANCES * gaps[:, t]
        error, total = value - level, variance + 1
        counts = seen & begun
        errors += np.where(counts, error**2 / total, 0)
        spread += np.where(counts, np.log(total), 0)
        level = np.where(counts, level + error * variance / total, np.where(seen, value, level))
        variance = np.where(counts, variance / total, np.where(seen, 1.0, variance))
        begun |= seen
        levels[t], variances[t] = level, variance
    number = np.maximum(1, known.sum(1, keepdims=True) - 1)
    with np.errstate(divide="ignore"):
        # A constant series fits every step variance without error.
        likelihood = np.where(errors > 0, -0.5 * (spread + number * np.log(errors / number)), 0.0)
    chosen = np.argmax(likelihood >= likelihood.max(1, keepdims=True) - EQUAL, axis=1)
    rows = np.arange(series)
    first = np.where(known.any(1), known.argmax(1), length)
    out = np.full((series, length), np.nan)
    later = levels[-1, rows, chosen] if length else None
    for t in range(length - 1, -1, -1):
        if t + 1 < length:
            own = variances[t, rows, chosen]
            moved = STEP_VARIANCES[chosen] * gaps[:, t + 1, 0]
            pull = own / np.where(own + moved > 0, own + moved, 1)
            later = np.where(t >= first, levels[t, rows, chosen] + pull * (later - levels[t, rows, chosen]), later)
        out[:, t] = np.where(first < length, later, np.nan)
    return out


def _padded(lists: pa.Array, fill: float | None) -> np.ndarray:
    """Lists as rows of equal length; ``fill`` None repeats the last value."""
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
    out = np.full((len(lists), int(lengths.max(initial=0))), np.nan if fill is None else fill)
    inside = np.arange(out.shape[1]) < lengths[:, None]
    out[inside] = lists.flatten().to_numpy(zero_copy_only=False)
    if fill is None and out.size:
        out = np.where(inside, out, out[np.arange(len(out)), lengths - 1][:, None])
    return out


def estimated_reports(reports: DataFrame) -> DataFrame:
    """Current site reports with ``level``, the expected sales, where Sales is null and the site has sold the SKU in other weeks."""
    ship_package(reports.sparkSession)

    @F.arrow_udf("array<double>")
    def levels(weeks: pa.Array, sales: pa.Array) -> pa.Array:
        found = expected_levels(_padded(weeks, None), _padded(sales, np.nan))
        lengths = weeks.value_lengths().to_numpy(zero_copy_only=False)
        kept = found[np.arange(found.shape[1]) < lengths[:, None]]
        return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(lengths)], pa.int32()), pa.array(kept, from_pandas=True))

    # One value a week and series, however many reports there are.
    series = reports.groupBy("Site", "SKU").agg(F.sort_array(F.collect_list(F.struct("Date", "Sales"))).alias("points"))
    weeks, sales = F.transform("points", lambda p: F.unix_date(p["Date"]) / 7), F.transform("points", lambda p: p["Sales"].cast("double"))
    gaps = F.exists("points", lambda p: p["Sales"].isNull()) & F.exists("points", lambda p: p["Sales"].isNotNull())
    whole = series.where(~gaps).withColumn("levels", F.lit(None).cast("array<double>"))
    both = series.where(gaps).withColumn("levels", levels(weeks, sales)).unionByName(whole)
    points = both.select("Site", "SKU", "levels", F.posexplode("points").alias("k", "p"))
    return points.select("Site", "SKU", "p.Date", "p.Sales", F.when(F.col("p.Sales").isNull(), F.get("levels", "k")).alias("level"))


def fill_missing_sales(site_sales: DataFrame) -> DataFrame:
    """The weekly history with missing sales estimated: ``Sales_Filled`` and the number of ``filled_reports`` for each SKU and week.

    A week is null if all its reports lack sales and none can be estimated, and 0 without reports.
    """
    valid = valid_reports(site_sales)
    # Sales decide before the other figures which report counts, so these need not be shuffled.
    reports = estimated_reports(latest_report_per_key(valid.drop("Promo_Flag", "Marketing_Spend")))
    counted = reports.select("SKU", "Date", F.coalesce(F.col("Sales").cast("double"), "level").alias("sales"), F.col("level").isNotNull().cast("long").alias("filled"), F.lit(1).alias("report"))
    grid = full_grid(valid).select("SKU", "Date", F.lit(None).cast("double").alias("sales"), F.lit(0).cast("long").alias("filled"), F.lit(0).alias("report"))
    sums = counted.unionByName(grid).groupBy("SKU", "Date").agg(F.sum("sales").alias("sales"), F.sum("filled").alias("filled_reports"), F.sum("report").alias("reports"))
    return sums.select("Date", "SKU", F.when(F.col("reports") == 0, 0.0).otherwise(F.col("sales")).alias("Sales_Filled"), "filled_reports")
