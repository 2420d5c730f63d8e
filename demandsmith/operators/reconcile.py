"""Forecasts of every SKU at every site that agree with the forecasts of SKUs and of sites.

Recent sales of each site and SKU are a first guess. The forecasts wanted are the non-negative ones with the least squared differences from these guesses, and of their sums
from the SKUs' and the sites' own forecasts, each divided by its recent volume. In such a solution every forecast is its guess times 1 - u - v, or 0 if that is negative, with one
correction u for the SKU and one v for the site. They are found in turns, each from sums over the other; a turn leaves at most half of the error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandsmith.operators import cleaning, forecast
from demandsmith.policy import DEFAULT_POLICY, Policy
from demandsmith.session import fresh_folder

#: Corrections that change by less are final.
EXACT = 1e-8


def recent_demand(reports: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Mean weekly sales, ``b``, of every site and SKU over the last horizon of weeks, where above 0."""
    last = reports.agg(F.max("Date")).scalar()
    recent = reports.where(F.col("Date") > F.date_sub(last, 7 * policy.horizon))
    return recent.groupBy("Site", "SKU").agg((F.sum(F.coalesce("Sales", F.lit(0))) / policy.horizon).alias("b")).where("b > 0")


def site_forecasts(reports: DataFrame, weeks: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """A trend forecast, ``t``, of each site's total sales; ``weeks`` are all Dates of the history."""
    totals = reports.groupBy("Site", "Date").agg(F.sum("Sales").alias("sold"))
    # Every site in every week of the history.
    grid = reports.select("Site").distinct().withColumn("Date", F.explode(weeks.agg(F.collect_set("Date")).scalar()))
    series = grid.join(totals, ["Site", "Date"], "left").select(F.col("Site").alias("SKU"), "Date", F.coalesce("sold", F.lit(0)).alias("Sales"))
    found = forecast.forecast_holt_trend(cleaning.clip_outliers(series, policy), policy)
    return found.select(F.col("SKU").alias("Site"), "Date", F.greatest("forecast", F.lit(0.0)).alias("t"))


def _stored(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def reconcile(pairs: DataFrame, skus: DataFrame, sites: DataFrame, rounds: int = 60) -> DataFrame:
    """One ``forecast`` for each row of ``pairs`` (Site, SKU, b) and Date of ``skus`` (SKU, Date, s) or ``sites`` (Site, Date, t).

    A null or missing s or t sets no aim. All Dates, a horizon of weeks, are solved side by side: a pair stays one row, and its SKU and site bring arrays with a
    correction for each Date. Each turn stores its corrections, one row a SKU or site, so lineage stays short.
    """
    folder = fresh_folder(pairs.sparkSession, "reconciled")
    rows, skus, sites = _stored(pairs.select("Site", "SKU", "b"), f"{folder}/pairs"), _stored(skus, f"{folder}/skus"), _stored(sites, f"{folder}/sites")
    dates = [r.Date for r in skus.select("Date").union(sites.select("Date")).where("Date IS NOT NULL").distinct().orderBy("Date").collect()]
    if not dates:
        return rows.select("Site", "SKU", F.lit(None).cast("date").alias("Date"), F.lit(None).cast("double").alias("forecast")).limit(0)
    weeks = range(len(dates))

    def aims(aim: DataFrame, key: str, value: str) -> DataFrame:
        """The recent volume and the aim of each Date."""
        by_date = aim.groupBy(key).agg(*[F.max(F.when(F.col("Date") == day, F.col(value))).alias(f"aim{k}") for k, day in enumerate(dates)])
        found = rows.groupBy(key).agg(F.sum("b").alias("volume")).join(by_date, key, "left")
        return _stored(found.select(key, "volume", F.array(*[f"aim{k}" for k in weeks]).alias("aim")), f"{folder}/{key}")

    def factor(k: int) -> Column:
        return 1 - F.col("u")[k] - F.col("v")[k]

    def turn(key: str, own: str, other: str, both: DataFrame, aim: DataFrame, old: DataFrame) -> DataFrame:
        """The corrections of one side, given the other's. Rows at 0 stay there until the corrections say otherwise."""
        sums = both.groupBy(key).agg(
            *[F.sum(F.when(factor(k) > 0, F.col("b")).otherwise(0.0)).alias(f"n{k}") for k in weeks],
            *[F.sum(F.when(factor(k) > 0, F.col("b") * (1 - F.col(other)[k])).otherwise(0.0)).alias(f"c{k}") for k in weeks])
        new = F.array(*[F.when(F.col("aim")[k].isNull(), 0.0).otherwise((F.col(f"c{k}") - F.col("aim")[k]) / (F.col("volume") + F.col(f"n{k}"))) for k in weeks])
        return (sums.join(aim, key).join(old, key).select(key, new.alias("new"), F.col(own).alias("old"))
                .select(key, F.col("new").alias(own), F.array_max(F.zip_with("new", "old", lambda x, y: F.abs(x - y))).alias("change")))

    of_sku, of_site = aims(skus, "SKU", "s"), aims(sites, "Site", "t")
    zeros = F.array(*[F.lit(0.0)] * len(dates))
    u, v = of_sku.select("SKU", zeros.alias("u")), of_site.select("Site", zeros.alias("v"))
    for k in range(rounds):
        # The side that is summed is joined last, so that its pairs already lie together.
        u = _stored(turn("SKU", "u", "v", rows.join(v, "Site").join(u, "SKU"), of_sku, u), f"{folder}/u={k}").drop("change")
        after = _stored(turn("Site", "v", "u", rows.join(u, "SKU").join(v, "Site"), of_site, v), f"{folder}/v={k}")
        v = after.drop("change")
        if (after.agg(F.max("change")).first()[0] or 0.0) < EXACT:
            break
    met = rows.join(u, "SKU").join(v, "Site")
    forecasts = F.array(*[F.struct(F.lit(day).alias("Date"), (F.col("b") * F.greatest(F.lit(0.0), factor(k))).alias("forecast")) for k, day in enumerate(dates)])
    return met.select("Site", "SKU", F.inline(forecasts))
