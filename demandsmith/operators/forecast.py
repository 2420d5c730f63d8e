"""Forecasting every SKU 12 weeks ahead with P10/P50/P90 bands.

Flat models (the mean, and half the mean of positive weeks for intermittent
demand) are plain aggregates. The two exponential smoothing models run in
``mapInPandas``: each SKU's cleaned series, at most one value per history
week, is gathered into an array in Date order and whole batches of SKUs are
fitted together by the NumPy kernels in ``smoothing``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandsmith.functions.columns import floor_at_zero
from demandsmith.operators import smoothing
from demandsmith.operators.cleaning import with_cleaned
from demandsmith.operators.history import with_history
from demandsmith.functions.columns import season_of
from demandsmith.policy import DEFAULT_POLICY, Policy
from demandsmith.session import ship_package

MEAN, INTERMITTENT, HOLT, SEASONAL = "mean", "intermittent", "holt_trend", "seasonal"


def forecast_stats(cleaned: DataFrame) -> DataFrame:
    """Per SKU: last history Date, row and value counts, mean, positive mean, population std."""
    x = F.col("Sales_Cleaned")
    return cleaned.groupBy("SKU").agg(
        F.max("Date").alias("last_date"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count(x).alias("n_values"),
        F.avg(x).alias("mean"),
        F.avg(F.when(x > 0, x)).alias("positive_mean"),
        F.stddev_pop(x).alias("sd"),
    )


def forecast_steps(per_sku: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One row per SKU and step 1..horizon, Date = last history Date + 7 × step."""
    return (per_sku.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(policy.horizon))))
            .withColumn("Date", F.date_add(F.col("last_date"), F.col("step") * 7)))


def forecast_calendar(history: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    last = history.groupBy("SKU").agg(F.max("Date").alias("last_date"))
    return forecast_steps(last, policy).select("SKU", F.col("step").cast("int"), "Date")


def flat_point(stats: DataFrame, model: str) -> DataFrame:
    p = F.col("mean") if model == MEAN else F.lit(0.5) * F.coalesce(F.col("positive_mean"), F.lit(0.0))
    return stats.withColumn("forecast", p).withColumn("model_used", F.lit(model))


def with_bands(points: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """P50 = max(0, p); P10/P90 = max(0, p ∓ k·sd) from the unfloored p."""
    p, sd = F.col("forecast"), F.col("sd")
    k = F.lit(policy.band_multiplier)
    return points.select(
        "*",
        floor_at_zero(p - k * sd).alias("Baseline_P10"),
        floor_at_zero(p).alias("Baseline_P50"),
        floor_at_zero(p + k * sd).alias("Baseline_P90"),
    )


def series_arrays(cleaned: DataFrame) -> DataFrame:
    """Per SKU: ``y``, the cleaned values in Date order (nulls kept), and the last Date.

    The history has one row per SKU and week, so an array holds at most one
    value per history week whatever the number of sites or reports.
    """
    pts = F.sort_array(F.collect_list(F.struct("Date", "Sales_Cleaned")))
    return (cleaned.groupBy("SKU").agg(pts.alias("_pts"))
            .select("SKU",
                    F.element_at("_pts", -1)["Date"].alias("last_date"),
                    F.transform("_pts", lambda s: s["Sales_Cleaned"]).alias("y")))


#: Series fitted at once; each holds a state for every pair of parameters tried.
FIT_SERIES = 256
_FIT_SCHEMA = "SKU string, last_date date, model_used string, step int, forecast double, p1 double, p2 double"


def _fit_batches(model: str, horizon: int, season: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if pdf.empty:
                continue
            ys = [np.asarray(v, dtype=float) if v is not None else np.zeros(0) for v in pdf["y"]]
            lengths = np.array([len(v) for v in ys])
            same = [np.flatnonzero(lengths == n) for n in np.unique(lengths)]
            for idx in (x[k:k + FIT_SERIES] for x in same for k in range(0, len(x), FIT_SERIES)):
                n = lengths[idx[0]]
                y = np.vstack([ys[i] for i in idx]) if n else np.zeros((len(idx), 0))
                if model == HOLT:
                    fc, p1, p2 = smoothing.fit_trend(y, horizon)
                else:
                    fc, p1, p2 = smoothing.fit_season(y, horizon, season)
                yield pd.DataFrame({
                    "SKU": np.repeat(pdf["SKU"].to_numpy()[idx], horizon),
                    "last_date": np.repeat(pdf["last_date"].to_numpy()[idx], horizon),
                    "model_used": model,
                    "step": np.tile(np.arange(1, horizon + 1, dtype=np.int32), len(idx)),
                    "forecast": fc.reshape(-1),
                    "p1": np.repeat(p1, horizon),
                    "p2": np.repeat(p2, horizon),
                })
    return run


def fit_smoothing(arrays: DataFrame, model: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Fits ``model`` (holt_trend or seasonal) to every series of ``arrays``.

    Rows: SKU, last_date, model_used, step, forecast, p1 (alpha), p2 (beta or gamma).
    Callers pass only series the model accepts.
    """
    ship_package(arrays.sparkSession)
    fn = _fit_batches(model, policy.horizon, policy.season_length)
    return arrays.select("SKU", "last_date", "y").mapInPandas(fn, _FIT_SCHEMA)


def _with_values(arrays: DataFrame) -> DataFrame:
    n_values = F.size(F.filter("y", lambda v: v.isNotNull()))
    return arrays.withColumn("n_values", n_values).withColumn("n_rows", F.size("y"))


def forecast_holt_trend(cleaned: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    arrays = _with_values(series_arrays(cleaned)).where(F.col("n_values") >= 2)
    fit = fit_smoothing(arrays, HOLT, policy)
    return fit.select("SKU", F.date_add("last_date", F.col("step") * 7).alias("Date"),
                      "forecast", F.col("p1").alias("alpha"), F.col("p2").alias("beta"))


def forecast_seasonal(cleaned: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    arrays = _with_values(series_arrays(cleaned)).where(
        F.col("n_rows") >= 2 * policy.season_length)
    fit = fit_smoothing(arrays, SEASONAL, policy)
    return fit.select("SKU", F.date_add("last_date", F.col("step") * 7).alias("Date"),
                      "forecast", F.col("p1").alias("alpha"), F.col("p2").alias("gamma"))


def flat_forecast(cleaned: DataFrame, model: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The mean or intermittent flat forecast for every SKU: SKU, Date, forecast."""
    pts = forecast_steps(flat_point(forecast_stats(cleaned), model), policy)
    return pts.select("SKU", "Date", "forecast")


def forecast_bands(cleaned: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    pts = forecast_steps(flat_point(forecast_stats(cleaned), MEAN), policy)
    return with_bands(pts, policy).select("SKU", "Date", "Baseline_P10", "Baseline_P50", "Baseline_P90")


def chosen_models(cleaned: DataFrame, playbooks: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Forecast statistics of every SKU of ``playbooks`` and, as ``kind``, the model its family names.

    ETS uses the seasonal model from two full seasons of rows, the trend model
    below that, and the mean below two values; Croston uses the intermittent
    flat forecast; any other family uses the mean.
    """
    stats = forecast_stats(cleaned).join(
        playbooks.select("SKU", "model_family"), "SKU", "inner")
    fam = F.col("model_family")
    ets = fam == F.lit("ETS")
    kind = (F.when(ets & (F.col("n_values") < 2), F.lit(MEAN))
            .when(ets & (F.col("n_rows") >= 2 * policy.season_length), F.lit(SEASONAL))
            .when(ets, F.lit(HOLT))
            .when(fam == F.lit("Croston"), F.lit(INTERMITTENT))
            .otherwise(F.lit(MEAN)))
    return stats.withColumn("kind", kind)


def baseline_forecast(cleaned: DataFrame, playbooks: DataFrame,
                      policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """P10/P50/P90 for every SKU of ``playbooks`` from its chosen model. Only ETS SKUs enter Python."""
    stats = chosen_models(cleaned, playbooks, policy)
    sd = stats.select("SKU", "sd")

    flat = stats.where(F.col("kind").isin(MEAN, INTERMITTENT))
    flat_pts = (flat.withColumn("forecast", F.when(F.col("kind") == MEAN, F.col("mean"))
                                .otherwise(F.lit(0.5) * F.coalesce(F.col("positive_mean"), F.lit(0.0))))
                .withColumn("model_used", F.col("kind")))
    flat_pts = forecast_steps(flat_pts, policy).select("SKU", "Date", "forecast", "model_used", "sd")

    arrays = series_arrays(cleaned).join(stats.select("SKU", "kind"), "SKU", "inner")
    fitted = []
    for model in (HOLT, SEASONAL):
        part = fit_smoothing(arrays.where(F.col("kind") == model), model, policy)
        fitted.append(part.select("SKU", F.date_add("last_date", F.col("step") * 7).alias("Date"),
                                  "forecast", "model_used"))
    smooth = fitted[0].unionByName(fitted[1]).join(sd, "SKU", "inner")
    points = flat_pts.unionByName(smooth)
    return with_bands(points, policy).select(
        "Date", "SKU", "Baseline_P10", "Baseline_P50", "Baseline_P90", "model_used")


def model_comparison(cleaned: DataFrame, playbooks: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Every model's P50 side by side for each SKU and week, with the facts behind the playbook's choice."""
    out = forecast_calendar(cleaned, policy).select("SKU", "Date")
    models = {"mean_p50": flat_forecast(cleaned, MEAN, policy), "intermittent_p50": flat_forecast(cleaned, INTERMITTENT, policy),
              "trend_p50": forecast_holt_trend(cleaned, policy), "seasonal_p50": forecast_seasonal(cleaned, policy)}
    for name, found in models.items():
        out = out.join(found.select("SKU", "Date", F.when(F.col("forecast").isNotNull(), F.greatest("forecast", F.lit(0.0))).alias(name)), ["SKU", "Date"], "left")
    facts = playbooks.select("SKU", "segment", "source", "model_family", "zero_proportion", "cv")
    kinds = chosen_models(cleaned, playbooks, policy).select("SKU", F.col("kind").alias("model_used"))
    return out.join(kinds, "SKU", "left").join(facts, "SKU", "left").select("SKU", "Date", *models, "model_used", "segment", "source", "model_family", "zero_proportion", "cv")


def promotion_season_fit(cleaned: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Demand without promotion by season, and each SKU's promotion effect, by least squares.

    Subtracting each season's means leaves the effect as one quotient of sums, so plain aggregates fit all SKUs. Returns the sums and
    counts by SKU and Season, and the same by SKU with ``promo_effect``, which is null where no season has weeks both with and without promotion.
    """
    y, p = F.col("Sales_Cleaned"), F.col("Promo_Flag").cast("double")
    rows = cleaned.where(y.isNotNull()).groupBy("SKU", season_of("Date").alias("Season")).agg(
        F.count("*").alias("n"), F.sum(y).alias("y"), F.sum(p).alias("p"), F.sum(p * y).alias("py"), F.sum(p * p).alias("pp"))
    spread = F.sum(F.col("pp") - F.col("p") * F.col("p") / F.col("n"))
    effect = F.when(spread > 1e-9, F.sum(F.col("py") - F.col("p") * F.col("y") / F.col("n")) / spread)
    of_sku = rows.groupBy("SKU").agg(effect.alias("promo_effect"), F.sum("n").alias("all_n"), F.sum("y").alias("all_y"), F.sum("p").alias("all_p"))
    return rows.select("SKU", "Season", "n", "y", "p"), of_sku


def promotion_season_forecast(cleaned: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Forecast at each season's level without promotion, and each SKU's promotion effect."""
    rows, of_sku = promotion_season_fit(cleaned)
    known = F.coalesce("promo_effect", F.lit(0.0))
    weeks = forecast_calendar(cleaned, policy).withColumn("Season", season_of("Date"))
    met = weeks.join(of_sku, "SKU", "left").join(rows, ["SKU", "Season"], "left")
    level = F.coalesce((F.col("y") - known * F.col("p")) / F.col("n"), (F.col("all_y") - known * F.col("all_p")) / F.col("all_n"))
    return met.select("SKU", "Date", F.when(level.isNotNull(), F.greatest(level, F.lit(0.0))).alias("forecast"), "promo_effect")


def backtest(forecast: DataFrame, actual: DataFrame, skus: DataFrame) -> DataFrame:
    """Error and band coverage of a forecast against the sales that came, one row for each of ``skus``."""
    met = forecast.join(actual.select("SKU", "Date", "Sales"), ["SKU", "Date"]).where("Sales IS NOT NULL AND Baseline_P50 IS NOT NULL")
    inside = (F.col("Sales") >= F.col("Baseline_P10") - 1e-6) & (F.col("Sales") <= F.col("Baseline_P90") + 1e-6)
    error, size = F.sum(F.abs(F.col("Sales") - F.col("Baseline_P50"))), F.sum(F.abs("Sales"))
    found = met.groupBy("SKU").agg(F.count("*").cast("int").alias("weeks"), F.sum("Sales").alias("actual_total"), F.sum("Baseline_P50").alias("forecast_total"), error.alias("abs_error"),
                                   F.when(size > 0, error / size).alias("wape"), F.avg(inside.cast("double")).alias("coverage"))
    used = forecast.groupBy("SKU").agg(F.first("model_used").alias("model_used"))
    return skus.join(used, "SKU", "left").join(found, "SKU", "left").select("SKU", "model_used", F.coalesce("weeks", F.lit(0)).alias("weeks"), *found.columns[2:])


# ---------------------------------------------------------------- reference SQL (DuckDB)

_STATS_BODY = """
SELECT SKU, max(Date) AS last_date, avg(Sales_Cleaned) AS mean,
  avg(Sales_Cleaned) FILTER (WHERE Sales_Cleaned > 0) AS positive_mean,
  stddev_pop(Sales_Cleaned) AS sd
FROM cleaned GROUP BY SKU
"""
_STEPS = "CROSS JOIN (SELECT unnest(range(1, 13)) AS step) h"

FORECAST_CALENDAR_SQL = with_history(f"""
SELECT SKU, CAST(step AS INTEGER) AS step, CAST(last_date + CAST(7 * step AS INTEGER) AS DATE) AS Date
FROM (SELECT SKU, max(Date) AS last_date FROM history GROUP BY SKU) s {_STEPS}""")
FORECAST_MEAN_SQL = with_cleaned(f"""
, s AS ({_STATS_BODY})
SELECT SKU, CAST(last_date + CAST(7 * step AS INTEGER) AS DATE) AS Date, mean AS forecast FROM s {_STEPS}""")
FORECAST_INTERMITTENT_SQL = with_cleaned(f"""
, s AS ({_STATS_BODY})
SELECT SKU, CAST(last_date + CAST(7 * step AS INTEGER) AS DATE) AS Date, 0.5 * coalesce(positive_mean, 0) AS forecast
FROM s {_STEPS}""")
FORECAST_BANDS_SQL = with_cleaned(f"""
, s AS ({_STATS_BODY})
SELECT SKU, CAST(last_date + CAST(7 * step AS INTEGER) AS DATE) AS Date,
  greatest(mean - 1.28 * sd, 0) AS Baseline_P10, greatest(mean, 0) AS Baseline_P50,
  greatest(mean + 1.28 * sd, 0) AS Baseline_P90
FROM s {_STEPS}""")
