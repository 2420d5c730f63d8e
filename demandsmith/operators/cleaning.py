"""Cleaning the weekly history: z-scores, anomalies, one-pass clipping, calendar.

All per-SKU statistics are window aggregates over ``partitionBy("SKU")`` on
the weekly history, whose groups hold one row per week, so no group grows
with the number of sites or reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandsmith.functions.columns import clip_between, season_of
from demandsmith.operators.history import with_history
from demandsmith.policy import DEFAULT_POLICY, Policy

def _by_sku():
    return Window.partitionBy("SKU")


def with_zscore(history: DataFrame, value: str = "Sales") -> DataFrame:
    """Adds ``z_score``: (value - SKU mean) / SKU sample std over non-null values.

    Null when the value is null or the std is null or 0.
    """
    x = F.col(value)
    m = F.avg(x).over(_by_sku())
    s = F.stddev_samp(x).over(_by_sku())
    z = F.when(x.isNull() | s.isNull() | (s == 0), F.lit(None).cast("double")).otherwise((x - m) / s)
    return history.withColumn("z_score", z)


def detect_anomalies(history: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """History rows whose |z| exceeds the policy threshold, strictly."""
    return with_zscore(history).where(F.abs(F.col("z_score")) > F.lit(policy.anomaly_threshold))


def clip_outliers(history: DataFrame, policy: Policy = DEFAULT_POLICY,
                  value: str = "Sales") -> DataFrame:
    """Adds ``Sales_Cleaned``: the value clipped to SKU mean ± width × sample std.

    One pass: the bounds include the outliers and are not recomputed. A null
    value stays null; a SKU with fewer than two values is left unchanged.
    """
    x = F.col(value).cast("double")
    m = F.avg(x).over(_by_sku())
    s = F.stddev_samp(x).over(_by_sku())
    w = F.lit(policy.clip_width)
    cleaned = F.when(s.isNull(), x).otherwise(clip_between(x, m - w * s, m + w * s))
    return history.withColumn("Sales_Cleaned", cleaned)


def clip_with_zscore(history: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """``z_score`` and ``Sales_Cleaned`` from one set of window statistics."""
    x = F.col("Sales").cast("double")
    m = F.avg(x).over(_by_sku())
    s = F.stddev_samp(x).over(_by_sku())
    w = F.lit(policy.clip_width)
    z = F.when(x.isNull() | s.isNull() | (s == 0), F.lit(None).cast("double")).otherwise((x - m) / s)
    cleaned = F.when(s.isNull(), x).otherwise(clip_between(x, m - w * s, m + w * s))
    return history.withColumn("z_score", z).withColumn("Sales_Cleaned", cleaned)


def calendar_features(history: DataFrame) -> DataFrame:
    """Adds ``Month`` (1-12) and the meteorological ``Season`` of each row's Date."""
    return (history.withColumn("Month", F.month("Date").cast("int"))
            .withColumn("Season", season_of("Date")))


def anomaly_report_by_sku(history: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per SKU: weeks, weeks clipped, clipped volume and the largest |z|."""
    c = clip_with_zscore(history, policy)
    clipped = F.col("Sales_Cleaned") != F.col("Sales").cast("double")
    return c.groupBy("SKU").agg(
        F.count(F.lit(1)).alias("weeks"),
        F.count(F.when(clipped, F.lit(1))).alias("clipped_weeks"),
        F.coalesce(F.sum(F.when(clipped, F.abs(F.col("Sales") - F.col("Sales_Cleaned")))),
                   F.lit(0.0)).alias("clipped_volume"),
        F.max(F.abs("z_score")).alias("max_abs_z"),
    )


def check_within_sigma(cleaned: DataFrame, k: float = 3.0) -> DataFrame:
    """Counts cleaned values outside raw mean ± k sample std by more than a relative 1e-9."""
    x = F.col("Sales").cast("double")
    m = F.avg(x).over(_by_sku())
    s = F.stddev_samp(x).over(_by_sku())
    lo, hi = m - F.lit(k) * s, m + F.lit(k) * s
    y = F.col("Sales_Cleaned")
    tol_lo = F.lit(1e-9) * F.greatest(F.lit(1.0), F.abs(lo))
    tol_hi = F.lit(1e-9) * F.greatest(F.lit(1.0), F.abs(hi))
    bad = y.isNotNull() & s.isNotNull() & ((y < lo - tol_lo) | (y > hi + tol_hi))
    return cleaned.withColumn("_bad", bad).agg(
        F.count(F.when(F.col("_bad"), F.lit(1))).alias("violations")
    ).select(F.lit("within_sigma").alias("check"), F.lit("Sales_Cleaned").alias("column"),
             "violations", (F.col("violations") == 0).alias("passed"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_STATS = """(SELECT *, avg(Sales) OVER (PARTITION BY SKU) AS _m,
                   stddev_samp(Sales) OVER (PARTITION BY SKU) AS _s FROM history)"""

_CLEANED_BODY = f"""
SELECT Date, SKU, Sales, Promo_Flag, Marketing_Spend,
  CASE WHEN _s IS NULL OR Sales IS NULL THEN CAST(Sales AS DOUBLE)
       WHEN Sales < _m - 3 * _s THEN _m - 3 * _s
       WHEN Sales > _m + 3 * _s THEN _m + 3 * _s
       ELSE CAST(Sales AS DOUBLE) END AS Sales_Cleaned,
  CASE WHEN Sales IS NULL OR _s IS NULL OR _s = 0 THEN NULL ELSE (Sales - _m) / _s END AS z_score
FROM {_STATS}
"""


def with_cleaned(sql: str) -> str:
    """Reference SQL over the cleaned history, available as ``cleaned``."""
    return with_history(f", cleaned AS ({_CLEANED_BODY}) {sql}")


ZSCORE_SQL = with_cleaned("SELECT Date, SKU, Sales, z_score FROM cleaned")
DETECT_ANOMALIES_SQL = with_cleaned("SELECT Date, SKU, Sales, z_score FROM cleaned WHERE abs(z_score) > 3.0")
CLIP_OUTLIERS_SQL = with_cleaned(
    "SELECT Date, SKU, Sales, Promo_Flag, Marketing_Spend, Sales_Cleaned FROM cleaned")
CALENDAR_FEATURES_SQL = with_history("""
SELECT Date, SKU, Sales, CAST(month(Date) AS INTEGER) AS Month,
  CASE WHEN month(Date) IN (12, 1, 2) THEN 'Winter' WHEN month(Date) IN (3, 4, 5) THEN 'Spring'
       WHEN month(Date) IN (6, 7, 8) THEN 'Summer' ELSE 'Fall' END AS Season
FROM history""")
ANOMALY_REPORT_BY_SKU_SQL = with_cleaned("""
SELECT SKU, count(*) AS weeks,
  count(*) FILTER (WHERE Sales_Cleaned <> Sales) AS clipped_weeks,
  coalesce(sum(abs(Sales - Sales_Cleaned)) FILTER (WHERE Sales_Cleaned <> Sales), 0) AS clipped_volume,
  max(abs(z_score)) AS max_abs_z
FROM cleaned GROUP BY SKU""")
CHECK_WITHIN_SIGMA_SQL = with_cleaned(f"""
, b AS (SELECT c.*, s._m - 3 * s._s AS lo, s._m + 3 * s._s AS hi, s._s
        FROM cleaned c JOIN (SELECT DISTINCT SKU, _m, _s FROM {_STATS}) s USING (SKU))
SELECT 'within_sigma' AS "check", 'Sales_Cleaned' AS "column",
  count(*) FILTER (WHERE Sales_Cleaned IS NOT NULL AND _s IS NOT NULL AND
    (Sales_Cleaned < lo - 1e-9 * greatest(1, abs(lo)) OR Sales_Cleaned > hi + 1e-9 * greatest(1, abs(hi))))
    AS violations,
  violations = 0 AS passed
FROM b""")
