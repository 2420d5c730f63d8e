"""The weekly planning run and its stages as composed DataFrame jobs.

History is written once as a table and read back, which cuts the lineage
before the stages that read it several times; segmentation and the plan are
written as tables as well, in overwrite mode, so a rerun after a stop leaves
the same tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandsmith.operators import capacity, cleaning, forecast, history, scenarios, segmentation
from demandsmith.policy import DEFAULT_POLICY, Policy
from demandsmith.sources import plan_files, segments, tables


def write_history(spark: SparkSession, site_sales: DataFrame, folder: str) -> DataFrame:
    """Quarantines invalid reports and writes the weekly history; returns the stored history."""
    history.quarantined_reports(site_sales).write.mode("overwrite").parquet(f"{folder}/quarantine")
    history.weekly_sales_panel(site_sales).write.mode("overwrite").parquet(f"{folder}/history")
    return spark.read.parquet(f"{folder}/history")


def playbooks_for(hist: DataFrame, overrides: DataFrame, strategic: DataFrame,
                  policy: Policy = DEFAULT_POLICY) -> DataFrame:
    cleaned = cleaning.clip_outliers(hist, policy)
    metrics = segmentation.sku_metrics(cleaned)
    supplied = segments.scan_segment_overrides(overrides)
    return segmentation.sku_playbooks(metrics, supplied, strategic, policy)


def mean_model_plan(hist: DataFrame, strategic: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Flat mean forecast with bands, scenarios at the quantiles, cut to capacity."""
    cleaned = cleaning.clip_outliers(hist, policy)
    base = forecast.forecast_bands(cleaned, policy)
    scen = scenarios.init_scenarios(base)
    cap = capacity.capacity_from_history(hist, policy)
    plan = capacity.allocate_capacity(scen, strategic, cap, policy)
    return plan.select("Date", "SKU", "Baseline_P10", "Baseline_P50", "Baseline_P90",
                       "Plan", "Upside", "Downside", "Constrained_Plan", "Negotiation_Log")


# Reference SQL (DuckDB): the mean-model plan cut to capacity derived from history.
CAPACITY_PLAN_MEAN_MODEL_SQL = cleaning.with_cleaned("""
, s AS (SELECT SKU, max(Date) AS last_date, avg(Sales_Cleaned) AS p, stddev_pop(Sales_Cleaned) AS sd
        FROM cleaned GROUP BY SKU),
f AS (SELECT CAST(last_date + CAST(7 * step AS INTEGER) AS DATE) AS Date, SKU, greatest(p - 1.28 * sd, 0) AS Baseline_P10,
             greatest(p, 0) AS Baseline_P50, greatest(p + 1.28 * sd, 0) AS Baseline_P90
      FROM s CROSS JOIN (SELECT unnest(range(1, 13)) AS step)),
cap AS (SELECT CAST(floor(0.8 * avg(t)) AS BIGINT) AS c
        FROM (SELECT sum(coalesce(Sales, 0)) AS t FROM history GROUP BY Date)),
r AS (SELECT f.*, SKU IN (SELECT SKU FROM strategic_skus) AS st,
        coalesce(sum(greatest(coalesce(Baseline_P50, 0), 0)) OVER (PARTITION BY Date
          ORDER BY SKU IN (SELECT SKU FROM strategic_skus), Baseline_P50 DESC NULLS LAST, SKU
          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before,
        sum(coalesce(Baseline_P50, 0)) OVER (PARTITION BY Date) AS total
      FROM f),
c AS (SELECT r.*, CASE WHEN Baseline_P50 > 0 THEN least(Baseline_P50,
        greatest(0, total - (SELECT c FROM cap) - before)) ELSE 0 END AS cut FROM r)
SELECT Date, SKU, Baseline_P10, Baseline_P50, Baseline_P90, Baseline_P50 AS Plan, Baseline_P90 AS Upside,
  Baseline_P10 AS Downside, Baseline_P50 - cut AS Constrained_Plan,
  CASE WHEN cut > 1e-9 THEN 'Cut ' || CAST(CAST(round_even(cut, 0) AS BIGINT) AS VARCHAR) || ' due to capacity limit'
       ELSE '' END AS Negotiation_Log
FROM c""")


@dataclass(frozen=True)
class PlanningRun:
    """Where a planning run wrote its tables, and its total constrained volume."""

    history_path: str
    quarantine_path: str
    segmentation_path: str
    plan_path: str
    total_volume: float


def planning_cycle(spark: SparkSession, tables_dir: str, out_dir: str,
                   policy: Policy = DEFAULT_POLICY) -> PlanningRun:
    """Clean, segment, forecast, apply events, cut to capacity; write plan and segments.

    The total constrained volume is reported in the table ``run_report``.
    Manual cut requests are not part of the run. Any failing stage raises.
    """
    hist = write_history(spark, tables.site_sales(spark, tables_dir), out_dir)
    strategic = tables.strategic_skus(spark, tables_dir)
    books = playbooks_for(hist, tables.segment_overrides(spark, tables_dir), strategic, policy)
    seg_path = f"{out_dir}/segmentation"
    segments.write_segmentation(books, seg_path)
    books_path = f"{out_dir}/playbooks"
    books.write.mode("overwrite").parquet(books_path)
    books = spark.read.parquet(books_path)

    cleaned = cleaning.clip_outliers(hist, policy)
    # Stored, so that the smoothing models are fitted once although events read the baseline twice.
    forecast.baseline_forecast(cleaned, books, policy).write.mode("overwrite").parquet(f"{out_dir}/baseline")
    base = spark.read.parquet(f"{out_dir}/baseline")
    scen = scenarios.event_scenarios(
        base, tables.dated_events(spark, tables_dir), tables.offset_events(spark, tables_dir), policy)
    cap = capacity.capacity_from_history(hist, policy)
    plan = capacity.allocate_capacity(scen, strategic, cap, policy).select(
        "Date", "SKU", "Baseline_P10", "Baseline_P50", "Baseline_P90",
        "Plan", "Upside", "Downside", "Constrained_Plan", "Negotiation_Log")
    plan_path = f"{out_dir}/plan"
    plan_files.write_plan_table(plan, plan_path)
    stored = spark.read.parquet(plan_path)
    total = stored.agg(F.coalesce(F.sum("Constrained_Plan"), F.lit(0.0))).first()[0]
    report = spark.createDataFrame([(float(total),)], "total_volume double")
    report.write.mode("overwrite").parquet(f"{out_dir}/run_report")
    return PlanningRun(f"{out_dir}/history", f"{out_dir}/quarantine", seg_path, plan_path, float(total))
