"""Ready-to-run jobs: each reads the planning tables from a folder and returns a DataFrame.

Every job takes ``(spark, tables_dir)`` and optional parameters; the folder
holds one Parquet file per table (``site_sales.parquet`` and so on). Jobs that
must write tables write them under ``out_dir`` or, by default, a fresh folder
under the session's shared output root.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandsmith import schemas
from demandsmith.operators import (
    capacity, cleaning, drift, forecast, history, launches, missing_sales, overrides, plan_change, plan_review, promotions, quality, reconcile, reports,
    scenarios, segmentation, weighted_cuts)
from demandsmith.plans import charts, planning
from demandsmith.policy import DEFAULT_POLICY, Policy
from demandsmith.session import fresh_folder
from demandsmith.sources import export, plan_files, sales_files, segments, tables


# ---------------------------------------------------------------- shared inputs

def _history(spark, d):
    return history.weekly_sales_panel(tables.site_sales(spark, d))


def _stored_history(spark, d):
    """The history written once, for jobs that read it several times."""
    out = fresh_folder(spark, "history")
    _history(spark, d).write.parquet(out)
    return spark.read.schema(schemas.HISTORY).parquet(out)


def _plan_rows(spark, d):
    return plan_files.plan_rows(tables.saved_plan(spark, d))


def _cleaned(spark, d, policy=DEFAULT_POLICY):
    return cleaning.clip_outliers(_history(spark, d), policy)


def _site_reports(spark, d):
    return history.latest_report_per_key(history.valid_reports(tables.site_sales(spark, d)))


def _timeline(spark, d):
    return reports.history_plan_timeline(
        _stored_history(spark, d), plan_files.scan_plan_file(tables.saved_plan(spark, d)))


def _playbooks(spark, d, policy=DEFAULT_POLICY):
    return planning.playbooks_for(_history(spark, d), tables.segment_overrides(spark, d),
                                  tables.strategic_skus(spark, d), policy)


# ---------------------------------------------------------------- history

def weekly_sales_panel(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the quarantine and the weekly history under ``out_dir``; returns the history."""
    out = out_dir or fresh_folder(spark, "weekly_sales_panel")
    return planning.write_history(spark, tables.site_sales(spark, tables_dir), out)


def upsert_site_reports(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        batches: int = 1) -> DataFrame:
    """Merges site reports into the stored table of current reports, in ``batches`` loads."""
    from demandsmith.streaming.reports_table import ReportsTable

    out = out_dir or fresh_folder(spark, "current_reports")
    table = ReportsTable(spark, out)
    valid = history.valid_reports(tables.site_sales(spark, tables_dir))
    for i in range(batches):
        part = valid if batches == 1 else valid.where(
            F.pmod(F.hash("Site", "SKU", "Date", "Loaded_At"), F.lit(batches)) == i)
        table.merge(part)
    return table.read()


def sku_history(spark, tables_dir, sku: str = "SKU_000001"):
    return _history(spark, tables_dir).where(F.col("Date").isNotNull() & (F.col("SKU") == sku)) \
        .orderBy("Date").select("Date", "SKU", "Sales", "Promo_Flag", "Marketing_Spend")


def flag_strategic(spark, tables_dir):
    skus = _history(spark, tables_dir).select("SKU").distinct()
    return segmentation.flag_strategic(skus, tables.strategic_skus(spark, tables_dir))


def zscore(spark, tables_dir):
    return cleaning.with_zscore(_history(spark, tables_dir)).select("Date", "SKU", "Sales", "z_score")


def detect_anomalies(spark, tables_dir, policy: Policy = DEFAULT_POLICY):
    return cleaning.detect_anomalies(_history(spark, tables_dir), policy).select(
        "Date", "SKU", "Sales", "z_score")


def clip_outliers(spark, tables_dir, policy: Policy = DEFAULT_POLICY):
    return _cleaned(spark, tables_dir, policy).select(
        "Date", "SKU", "Sales", "Promo_Flag", "Marketing_Spend", "Sales_Cleaned")


def calendar_features(spark, tables_dir):
    return cleaning.calendar_features(_history(spark, tables_dir)).select(
        "Date", "SKU", "Sales", "Month", "Season")


def anomaly_report_by_sku(spark, tables_dir, policy: Policy = DEFAULT_POLICY):
    return cleaning.anomaly_report_by_sku(_history(spark, tables_dir), policy)


def sku_metrics(spark, tables_dir):
    return segmentation.sku_metrics(_cleaned(spark, tables_dir))


def classify_segments(spark, tables_dir, policy: Policy = DEFAULT_POLICY):
    return segmentation.classify_segments(segmentation.sku_metrics(_cleaned(spark, tables_dir, policy)), policy)


def describe_by_sku(spark, tables_dir):
    x = F.col("Sales_Cleaned")
    q = F.percentile(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    agg = _cleaned(spark, tables_dir).groupBy("SKU").agg(
        F.count(x).alias("count"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("std"),
        F.min(x).alias("min"), q.alias("_q"), F.max(x).alias("max"))
    return agg.select("SKU", "count", "mean", "std", "min",
                      F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
                      F.col("_q")[2].alias("p75"), "max")


# Reference SQL (DuckDB) for the description of cleaned sales per SKU.
DESCRIBE_BY_SKU_SQL = cleaning.with_cleaned("""
SELECT SKU, count(Sales_Cleaned) AS count, avg(Sales_Cleaned) AS mean, stddev_samp(Sales_Cleaned) AS std,
  min(Sales_Cleaned) AS min, quantile_cont(Sales_Cleaned, 0.25) AS p25, quantile_cont(Sales_Cleaned, 0.5) AS p50,
  quantile_cont(Sales_Cleaned, 0.75) AS p75, max(Sales_Cleaned) AS max
FROM cleaned GROUP BY SKU""")


def approx_describe_by_sku(spark, tables_dir, accuracy: int = 10000):
    """Quartiles by Greenwald-Khanna summaries: mergeable, bounded memory per SKU."""
    x = F.col("Sales_Cleaned")
    q = F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy)
    agg = _cleaned(spark, tables_dir).groupBy("SKU").agg(F.count(x).alias("count"), q.alias("_q"))
    return agg.select("SKU", "count", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
                      F.col("_q")[2].alias("p75"))


def check_no_nulls(spark, tables_dir):
    return quality.check_no_nulls(_history(spark, tables_dir), ["Sales", "Promo_Flag", "Marketing_Spend"])


def check_non_negative(spark, tables_dir):
    return quality.check_non_negative(_history(spark, tables_dir), ["Sales", "Marketing_Spend"])


def check_within_sigma(spark, tables_dir, k: float = 3.0):
    return cleaning.check_within_sigma(_cleaned(spark, tables_dir), k)


def filter_trailing_weeks(spark, tables_dir, weeks: int = 12):
    return reports.filter_trailing_weeks(_history(spark, tables_dir), weeks)


def weekly_sales_totals(spark, tables_dir, weeks: int = 12):
    return reports.weekly_sales_totals(_history(spark, tables_dir), weeks)


def series_key_points(spark, tables_dir):
    return reports.series_key_points(_history(spark, tables_dir))


def top_selling_skus(spark, tables_dir, year: int = 2026, k: int = 1):
    return reports.top_selling_skus(_history(spark, tables_dir), year, k)


# ---------------------------------------------------------------- segments

def scan_segment_overrides(spark, tables_dir, out_dir: str | None = None):
    """Parsed playbooks; unreadable rows are written with their raw text to a quarantine."""
    overrides = tables.segment_overrides(spark, tables_dir)
    out = out_dir or fresh_folder(spark, "segment_overrides")
    segments.unreadable_segment_overrides(overrides).write.mode("overwrite").parquet(f"{out}/quarantine")
    return segments.scan_segment_overrides(overrides)


def assign_playbooks(spark, tables_dir):
    labels = segments.scan_segment_overrides(tables.segment_overrides(spark, tables_dir))
    return segmentation.assign_playbooks(labels, tables.strategic_skus(spark, tables_dir))


def sku_playbooks(spark, tables_dir, policy: Policy = DEFAULT_POLICY):
    return _playbooks(spark, tables_dir, policy)


def segment_volume_mix(spark, tables_dir):
    hist = _history(spark, tables_dir)
    books = _playbooks(spark, tables_dir).select("SKU", "segment")
    vol = hist.groupBy("SKU").agg(F.sum(F.coalesce(F.col("Sales"), F.lit(0))).alias("_v"))
    per = books.join(vol, "SKU", "left").groupBy("segment").agg(
        F.count(F.lit(1)).alias("sku_count"),
        F.coalesce(F.sum("_v"), F.lit(0)).cast("long").alias("total_sales"))
    grand = per.agg(F.sum("total_sales")).scalar()
    return per.select("segment", "sku_count", "total_sales",
                      F.when(grand != 0, F.col("total_sales") / grand).alias("share"))


def plan_with_segments(spark, tables_dir):
    segs = segments.scan_segment_overrides(tables.segment_overrides(spark, tables_dir))
    return _plan_rows(spark, tables_dir).join(segs.select("SKU", "segment", "model_family"), "SKU", "inner") \
        .select("Date", "SKU", "Baseline_P50", "Plan", "Constrained_Plan", "segment", "model_family")


def sales_with_segments(spark, tables_dir):
    segs = segments.scan_segment_overrides(tables.segment_overrides(spark, tables_dir))
    return _history(spark, tables_dir).join(segs.select("SKU", "segment", "model_family"), "SKU", "inner") \
        .select("Date", "SKU", "Sales", "Promo_Flag", "segment", "model_family")


# Reference SQL (DuckDB) for plan and history rows joined to their supplied segments.
PLAN_WITH_SEGMENTS_SQL = plan_files.with_plan(f"""
SELECT p.Date, p.SKU, p.Baseline_P50, p.Plan, p.Constrained_Plan, s.segment, s.model_family
FROM plan p JOIN ({segments.SCAN_SEGMENT_OVERRIDES_SQL}) s USING (SKU)""")
SALES_WITH_SEGMENTS_SQL = history.with_history(f"""
SELECT h.Date, h.SKU, h.Sales, h.Promo_Flag, s.segment, s.model_family
FROM history h JOIN ({segments.SCAN_SEGMENT_OVERRIDES_SQL}) s USING (SKU)""")
DISTINCT_SKU_SEGMENTS_SQL = f"SELECT DISTINCT SKU, segment FROM ({PLAN_WITH_SEGMENTS_SQL})"


def distinct_sku_segments(spark, tables_dir):
    return plan_with_segments(spark, tables_dir).select("SKU", "segment").distinct()


def check_segments(spark, tables_dir):
    # Expected segments of named SKUs, as planners state them.
    expectations = [
        ("SKU_000001", ["stable_seasonal", "promo_sensitive"]),
        ("SKU_000005", ["stable_seasonal", "promo_sensitive"]),
        ("SKU_999999", ["intermittent"]),
    ]
    exp = spark.createDataFrame(expectations, "SKU string, allowed array<string>")
    return quality.check_segments(_playbooks(spark, tables_dir), exp)


def write_segmentation(spark, tables_dir, out_dir: str | None = None):
    out = out_dir or fresh_folder(spark, "segmentation")
    segments.write_segmentation(_playbooks(spark, tables_dir), out)
    return segments.read_segmentation(spark, out)


# ---------------------------------------------------------------- forecasts

def forecast_calendar(spark, tables_dir, policy: Policy = DEFAULT_POLICY):
    return forecast.forecast_calendar(_history(spark, tables_dir), policy)


def forecast_mean(spark, tables_dir, policy: Policy = DEFAULT_POLICY):
    return forecast.flat_forecast(_cleaned(spark, tables_dir, policy), forecast.MEAN, policy)


def forecast_intermittent(spark, tables_dir, policy: Policy = DEFAULT_POLICY):
    return forecast.flat_forecast(_cleaned(spark, tables_dir, policy), forecast.INTERMITTENT, policy)


def forecast_bands(spark, tables_dir, policy: Policy = DEFAULT_POLICY):
    return forecast.forecast_bands(_cleaned(spark, tables_dir, policy), policy)


def forecast_holt_trend(spark, tables_dir, policy: Policy = DEFAULT_POLICY):
    return forecast.forecast_holt_trend(_cleaned(spark, tables_dir, policy), policy)


def forecast_seasonal(spark, tables_dir, policy: Policy = DEFAULT_POLICY):
    return forecast.forecast_seasonal(_cleaned(spark, tables_dir, policy), policy)


def baseline_forecast(spark, tables_dir, policy: Policy = DEFAULT_POLICY):
    return _baseline(spark, tables_dir, _stored_history(spark, tables_dir), policy)


def _baseline(spark, tables_dir, hist, policy):
    books = planning.playbooks_for(hist, tables.segment_overrides(spark, tables_dir),
                                   tables.strategic_skus(spark, tables_dir), policy)
    return forecast.baseline_forecast(cleaning.clip_outliers(hist, policy), books, policy)


# ---------------------------------------------------------------- scenarios

def init_scenarios(spark, tables_dir):
    return scenarios.init_scenarios(_plan_rows(spark, tables_dir)).select(
        "Date", "SKU", "Plan", "Upside", "Downside")


def cap_uplift(spark, tables_dir, policy: Policy = DEFAULT_POLICY):
    return scenarios.cap_uplift(tables.dated_events(spark, tables_dir),
                                tables.offset_events(spark, tables_dir), policy)


def horizon_offset(spark, tables_dir):
    keys = _plan_rows(spark, tables_dir).select("SKU", "Date").distinct()
    return scenarios.horizon_offset(keys).select("SKU", "Date", "offset")


def _scenario_output(df):
    return df.select("Date", "SKU", "Plan", "Upside", "Downside", "Events_Applied")


def apply_event_uplift(spark, tables_dir, policy: Policy = DEFAULT_POLICY):
    return _scenario_output(scenarios.event_scenarios(
        _plan_rows(spark, tables_dir), None, tables.offset_events(spark, tables_dir), policy))


def apply_event_calendar(spark, tables_dir, policy: Policy = DEFAULT_POLICY):
    return _scenario_output(scenarios.event_scenarios(
        _plan_rows(spark, tables_dir), tables.dated_events(spark, tables_dir), None, policy))


def event_scenarios(spark, tables_dir, policy: Policy = DEFAULT_POLICY):
    base = _plan_rows(spark, tables_dir).select("Date", "SKU", "Baseline_P10", "Baseline_P50", "Baseline_P90")
    return scenarios.event_scenarios(base, tables.dated_events(spark, tables_dir),
                                     tables.offset_events(spark, tables_dir), policy).select(
        "Date", "SKU", "Baseline_P10", "Baseline_P50", "Baseline_P90",
        "Plan", "Upside", "Downside", "Events_Applied")


# ---------------------------------------------------------------- capacity

def capacity_violations(spark, tables_dir, policy: Policy = DEFAULT_POLICY):
    plan = _plan_rows(spark, tables_dir)
    return capacity.capacity_violations(plan, capacity.capacity_from_plan(plan, policy))


def _allocated(spark, tables_dir, policy):
    plan = _plan_rows(spark, tables_dir)
    cap = capacity.capacity_from_plan(plan, policy)
    return capacity.allocate_capacity(plan.select("Date", "SKU", "Plan"),
                                      tables.strategic_skus(spark, tables_dir), cap, policy), cap


def allocate_capacity(spark, tables_dir, out_dir: str | None = None, policy: Policy = DEFAULT_POLICY):
    """Writes the constrained plan table and returns it as stored."""
    alloc, _ = _allocated(spark, tables_dir, policy)
    out = out_dir or fresh_folder(spark, "constrained_plan")
    alloc.select("Date", "SKU", "Plan", "is_strategic", "Cut", "Constrained_Plan", "Negotiation_Log") \
        .write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def check_sum_limit(spark, tables_dir, policy: Policy = DEFAULT_POLICY):
    alloc, cap = _allocated(spark, tables_dir, policy)
    return quality.check_sum_limit(alloc, cap)


def cut_priority(spark, tables_dir):
    return capacity.cut_priority(_plan_rows(spark, tables_dir), tables.strategic_skus(spark, tables_dir))


def apply_manual_cuts(spark, tables_dir):
    plan = _plan_rows(spark, tables_dir).select("Date", "SKU", "Plan")
    return capacity.apply_manual_cuts(plan, tables.cut_requests(spark, tables_dir)).select(
        "Date", "SKU", "Plan", "Constrained_Plan", "Negotiation_Log", "Requests_Applied")


def manual_then_capacity_plan(spark, tables_dir, policy: Policy = DEFAULT_POLICY):
    """Planners' manual cuts, then the greedy capacity pass on the remaining volume.

    Capacity is taken from the plan's weekly totals as in ``allocate_capacity``.
    """
    plan = _plan_rows(spark, tables_dir)
    cap = capacity.capacity_from_plan(plan, policy)
    return capacity.manual_then_capacity(plan, tables.cut_requests(spark, tables_dir),
                                         tables.strategic_skus(spark, tables_dir), cap, policy)


def cut_details(spark, tables_dir):
    return reports.cut_details(_plan_rows(spark, tables_dir))


def explain_cuts(spark, tables_dir, policy: Policy = DEFAULT_POLICY):
    plan = _plan_rows(spark, tables_dir)
    return reports.explain_cuts(plan, capacity.capacity_from_plan(plan, policy))


def capacity_plan_mean_model(spark, tables_dir, out_dir: str | None = None,
                             policy: Policy = DEFAULT_POLICY):
    """Which SKUs must be cut in each of the next weeks under a flat mean forecast.

    Overwrites the plan table under ``out_dir`` and returns it as stored.
    """
    out = out_dir or fresh_folder(spark, "mean_model_plan")
    hist = _stored_history(spark, tables_dir)
    plan = planning.mean_model_plan(hist, tables.strategic_skus(spark, tables_dir), policy)
    plan_files.write_plan_table(plan, out)
    return spark.read.parquet(out)


def planning_cycle(spark, tables_dir, out_dir: str | None = None, policy: Policy = DEFAULT_POLICY):
    out = out_dir or fresh_folder(spark, "planning_cycle")
    run = planning.planning_cycle(spark, tables_dir, out, policy)
    return spark.read.parquet(run.plan_path)


# ---------------------------------------------------------------- plan reports

def sanitize_non_finite(spark, tables_dir):
    return plan_files.sanitize_non_finite(tables.saved_plan(spark, tables_dir))


def scan_plan_file(spark, tables_dir):
    return plan_files.scan_plan_file(tables.saved_plan(spark, tables_dir))


def weekly_plan_totals(spark, tables_dir):
    return reports.weekly_plan_totals(_plan_rows(spark, tables_dir))


def total_volume(spark, tables_dir):
    return reports.total_volume(_plan_rows(spark, tables_dir))


def cuts_summary(spark, tables_dir):
    return reports.cuts_summary(_plan_rows(spark, tables_dir))


def plan_monitor_report(spark, tables_dir):
    return reports.plan_monitor_report(_plan_rows(spark, tables_dir))


def compare_baseline_to_plan(spark, tables_dir):
    return reports.compare_baseline_to_plan(_plan_rows(spark, tables_dir))


def monthly_plan_by_sku(spark, tables_dir):
    return reports.monthly_plan_by_sku(_plan_rows(spark, tables_dir))


def top_planned_skus(spark, tables_dir, k: int = 5):
    return reports.top_planned_skus(_plan_rows(spark, tables_dir), k)


def top_cut_skus(spark, tables_dir, k: int = 3):
    return reports.top_cut_skus(_plan_rows(spark, tables_dir), k)


def plan_grid(spark, tables_dir):
    plan = _plan_rows(spark, tables_dir)
    # The plan's weeks become columns; their number is the plan horizon.
    dates = [r[0] for r in plan.select("Date").distinct().orderBy("Date").collect()]
    return reports.plan_grid(plan, dates)


def plan_quality_checks(spark, tables_dir, policy: Policy = DEFAULT_POLICY):
    plan = _plan_rows(spark, tables_dir)
    return quality.plan_quality_checks(plan, capacity.capacity_from_plan(plan, policy), policy.horizon)


def check_horizon(spark, tables_dir, n: int = 12):
    return quality.check_horizon(tables.saved_plan(spark, tables_dir), n)


def check_value_close(spark, tables_dir, column: str = "Baseline_P50", expected: float = 100.0,
                      tolerance: float = 0.1):
    return quality.check_value_close(_plan_rows(spark, tables_dir), column, expected, tolerance)


def filter_sku_contains(spark, tables_dir, text: str = "00005"):
    plan = plan_files.scan_plan_file(tables.saved_plan(spark, tables_dir))
    return reports.filter_sku_contains(plan, text).select(
        "Date", "SKU", "Baseline_P50", "Plan", "Constrained_Plan", "Negotiation_Log")


def write_plan(spark, tables_dir, out_dir: str | None = None):
    out = out_dir or fresh_folder(spark, "plan_file")
    plan_files.write_plan_csv(plan_files.scan_plan_file(tables.saved_plan(spark, tables_dir)), out)
    return plan_files.read_plan_csv(spark, out)


def export_json_records(spark, tables_dir, out_dir: str | None = None):
    out = out_dir or fresh_folder(spark, "plan_records")
    recs = export.plan_json_records(plan_files.scan_plan_file(tables.saved_plan(spark, tables_dir)))
    export.write_json_records(recs, out)
    return export.read_json_records(spark, out)


def table_profile(spark, tables_dir):
    return export.table_profile(spark, tables_dir)


# ---------------------------------------------------------------- timeline and charts

def history_plan_timeline(spark, tables_dir):
    return _timeline(spark, tables_dir)


def timeline_head(spark, tables_dir, n: int = 500):
    return reports.timeline_head(_history(spark, tables_dir),
                                 plan_files.scan_plan_file(tables.saved_plan(spark, tables_dir)), n)


def filter_sku_or_all(spark, tables_dir, sku: str = "sku_000005"):
    return reports.filter_sku_or_all(_timeline(spark, tables_dir), sku)


def filter_year(spark, tables_dir, year: int = 2026):
    return _timeline(spark, tables_dir).where(reports.year_range(year))


def history_anchor(spark, tables_dir):
    return reports.history_anchor(_timeline(spark, tables_dir))


def filter_last_months(spark, tables_dir, n: int = 6):
    return reports.filter_last_months(_timeline(spark, tables_dir), n)


def filter_next_months(spark, tables_dir, n: int = 6):
    return reports.filter_next_months(_timeline(spark, tables_dir), n)


def resample_monthly(spark, tables_dir):
    return reports.resample(_timeline(spark, tables_dir), "month")


def resample_quarterly(spark, tables_dir):
    return reports.resample(_timeline(spark, tables_dir), "quarter")


def default_series(spark, tables_dir):
    return reports.default_series(reports.resample(_timeline(spark, tables_dir), "month"))


def chart_series(spark, tables_dir, sku: str = "sku_000001", last_months: int = 6,
                 grain: str = "month", max_periods: int = 500):
    return charts.chart_series(_timeline(spark, tables_dir), sku, last_months, grain, max_periods)


def dashboard_data(spark, tables_dir):
    return charts.dashboard_data(_history(spark, tables_dir), _plan_rows(spark, tables_dir))


# ---------------------------------------------------------------- reviews of plans and models

def load_sales_csv(spark, folder: str, out_dir: str | None = None, policy: Policy = DEFAULT_POLICY):
    """Sales history from delimited text, cleaned; lines that do not fit are written to a quarantine."""
    rows, bad = sales_files.read_sales_csv(spark, folder)
    bad.write.mode("overwrite").parquet(f"{out_dir or fresh_folder(spark, 'sales_csv')}/quarantine")
    return cleaning.clip_outliers(rows, policy).select("Date", "SKU", "Sales", "Promo_Flag", "Marketing_Spend", "Sales_Cleaned")


def compare_plan_versions(spark, tables_dir):
    return plan_review.compare_plan_versions(tables.read_table(spark, tables_dir, "plan_versions"))


def plan_accuracy(spark, tables_dir):
    return plan_review.plan_accuracy(tables.read_table(spark, tables_dir, "plan_versions"), _history(spark, tables_dir))


def plan_by_site(spark, tables_dir):
    return plan_review.plan_by_site(_plan_rows(spark, tables_dir), _site_reports(spark, tables_dir))


def scenario_stress_test(spark, tables_dir, policy: Policy = DEFAULT_POLICY):
    plan = _plan_rows(spark, tables_dir)
    return plan_review.scenario_stress_test(plan, tables.strategic_skus(spark, tables_dir), capacity.capacity_from_plan(plan, policy), policy)


def single_week_capacity_check(spark, tables_dir, week: str = "2027-01-18", policy: Policy = DEFAULT_POLICY):
    plan = _plan_rows(spark, tables_dir)
    return plan_review.single_week_capacity_check(plan, week, capacity.capacity_from_plan(plan, policy))


def merge_segment_overrides(spark, tables_dir, out_dir: str | None = None, batches: int = 3):
    """Merges the override log, in ``batches`` loads, into a table of each SKU's current override; unreadable rows go to a quarantine."""
    out = out_dir or fresh_folder(spark, "current_overrides")
    log = tables.read_table(spark, tables_dir, "override_log")
    segments.unreadable_segment_overrides(log).write.mode("overwrite").parquet(f"{out}/quarantine")
    current = None
    for i in range(batches):
        batch = plan_review.current_overrides(log.where(F.pmod(F.hash("Override_Id"), F.lit(batches)) == i))
        merged = batch if current is None else plan_review.latest_overrides(current.union(batch))
        merged.write.mode("overwrite").parquet(f"{out}/merge={i}")
        current = spark.read.schema(merged.schema).parquet(f"{out}/merge={i}")
    return current


def forecast_model_comparison(spark, tables_dir, policy: Policy = DEFAULT_POLICY):
    hist = _stored_history(spark, tables_dir)
    books = planning.playbooks_for(hist, tables.segment_overrides(spark, tables_dir), tables.strategic_skus(spark, tables_dir), policy)
    return forecast.model_comparison(cleaning.clip_outliers(hist, policy), books, policy)


def forecast_promo_season(spark, tables_dir, policy: Policy = DEFAULT_POLICY):
    return forecast.promotion_season_forecast(cleaning.clip_outliers(_stored_history(spark, tables_dir), policy), policy)


def forecast_backtest(spark, tables_dir, policy: Policy = DEFAULT_POLICY):
    """Forecasts the last horizon of sales from what was known before it, and measures the error."""
    hist = _stored_history(spark, tables_dir)
    cutoff = F.date_sub(hist.agg(F.max("Date")).scalar(), 7 * policy.horizon)
    known = hist.where(F.col("Date") <= cutoff)
    books = planning.playbooks_for(known, tables.segment_overrides(spark, tables_dir), tables.strategic_skus(spark, tables_dir), policy)
    out = fresh_folder(spark, "backtest")
    forecast.baseline_forecast(cleaning.clip_outliers(known, policy), books, policy).write.parquet(out)
    return forecast.backtest(spark.read.parquet(out), hist, known.select("SKU").distinct())


# ---------------------------------------------------------------- what the plan and its inputs lack

def fill_missing_sales(spark, tables_dir):
    return missing_sales.fill_missing_sales(tables.site_sales(spark, tables_dir))


def override_history(spark, tables_dir):
    return overrides.override_history(tables.read_table(spark, tables_dir, "override_log"))


def accuracy_by_override(spark, tables_dir):
    versions = tables.read_table(spark, tables_dir, "plan_versions")
    accuracy = plan_review.plan_accuracy(versions, _history(spark, tables_dir))
    return overrides.accuracy_by_override(accuracy, versions, tables.read_table(spark, tables_dir, "override_log"))


def policy_weighted_cuts(spark, tables_dir, policy: Policy = DEFAULT_POLICY):
    plan = _plan_rows(spark, tables_dir)
    return weighted_cuts.policy_weighted_cuts(plan, tables.strategic_skus(spark, tables_dir), capacity.capacity_from_plan(plan, policy), policy)


def reconcile_forecasts(spark, tables_dir, policy: Policy = DEFAULT_POLICY):
    """Forecasts of every SKU at every site that agree with the baseline forecast and with each site's trend."""
    out = fresh_folder(spark, "site_reports")
    _site_reports(spark, tables_dir).select("Site", "SKU", "Date", "Sales").write.parquet(out)
    reports_now = spark.read.schema("Site string, SKU string, Date date, Sales long").parquet(out)
    hist = _stored_history(spark, tables_dir)
    skus = _baseline(spark, tables_dir, hist, policy).select("SKU", "Date", F.col("Baseline_P50").alias("s"))
    sites = reconcile.site_forecasts(reports_now, hist.select("Date"), policy)
    return reconcile.reconcile(reconcile.recent_demand(reports_now, policy), skus, sites)


def limit_weekly_plan_change(spark, tables_dir, policy: Policy = DEFAULT_POLICY):
    return plan_change.limit_weekly_plan_change(_plan_rows(spark, tables_dir), policy)


def forecast_drift(spark, tables_dir):
    return drift.forecast_drift(tables.read_table(spark, tables_dir, "plan_versions"), _history(spark, tables_dir))


def promotion_results(spark, tables_dir, policy: Policy = DEFAULT_POLICY):
    return promotions.promotion_results(cleaning.clip_outliers(_stored_history(spark, tables_dir), policy))


def forecast_launches(spark, tables_dir, policy: Policy = DEFAULT_POLICY):
    return launches.forecast_launches(_stored_history(spark, tables_dir), policy)


# Charts that planners look at: what comes next, a past year, an overlap of two ranges, and one SKU as it is.
CHART_REQUESTS = [
    charts.ChartRequest("next", "SKU_000001", next_months=6, grain="month"),
    charts.ChartRequest("year", year=2026, grain="quarter"),
    charts.ChartRequest("both", year=2025, last_months=14, grain="month"),
    charts.ChartRequest("plain", "SKU_000005"),
]


def chart_requests(spark, tables_dir, requests: list[charts.ChartRequest] = CHART_REQUESTS):
    timeline = _timeline(spark, tables_dir)
    found = [charts.requested_series(timeline, r) for r in requests]
    return reduce(DataFrame.unionByName, found)


def adhoc_sql(spark, tables_dir, query: str | None = None):
    from demandsmith.plans.adhoc import AnalystViews, DEFAULT_QUESTION

    views = AnalystViews.register(spark, tables_dir)
    return views.sql(query or DEFAULT_QUESTION)
