"""Reports over history and plan: totals, rankings, timeline, ranges and resampling.

Ranges that depend on the data (the trailing 12 weeks, the anchor date) are
scalar subqueries, so Spark computes the bound once and filters with it; no
row of the fact table passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandsmith import schemas
from demandsmith.functions.columns import whole_number_half_up
from demandsmith.operators.history import WEEKLY_SALES_PANEL_SQL, with_history
from demandsmith.sources.plan_files import PLAN_ROWS_SQL, SCAN_PLAN_FILE_SQL, with_plan


def _non_empty_log(c: Column) -> Column:
    return c.isNotNull() & (c != F.lit(""))


# ---------------------------------------------------------------- plan totals

def weekly_plan_totals(plan: DataFrame) -> DataFrame:
    return plan.groupBy("Date").agg(
        F.coalesce(F.sum("Constrained_Plan"), F.lit(0.0)).alias("total"))


def total_volume(plan: DataFrame) -> DataFrame:
    return plan.agg(F.coalesce(F.sum("Constrained_Plan"), F.lit(0.0)).alias("total_volume"))


def plan_monitor_report(plan: DataFrame) -> DataFrame:
    """Total constrained volume, logged cuts, cut volume over all rows, affected SKUs.

    One pass: each task keeps its affected SKUs once, and the one-row result gathers them, sorted.
    """
    logged = _non_empty_log(F.col("Negotiation_Log"))
    return plan.agg(
        F.coalesce(F.sum("Constrained_Plan"), F.lit(0.0)).alias("total_volume"),
        F.count(F.when(logged, F.lit(1))).alias("cut_rows"),
        F.coalesce(F.sum(F.col("Plan") - F.col("Constrained_Plan")), F.lit(0.0)).alias("cut_volume"),
        F.sort_array(F.collect_set(F.when(logged, F.col("SKU")))).alias("affected_skus"),
    )


def cuts_summary(plan: DataFrame) -> DataFrame:
    return plan_monitor_report(plan).select("cut_rows", "cut_volume", "affected_skus")


def compare_baseline_to_plan(plan: DataFrame) -> DataFrame:
    z = F.lit(0.0)
    agg = plan.groupBy("SKU").agg(
        F.coalesce(F.sum("Baseline_P50"), z).alias("baseline_total"),
        F.coalesce(F.sum("Plan"), z).alias("plan_total"),
        F.coalesce(F.sum("Constrained_Plan"), z).alias("constrained_total"),
    )
    return agg.select("SKU", "baseline_total", "plan_total", "constrained_total",
                      (F.col("plan_total") - F.col("baseline_total")).alias("event_change"),
                      (F.col("plan_total") - F.col("constrained_total")).alias("cut_total"))


def monthly_plan_by_sku(plan: DataFrame) -> DataFrame:
    cols = ("Baseline_P50", "Plan", "Constrained_Plan", "Upside")
    return plan.groupBy("SKU", F.date_format("Date", "yyyy-MM").alias("month")).agg(
        *[F.sum(F.coalesce(F.col(c), F.lit(0.0))).alias(c) for c in cols])


def cut_details(plan: DataFrame) -> DataFrame:
    """Plan rows with a non-empty log and the amount cut."""
    return plan.where(_non_empty_log(F.col("Negotiation_Log"))).select(
        "Date", "SKU", "Plan", "Constrained_Plan",
        (F.col("Plan") - F.col("Constrained_Plan")).alias("Cut"), "Negotiation_Log")


def explain_cuts(plan: DataFrame, capacity: Column) -> DataFrame:
    """Each logged cut with its week's total planned demand and the capacity."""
    weeks = plan.groupBy("Date").agg(
        F.sum(F.coalesce(F.col("Plan"), F.lit(0.0))).alias("week_plan_total"))
    # One row a week: always small.
    return cut_details(plan).join(F.broadcast(weeks), "Date", "inner").select(
        "Date", "SKU", "Cut", "week_plan_total", capacity.alias("capacity"), "Negotiation_Log")


# ---------------------------------------------------------------- rankings

def top_k(per_key: DataFrame, value: str, k: int, key: str = "SKU") -> DataFrame:
    """The ``k`` largest ``value``s, ties by ``key`` ascending, ranked 1..k.

    ``orderBy(...).limit(k)`` plans as a top-k per partition and a merge, so
    only ``k`` rows per task move.
    """
    top = per_key.orderBy(F.col(value).desc(), F.col(key).asc()).limit(k)
    return top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col(value).desc(), F.col(key).asc())).cast("int")
    ).select("rank", key, value)


def top_planned_skus(plan: DataFrame, k: int = 5) -> DataFrame:
    per = plan.groupBy("SKU").agg(F.coalesce(F.sum("Constrained_Plan"), F.lit(0.0)).alias("total"))
    return top_k(per, "total", k)


def top_cut_skus(plan: DataFrame, k: int = 3) -> DataFrame:
    per = plan.groupBy("SKU").agg(
        F.coalesce(F.sum(F.col("Plan") - F.col("Constrained_Plan")), F.lit(0.0)).alias("total_cut"))
    return top_k(per, "total_cut", k)


def year_range(year: int) -> Column:
    """Rows of one calendar year, written as a date range so it reaches the scan."""
    return (F.col("Date") >= F.make_date(F.lit(year), F.lit(1), F.lit(1))) & \
           (F.col("Date") < F.make_date(F.lit(year + 1), F.lit(1), F.lit(1)))


def top_selling_skus(history: DataFrame, year: int, k: int = 1) -> DataFrame:
    per = history.where(year_range(year)).groupBy("SKU").agg(
        F.sum(F.coalesce(F.col("Sales"), F.lit(0))).cast("long").alias("total_sales"))
    return top_k(per, "total_sales", k)


# ---------------------------------------------------------------- timeline

def history_plan_timeline(history: DataFrame, plan: DataFrame) -> DataFrame:
    """History and plan stacked by column name, absent columns null, nothing merged."""
    h = history.select("Date", "SKU", "Sales", "Promo_Flag", "Marketing_Spend")
    p = plan.select(*schemas.PLAN_COLUMNS)
    return h.unionByName(p, allowMissingColumns=True).select(*schemas.TIMELINE_COLUMNS)


def timeline_head(history: DataFrame, plan: DataFrame, n: int = 500) -> DataFrame:
    """The first ``n`` timeline rows by Date, SKU, history before plan, numbered."""
    h = history.select("Date", "SKU", "Sales", F.lit(None).cast("double").alias("Plan"),
                       F.lit(None).cast("double").alias("Constrained_Plan"), F.lit(0).alias("_src"))
    p = plan.select("Date", "SKU", F.lit(None).cast("long").alias("Sales"), "Plan",
                    "Constrained_Plan", F.lit(1).alias("_src"))
    order = (F.col("Date").asc(), F.col("SKU").asc(), F.col("_src").asc(), F.col("Plan").asc(),
             F.col("Constrained_Plan").asc(), F.col("Sales").asc())
    top = h.unionByName(p).orderBy(*order).limit(n)
    return top.withColumn("pos", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "pos", "Date", "SKU", "Sales", "Plan", "Constrained_Plan")


def filter_sku_or_all(timeline: DataFrame, sku: str) -> DataFrame:
    """Rows of the upper-cased ``sku``, or every row if it does not occur."""
    want = sku.upper()
    match = F.col("SKU") == F.lit(want)
    any_match = timeline.where(match).select(F.lit(1)).limit(1).exists()
    return timeline.where(match | ~any_match)


def filter_sku_contains(plan: DataFrame, text: str) -> DataFrame:
    if text == "":
        return plan
    return plan.where(F.lower(F.col("SKU")).contains(text.lower()))


def history_anchor_value(timeline: DataFrame) -> Column:
    """Scalar anchor: the last Date with non-null Sales, else the last Date."""
    return timeline.agg(F.coalesce(F.max(F.when(F.col("Sales").isNotNull(), F.col("Date"))),
                                   F.max("Date"))).scalar()


def history_anchor(timeline: DataFrame) -> DataFrame:
    return timeline.agg(F.coalesce(F.max(F.when(F.col("Sales").isNotNull(), F.col("Date"))),
                                   F.max("Date")).alias("anchor"))


def filter_last_months(timeline: DataFrame, n: int, anchor: Column | None = None) -> DataFrame:
    a = history_anchor_value(timeline) if anchor is None else anchor
    return timeline.where((F.col("Date") >= F.add_months(a, -n)) & (F.col("Date") <= a))


def filter_next_months(timeline: DataFrame, n: int, anchor: Column | None = None) -> DataFrame:
    a = history_anchor_value(timeline) if anchor is None else anchor
    return timeline.where((F.col("Date") > a) & (F.col("Date") <= F.add_months(a, n)))


def filter_trailing_weeks(history: DataFrame, weeks: int = 12) -> DataFrame:
    """History rows with Date > last Date - 7 × weeks days."""
    last = history.agg(F.max("Date")).scalar()
    return history.where(F.col("Date") > F.date_sub(last, 7 * weeks))


def weekly_sales_totals(history: DataFrame, weeks: int = 12) -> DataFrame:
    return filter_trailing_weeks(history, weeks).groupBy("Date").agg(
        F.sum(F.coalesce(F.col("Sales"), F.lit(0))).cast("long").alias("total_sales"))


# ---------------------------------------------------------------- resampling

RESAMPLE_TYPES = {
    "Sales": "long", "Promo_Flag": "long", "Marketing_Spend": "long",
    **{c: "double" for c in schemas.PLAN_DOUBLE_COLUMNS},
}


def resample(timeline: DataFrame, grain: str = "month") -> DataFrame:
    """Every numeric column summed by calendar period across SKUs, empty periods as 0.

    Periods run from the first to the last period with rows. The spine of
    periods comes from a one-row aggregate exploded into a sequence and enters
    the same aggregate as the data, so no join is needed.
    """
    step = {"month": "INTERVAL 1 MONTH", "quarter": "INTERVAL 3 MONTHS"}[grain]
    unit = {"month": "month", "quarter": "quarter"}[grain]
    numeric = [c for c in RESAMPLE_TYPES if c in timeline.columns]
    data = timeline.select(F.trunc("Date", unit).alias("period"),
                           *[F.col(c).cast(RESAMPLE_TYPES[c]).alias(c) for c in numeric])
    spine = data.agg(F.min("period").alias("lo"), F.max("period").alias("hi")).where(
        F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi", F.expr(step))).alias("period"))
    pad = spine.select("period", *[F.lit(None).cast(RESAMPLE_TYPES[c]).alias(c) for c in numeric])
    zero = {"long": F.lit(0).cast("long"), "double": F.lit(0.0)}
    out = data.unionByName(pad).groupBy("period").agg(
        *[F.coalesce(F.sum(c), zero[RESAMPLE_TYPES[c]]).cast(RESAMPLE_TYPES[c]).alias(c) for c in numeric])
    return out.select(F.col("period").cast("date").alias("period"), *numeric)


def default_series(monthly: DataFrame) -> DataFrame:
    """Label/value pairs: period as 'yyyy-MM-dd' and the first numeric column."""
    first = next(f.name for f in monthly.schema.fields
                 if isinstance(f.dataType, T.NumericType) and f.name != "period")
    return monthly.select(F.date_format("period", "yyyy-MM-dd").alias("label"),
                          F.col(first).cast("double").alias("value"))


# ---------------------------------------------------------------- key points

def series_key_points(history: DataFrame, max_points: int = 20) -> DataFrame:
    """Per SKU: all points if at most ``max_points``, else its first minimum,
    first maximum and first point nearest the mean, each once.

    One unordered window per SKU over its weekly rows; ``min_by`` over a
    (value, Date) struct picks the earliest point on ties.
    """
    pts = history.where(F.col("Sales").isNotNull()).select("SKU", "Date", "Sales")
    w = Window.partitionBy("SKU")
    s = F.col("Sales")
    mean = F.avg(s).over(w)
    with_stats = pts.withColumn("_n", F.count(F.lit(1)).over(w)).withColumn("_mean", mean)
    near = F.abs(F.col("Sales") - F.col("_mean"))
    picked = (with_stats
              .withColumn("_min", F.min_by("Date", F.struct(s, F.col("Date"))).over(w))
              .withColumn("_max", F.min_by("Date", F.struct(-s, F.col("Date"))).over(w))
              .withColumn("_near", F.min_by("Date", F.struct(near, F.col("Date"))).over(w)))
    d = F.col("Date")
    keep = (F.col("_n") <= max_points) | (d == F.col("_min")) | (d == F.col("_max")) | (d == F.col("_near"))
    return picked.where(keep).select("SKU", "Date", "Sales")


# ---------------------------------------------------------------- plan grid

GRID_SERIES = (("Baseline", "Baseline_P50"), ("Constrained Plan", "Constrained_Plan"), ("Upside", "Upside"))


def plan_grid(plan: DataFrame, dates: list) -> DataFrame:
    """Rows SKU × series, one column per plan Date ('yyyy-MM-dd'), whole-number text.

    Cells round half up as the dashboard does; '-' marks an absent value. The
    Date list is passed to ``pivot`` so Spark needs no extra job to find it.
    """
    stacked = plan.select(
        "SKU", F.date_format("Date", "yyyy-MM-dd").alias("_d"),
        F.explode(F.array(*[F.struct(F.lit(name).alias("series"), F.col(c).alias("v"))
                             for name, c in GRID_SERIES])).alias("_s"))
    stacked = stacked.select("SKU", "_d", "_s.series", whole_number_half_up(F.col("_s.v")).alias("cell"))
    labels = [d.isoformat() if hasattr(d, "isoformat") else str(d) for d in dates]
    wide = stacked.groupBy("SKU", "series").pivot("_d", labels).agg(F.first("cell", ignorenulls=True))
    return wide.select("SKU", "series", *[F.coalesce(F.col(f"`{x}`"), F.lit("-")).alias(x) for x in labels])


# ---------------------------------------------------------------- reference SQL (DuckDB)

_LOGGED = "(Negotiation_Log IS NOT NULL AND Negotiation_Log <> '')"
_PLAN_CAPACITY = ("(SELECT CAST(floor(0.8 * avg(t)) AS BIGINT) FROM "
                  "(SELECT sum(coalesce(Plan, 0)) AS t FROM plan GROUP BY Date))")

WEEKLY_PLAN_TOTALS_SQL = with_plan(
    "SELECT Date, coalesce(sum(Constrained_Plan), 0) AS total FROM plan GROUP BY Date")
TOTAL_VOLUME_SQL = with_plan("SELECT coalesce(sum(Constrained_Plan), 0.0) AS total_volume FROM plan")
PLAN_MONITOR_REPORT_SQL = with_plan(f"""
SELECT coalesce(sum(Constrained_Plan), 0.0) AS total_volume,
  count(*) FILTER (WHERE {_LOGGED}) AS cut_rows,
  coalesce(sum(Plan - Constrained_Plan), 0.0) AS cut_volume,
  coalesce((SELECT list(SKU ORDER BY SKU) FROM (SELECT DISTINCT SKU FROM plan WHERE {_LOGGED})), [])
    AS affected_skus
FROM plan""")
CUTS_SUMMARY_SQL = f"SELECT cut_rows, cut_volume, affected_skus FROM ({PLAN_MONITOR_REPORT_SQL})"
COMPARE_BASELINE_TO_PLAN_SQL = with_plan("""
SELECT SKU, b AS baseline_total, p AS plan_total, c AS constrained_total, p - b AS event_change, p - c AS cut_total
FROM (SELECT SKU, coalesce(sum(Baseline_P50), 0) AS b, coalesce(sum(Plan), 0) AS p,
             coalesce(sum(Constrained_Plan), 0) AS c FROM plan GROUP BY SKU)""")
MONTHLY_PLAN_BY_SKU_SQL = with_plan("""
SELECT SKU, strftime(Date, '%Y-%m') AS month, sum(coalesce(Baseline_P50, 0)) AS Baseline_P50,
  sum(coalesce(Plan, 0)) AS Plan, sum(coalesce(Constrained_Plan, 0)) AS Constrained_Plan,
  sum(coalesce(Upside, 0)) AS Upside
FROM plan GROUP BY ALL""")
CUT_DETAILS_SQL = with_plan(f"""
SELECT Date, SKU, Plan, Constrained_Plan, Plan - Constrained_Plan AS Cut, Negotiation_Log
FROM plan WHERE {_LOGGED}""")
EXPLAIN_CUTS_SQL = with_plan(f"""
SELECT p.Date, p.SKU, p.Plan - p.Constrained_Plan AS Cut, w.t AS week_plan_total,
  {_PLAN_CAPACITY} AS capacity, p.Negotiation_Log
FROM plan p JOIN (SELECT Date, sum(coalesce(Plan, 0)) AS t FROM plan GROUP BY Date) w USING (Date)
WHERE {_LOGGED.replace('Negotiation_Log', 'p.Negotiation_Log')}""")
TOP_PLANNED_SKUS_SQL = with_plan("""
SELECT CAST(row_number() OVER (ORDER BY total DESC, SKU) AS INTEGER) AS rank, SKU, total
FROM (SELECT SKU, coalesce(sum(Constrained_Plan), 0) AS total FROM plan GROUP BY SKU)
ORDER BY total DESC, SKU LIMIT 5""")
TOP_CUT_SKUS_SQL = with_plan("""
SELECT CAST(row_number() OVER (ORDER BY total_cut DESC, SKU) AS INTEGER) AS rank, SKU, total_cut
FROM (SELECT SKU, coalesce(sum(Plan - Constrained_Plan), 0) AS total_cut FROM plan GROUP BY SKU)
ORDER BY total_cut DESC, SKU LIMIT 3""")
TOP_SELLING_SKUS_SQL = with_history("""
SELECT CAST(row_number() OVER (ORDER BY total_sales DESC, SKU) AS INTEGER) AS rank, SKU, total_sales
FROM (SELECT SKU, CAST(sum(coalesce(Sales, 0)) AS BIGINT) AS total_sales FROM history
      WHERE year(Date) = 2026 GROUP BY SKU)
ORDER BY total_sales DESC, SKU LIMIT 1""")
SKU_HISTORY_SQL = with_history("SELECT * FROM history WHERE SKU = 'SKU_000001'")
FILTER_TRAILING_WEEKS_SQL = with_history(
    "SELECT * FROM history WHERE Date > (SELECT max(Date) FROM history) - 84")
WEEKLY_SALES_TOTALS_SQL = with_history("""
SELECT Date, CAST(sum(coalesce(Sales, 0)) AS BIGINT) AS total_sales FROM history
WHERE Date > (SELECT max(Date) FROM history) - 84 GROUP BY Date""")
SERIES_KEY_POINTS_SQL = with_history("""
, p AS (SELECT SKU, Date, Sales, count(*) OVER (PARTITION BY SKU) AS n, avg(Sales) OVER (PARTITION BY SKU) AS m
        FROM history WHERE Sales IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY SKU ORDER BY Sales, Date) AS a,
             row_number() OVER (PARTITION BY SKU ORDER BY Sales DESC, Date) AS b,
             row_number() OVER (PARTITION BY SKU ORDER BY abs(Sales - m), Date) AS c FROM p)
SELECT SKU, Date, Sales FROM r WHERE n <= 20 OR a = 1 OR b = 1 OR c = 1""")

_TIMELINE = f"""
WITH history AS ({WEEKLY_SALES_PANEL_SQL}), plan_file AS ({SCAN_PLAN_FILE_SQL}),
timeline AS (
  SELECT Date, SKU, Sales, Promo_Flag, Marketing_Spend, NULL::DOUBLE AS Baseline_P10, NULL::DOUBLE AS Baseline_P50,
    NULL::DOUBLE AS Baseline_P90, NULL::DOUBLE AS Plan, NULL::DOUBLE AS Upside, NULL::DOUBLE AS Downside,
    NULL::DOUBLE AS Constrained_Plan, NULL::VARCHAR AS Negotiation_Log, 0 AS src FROM history
  UNION ALL
  SELECT Date, SKU, NULL::BIGINT, NULL::INTEGER, NULL::BIGINT, Baseline_P10, Baseline_P50, Baseline_P90, Plan,
    Upside, Downside, Constrained_Plan, Negotiation_Log, 1 FROM plan_file
)
"""
_TL_COLS = ("Date, SKU, Sales, Promo_Flag, Marketing_Spend, Baseline_P10, Baseline_P50, Baseline_P90, "
            "Plan, Upside, Downside, Constrained_Plan, Negotiation_Log")

HISTORY_PLAN_TIMELINE_SQL = _TIMELINE + f"SELECT {_TL_COLS} FROM timeline"
TIMELINE_HEAD_SQL = _TIMELINE + """
SELECT CAST(row_number() OVER (ORDER BY Date, SKU, src, Plan, Constrained_Plan, Sales) AS INTEGER) AS pos,
  Date, SKU, Sales, Plan, Constrained_Plan
FROM timeline ORDER BY Date, SKU, src, Plan, Constrained_Plan, Sales LIMIT 500"""
FILTER_SKU_OR_ALL_SQL = _TIMELINE + f"""
SELECT {_TL_COLS} FROM timeline
WHERE SKU = 'SKU_000005' OR NOT EXISTS (SELECT 1 FROM timeline WHERE SKU = 'SKU_000005')"""
FILTER_YEAR_SQL = _TIMELINE + f"SELECT {_TL_COLS} FROM timeline WHERE year(Date) = 2026"
_ANCHOR = "(SELECT coalesce(max(Date) FILTER (WHERE Sales IS NOT NULL), max(Date)) FROM timeline)"
HISTORY_ANCHOR_SQL = _TIMELINE + f"SELECT {_ANCHOR} AS anchor"
FILTER_LAST_MONTHS_SQL = _TIMELINE + f"""
SELECT {_TL_COLS} FROM timeline
WHERE Date >= CAST({_ANCHOR} - INTERVAL 6 MONTH AS DATE) AND Date <= {_ANCHOR}"""
FILTER_NEXT_MONTHS_SQL = _TIMELINE + f"""
SELECT {_TL_COLS} FROM timeline
WHERE Date > {_ANCHOR} AND Date <= CAST({_ANCHOR} + INTERVAL 6 MONTH AS DATE)"""


def _resample_sql(source: str, unit: str, step: str) -> str:
    return f"""
, src_rows AS ({source}),
data AS (SELECT CAST(date_trunc('{unit}', Date) AS DATE) AS period, * FROM src_rows),
spine AS (SELECT CAST(unnest(generate_series(min(period), max(period), INTERVAL {step})) AS DATE) AS period
          FROM data HAVING count(*) > 0)
SELECT s.period,
  CAST(coalesce(sum(Sales), 0) AS BIGINT) AS Sales, CAST(coalesce(sum(Promo_Flag), 0) AS BIGINT) AS Promo_Flag,
  CAST(coalesce(sum(Marketing_Spend), 0) AS BIGINT) AS Marketing_Spend,
  coalesce(sum(Baseline_P10), 0.0) AS Baseline_P10, coalesce(sum(Baseline_P50), 0.0) AS Baseline_P50,
  coalesce(sum(Baseline_P90), 0.0) AS Baseline_P90, coalesce(sum(Plan), 0.0) AS Plan,
  coalesce(sum(Upside), 0.0) AS Upside, coalesce(sum(Downside), 0.0) AS Downside,
  coalesce(sum(Constrained_Plan), 0.0) AS Constrained_Plan
FROM spine s LEFT JOIN data d USING (period) GROUP BY s.period"""


RESAMPLE_MONTHLY_SQL = _TIMELINE + _resample_sql("SELECT * FROM timeline", "month", "1 MONTH")
RESAMPLE_QUARTERLY_SQL = _TIMELINE + _resample_sql("SELECT * FROM timeline", "quarter", "3 MONTH")
DEFAULT_SERIES_SQL = (f"SELECT strftime(period, '%Y-%m-%d') AS label, CAST(Sales AS DOUBLE) AS value "
                      f"FROM ({RESAMPLE_MONTHLY_SQL})")
CHART_SERIES_SQL = _TIMELINE + """
, kept AS (SELECT * FROM timeline
           WHERE SKU = 'SKU_000001' OR NOT EXISTS (SELECT 1 FROM timeline WHERE SKU = 'SKU_000001')),
anchor AS (SELECT coalesce(max(Date) FILTER (WHERE Sales IS NOT NULL), max(Date)) AS a FROM kept),
ranged AS (SELECT kept.* FROM kept, anchor
           WHERE Date >= CAST(a - INTERVAL 6 MONTH AS DATE) AND Date <= a)
""" + _resample_sql("SELECT * FROM ranged", "month", "1 MONTH") + " ORDER BY period LIMIT 500"
FILTER_SKU_CONTAINS_SQL = f"""
SELECT Date, SKU, Baseline_P50, Plan, Constrained_Plan, Negotiation_Log FROM ({SCAN_PLAN_FILE_SQL})
WHERE contains(lower(SKU), '00005')"""
DASHBOARD_DATA_SQL = f"""
WITH history AS ({WEEKLY_SALES_PANEL_SQL}), plan AS ({PLAN_ROWS_SQL})
SELECT 'weekly_sales' AS section, strftime(Date, '%Y-%m-%d') AS label,
  CAST(sum(coalesce(Sales, 0)) AS DOUBLE) AS value, NULL::INTEGER AS rank
FROM history WHERE Date > (SELECT max(Date) FROM history) - 84 GROUP BY Date
UNION ALL
SELECT 'weekly_plan', strftime(Date, '%Y-%m-%d'), coalesce(sum(Constrained_Plan), 0), NULL FROM plan GROUP BY Date
UNION ALL
SELECT * FROM (
  SELECT 'top_skus', SKU, total, CAST(row_number() OVER (ORDER BY total DESC, SKU) AS INTEGER)
  FROM (SELECT SKU, coalesce(sum(Constrained_Plan), 0) AS total FROM plan GROUP BY SKU)
  ORDER BY total DESC, SKU LIMIT 5)"""
