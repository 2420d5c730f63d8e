"""Scenarios from a baseline: plan, upside and downside after event uplifts.

Events are grouped per SKU and forecast position before they meet the plan:
``F = product(1 + capped uplift)`` and a count per (SKU, offset). The
increments of repeated events telescope, so with ``D = P50 (F - 1)`` the
results are ``Plan = P50 + D``, ``Upside = P90 + 1.2 D`` and
``Downside = P10 + 0.8 D``, whatever the order of the events. Offsets that
fall outside a SKU's forecast, unknown SKUs and null uplifts find no row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandsmith.policy import DEFAULT_POLICY, Policy
from demandsmith.sources.plan_files import with_plan

ISO_DAY = r"^\d{4}-\d{2}-\d{2}$"


def init_scenarios(baseline: DataFrame) -> DataFrame:
    """Plan at P50, upside at P90, downside at P10."""
    return (baseline.withColumn("Plan", F.col("Baseline_P50"))
            .withColumn("Upside", F.col("Baseline_P90"))
            .withColumn("Downside", F.col("Baseline_P10")))


def capped_uplift(u, policy: Policy = DEFAULT_POLICY):
    cap = F.lit(policy.uplift_cap)
    return F.when(u > cap, cap).otherwise(u)


def cap_uplift(dated_events: DataFrame, offset_events: DataFrame,
               policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Each event's uplift capped at the policy maximum, with whether it was capped."""
    def one(df, source):
        u = F.col("Uplift")
        return df.select(F.lit(source).alias("source"), "Event_Id", "SKU", "Uplift",
                         capped_uplift(u, policy).alias("Capped_Uplift"),
                         F.coalesce(u > F.lit(policy.uplift_cap), F.lit(False)).alias("Was_Capped"))
    return one(dated_events, "dated").unionByName(one(offset_events, "offset"))


def horizon_offset(plan: DataFrame) -> DataFrame:
    """Adds ``offset``: the zero-based position of the row's Date in its SKU's forecast.

    The window is per SKU over plan rows, which hold one row per forecast week.
    """
    return plan.withColumn(
        "offset", (F.row_number().over(Window.partitionBy("SKU").orderBy("Date")) - 1).cast("int"))


def plan_starts(plan: DataFrame) -> DataFrame:
    """Each SKU's first plan Date."""
    return plan.groupBy("SKU").agg(F.min("Date").alias("start"))


def dated_event_offsets(dated_events: DataFrame, starts: DataFrame) -> DataFrame:
    """Dated events as (SKU, offset, Uplift): whole weeks from the SKU's first plan Date.

    Only exact ``yyyy-MM-dd`` days count. The day difference is divided by 7
    with truncation toward zero, so 1-6 days before the start land on week 0.
    """
    text = F.col("Date")
    day = F.when(text.rlike(ISO_DAY), F.try_to_date(text, "yyyy-MM-dd"))
    ev = dated_events.withColumn("_day", day).where(F.col("_day").isNotNull())
    joined = ev.join(starts, "SKU", "inner")
    offset = F.expr("datediff(_day, start) div 7").cast("int")
    return joined.select("SKU", offset.alias("offset"), "Uplift")


def offset_event_rows(offset_events: DataFrame) -> DataFrame:
    return offset_events.select("SKU", F.col("Week_Offset").alias("offset"), "Uplift")


def event_factors(events: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per (SKU, offset): the compound factor of its capped uplifts and their count."""
    ok = events.where(F.col("offset").isNotNull() & (F.col("offset") >= 0)
                      & F.col("Uplift").isNotNull())
    return ok.groupBy("SKU", "offset").agg(
        F.product(F.lit(1.0) + capped_uplift(F.col("Uplift"), policy)).alias("_factor"),
        F.count(F.lit(1)).cast("int").alias("Events_Applied"),
    )


def apply_events(scenarios: DataFrame, factors: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Applies event factors to scenario rows that carry ``offset``.

    Rows without events keep P50, P90 and P10; a null quantile gives a null
    result; nothing is floored.
    """
    j = scenarios.join(factors, ["SKU", "offset"], "left")
    has = F.col("_factor").isNotNull()
    d = F.col("Baseline_P50") * (F.col("_factor") - F.lit(1.0))
    return (j.withColumn("Plan", F.when(has, F.col("Baseline_P50") + d).otherwise(F.col("Baseline_P50")))
            .withColumn("Upside", F.when(has, F.col("Baseline_P90") + F.lit(policy.upside_share) * d)
                        .otherwise(F.col("Baseline_P90")))
            .withColumn("Downside", F.when(has, F.col("Baseline_P10") + F.lit(policy.downside_share) * d)
                        .otherwise(F.col("Baseline_P10")))
            .withColumn("Events_Applied", F.coalesce(F.col("Events_Applied"), F.lit(0)))
            .drop("_factor"))


def event_scenarios(baseline: DataFrame, dated_events: DataFrame | None,
                    offset_events: DataFrame | None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Scenarios with positional and dated events applied to a baseline.

    ``baseline`` has one row per SKU and Date with the three quantiles.
    """
    with_off = horizon_offset(baseline)
    parts = []
    if offset_events is not None:
        parts.append(offset_event_rows(offset_events))
    if dated_events is not None:
        parts.append(dated_event_offsets(dated_events, plan_starts(baseline)))
    if not parts:
        return init_scenarios(with_off).withColumn("Events_Applied", F.lit(0)).drop("offset")
    events = parts[0]
    for p in parts[1:]:
        events = events.unionByName(p)
    return apply_events(with_off, event_factors(events, policy), policy).drop("offset")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_OFFSETS = """
, pr AS (SELECT *, CAST(row_number() OVER (PARTITION BY SKU ORDER BY Date) - 1 AS INTEGER) AS "offset"
         FROM plan),
starts AS (SELECT SKU, min(Date) AS start FROM plan GROUP BY SKU),
dated AS (
  SELECT e.SKU, CAST(trunc(datediff('day', s.start, CAST(e.Date AS DATE)) / 7.0) AS INTEGER) AS "offset",
         e.Uplift
  FROM dated_events e JOIN starts s USING (SKU)
  WHERE regexp_full_match(e.Date, '\\d{4}-\\d{2}-\\d{2}') AND try_cast(e.Date AS DATE) IS NOT NULL
),
by_offset AS (SELECT SKU, Week_Offset AS "offset", Uplift FROM offset_events)
"""


def _apply_sql(events: str, columns: str) -> str:
    return with_plan(_OFFSETS + f"""
, ev AS ({events}),
f AS (SELECT SKU, "offset", product(1 + CASE WHEN Uplift > 0.5 THEN 0.5 ELSE Uplift END) AS fct,
             CAST(count(*) AS INTEGER) AS n
      FROM ev WHERE "offset" IS NOT NULL AND "offset" >= 0 AND Uplift IS NOT NULL GROUP BY SKU, "offset"),
r AS (SELECT pr.*, f.fct, coalesce(f.n, 0) AS Events_Applied FROM pr LEFT JOIN f USING (SKU, "offset"))
SELECT {columns},
  CASE WHEN fct IS NULL THEN Baseline_P50 ELSE Baseline_P50 + Baseline_P50 * (fct - 1) END AS Plan,
  CASE WHEN fct IS NULL THEN Baseline_P90 ELSE Baseline_P90 + 1.2 * Baseline_P50 * (fct - 1) END AS Upside,
  CASE WHEN fct IS NULL THEN Baseline_P10 ELSE Baseline_P10 + 0.8 * Baseline_P50 * (fct - 1) END AS Downside,
  Events_Applied
FROM r""")


APPLY_EVENT_UPLIFT_SQL = _apply_sql("SELECT * FROM by_offset", "Date, SKU")
APPLY_EVENT_CALENDAR_SQL = _apply_sql("SELECT * FROM dated", "Date, SKU")
EVENT_SCENARIOS_SQL = _apply_sql("SELECT * FROM by_offset UNION ALL SELECT * FROM dated",
                                 "Date, SKU, Baseline_P10, Baseline_P50, Baseline_P90")
INIT_SCENARIOS_SQL = with_plan(
    "SELECT Date, SKU, Baseline_P50 AS Plan, Baseline_P90 AS Upside, Baseline_P10 AS Downside FROM plan")
HORIZON_OFFSET_SQL = with_plan("""
SELECT SKU, Date, CAST(row_number() OVER (PARTITION BY SKU ORDER BY Date) - 1 AS INTEGER) AS "offset"
FROM (SELECT DISTINCT SKU, Date FROM plan)""")
CAP_UPLIFT_SQL = """
SELECT 'dated' AS source, Event_Id, SKU, Uplift, CASE WHEN Uplift > 0.5 THEN 0.5 ELSE Uplift END AS Capped_Uplift,
  coalesce(Uplift > 0.5, false) AS Was_Capped FROM dated_events
UNION ALL
SELECT 'offset', Event_Id, SKU, Uplift, CASE WHEN Uplift > 0.5 THEN 0.5 ELSE Uplift END,
  coalesce(Uplift > 0.5, false) FROM offset_events
"""
