"""Data-quality checks over whole tables.

Each check returns rows ``(check, column, violations, passed)``. Several
checks over one table run as a single aggregate whose one row is unpivoted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandsmith.operators.history import with_history
from demandsmith.sources.plan_files import with_plan

CHECK_COLUMNS = ("check", "column", "violations", "passed")


def _rows(agg: DataFrame, specs: list[tuple[str, str, str]]) -> DataFrame:
    """Unpivots one aggregate row: ``specs`` lists (check, column, field of agg)."""
    stacked = F.explode(F.array(*[
        F.struct(F.lit(chk).alias("check"), F.lit(col).alias("column"),
                 F.col(field).cast("long").alias("violations"))
        for chk, col, field in specs]))
    return agg.select(stacked.alias("_r")).select(
        "_r.check", "_r.column", "_r.violations", (F.col("_r.violations") == 0).alias("passed"))


def check_no_nulls(df: DataFrame, columns) -> DataFrame:
    agg = df.agg(*[F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(f"_n{i}")
                   for i, c in enumerate(columns)])
    return _rows(agg, [("no_nulls", c, f"_n{i}") for i, c in enumerate(columns)])


def check_non_negative(df: DataFrame, columns) -> DataFrame:
    agg = df.agg(*[F.count(F.when(F.col(c) < 0, F.lit(1))).alias(f"_n{i}")
                   for i, c in enumerate(columns)])
    return _rows(agg, [("non_negative", c, f"_n{i}") for i, c in enumerate(columns)])


def check_horizon(plan: DataFrame, n: int = 12) -> DataFrame:
    """SKUs with fewer than ``n`` distinct Dates; repeated rows add no weeks."""
    per = plan.select("SKU", "Date").distinct().groupBy("SKU").agg(F.count(F.lit(1)).alias("_d"))
    agg = per.agg(F.count(F.when(F.col("_d") < n, F.lit(1))).alias("_v"))
    return _rows(agg, [("horizon", "Date", "_v")])


def check_value_close(df: DataFrame, column: str, expected: float, tolerance: float) -> DataFrame:
    """Rows where |x - e| > e × t, a null x counting as a violation."""
    x = F.col(column)
    bad = x.isNull() | (F.abs(x - F.lit(expected)) > F.lit(expected * tolerance))
    agg = df.agg(F.count(F.when(bad, F.lit(1))).alias("_v"))
    return _rows(agg, [("value_close", column, "_v")])


def check_sum_limit(plan: DataFrame, capacity: Column, column: str = "Constrained_Plan") -> DataFrame:
    """Dates whose total ``column`` (nulls skipped) exceeds capacity × (1 + 1e-9)."""
    wk = plan.groupBy("Date").agg(F.sum(column).alias("_t"))
    agg = wk.agg(F.count(F.when(F.col("_t") > capacity * F.lit(1 + 1e-9), F.lit(1))).alias("_v"))
    return _rows(agg, [("sum_limit", column, "_v")])


def plan_quality_checks(plan: DataFrame, capacity: Column, horizon: int = 12) -> DataFrame:
    """No nulls, no negatives, full horizon and weekly capacity, in five rows."""
    cp, p50, p10 = F.col("Constrained_Plan"), F.col("Baseline_P50"), F.col("Baseline_P10")
    row_checks = plan.agg(
        F.count(F.when(cp.isNull(), F.lit(1))).alias("_a"),
        F.count(F.when(p50.isNull(), F.lit(1))).alias("_b"),
        F.count(F.when(cp < 0, F.lit(1))).alias("_c"),
        F.count(F.when(p10 < 0, F.lit(1))).alias("_d"),
    )
    first = _rows(row_checks, [("no_nulls", "Constrained_Plan", "_a"), ("no_nulls", "Baseline_P50", "_b"),
                               ("non_negative", "Constrained_Plan", "_c"),
                               ("non_negative", "Baseline_P10", "_d")])
    return first.unionByName(check_horizon(plan, horizon)).unionByName(check_sum_limit(plan, capacity))


def check_segments(playbooks: DataFrame, expectations: DataFrame) -> DataFrame:
    """Per expectation (SKU, allowed array): found, segment and passed."""
    pb = playbooks.select("SKU", "segment", F.lit(True).alias("_found"))
    j = expectations.join(pb, "SKU", "left")
    found = F.coalesce(F.col("_found"), F.lit(False))
    ok = found & F.coalesce(F.array_contains(F.col("allowed"), F.col("segment")), F.lit(False))
    return j.select("SKU", found.alias("found"), "segment", ok.alias("passed"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

CHECK_NO_NULLS_SQL = with_history("""
SELECT 'no_nulls' AS "check", c AS "column", v AS violations, v = 0 AS passed FROM (
  SELECT 'Sales' AS c, count(*) FILTER (WHERE Sales IS NULL) AS v FROM history UNION ALL
  SELECT 'Promo_Flag', count(*) FILTER (WHERE Promo_Flag IS NULL) FROM history UNION ALL
  SELECT 'Marketing_Spend', count(*) FILTER (WHERE Marketing_Spend IS NULL) FROM history)""")
CHECK_NON_NEGATIVE_SQL = with_history("""
SELECT 'non_negative' AS "check", c AS "column", v AS violations, v = 0 AS passed FROM (
  SELECT 'Sales' AS c, count(*) FILTER (WHERE Sales < 0) AS v FROM history UNION ALL
  SELECT 'Marketing_Spend', count(*) FILTER (WHERE Marketing_Spend < 0) FROM history)""")
CHECK_HORIZON_SQL = """
SELECT 'horizon' AS "check", 'Date' AS "column", count(*) FILTER (WHERE d < 12) AS violations,
  violations = 0 AS passed
FROM (SELECT SKU, count(DISTINCT Date) AS d FROM saved_plan GROUP BY SKU)"""
CHECK_VALUE_CLOSE_SQL = with_plan("""
SELECT 'value_close' AS "check", 'Baseline_P50' AS "column",
  count(*) FILTER (WHERE Baseline_P50 IS NULL OR abs(Baseline_P50 - 100.0) > 100.0 * 0.1) AS violations,
  violations = 0 AS passed FROM plan""")
PLAN_QUALITY_CHECKS_SQL = with_plan("""
, cap AS (SELECT CAST(floor(0.8 * avg(t)) AS BIGINT) AS c FROM (SELECT sum(coalesce(Plan, 0)) AS t FROM plan GROUP BY Date))
SELECT chk AS "check", col AS "column", v AS violations, v = 0 AS passed FROM (
  SELECT 'no_nulls' AS chk, 'Constrained_Plan' AS col, count(*) FILTER (WHERE Constrained_Plan IS NULL) AS v FROM plan
  UNION ALL SELECT 'no_nulls', 'Baseline_P50', count(*) FILTER (WHERE Baseline_P50 IS NULL) FROM plan
  UNION ALL SELECT 'non_negative', 'Constrained_Plan', count(*) FILTER (WHERE Constrained_Plan < 0) FROM plan
  UNION ALL SELECT 'non_negative', 'Baseline_P10', count(*) FILTER (WHERE Baseline_P10 < 0) FROM plan
  UNION ALL SELECT 'horizon', 'Date', count(*) FILTER (WHERE d < 12)
            FROM (SELECT SKU, count(DISTINCT Date) AS d FROM plan GROUP BY SKU)
  UNION ALL SELECT 'sum_limit', 'Constrained_Plan', count(*) FILTER (WHERE t > (SELECT c FROM cap) * (1 + 1e-9))
            FROM (SELECT Date, sum(Constrained_Plan) AS t FROM plan GROUP BY Date))""")
