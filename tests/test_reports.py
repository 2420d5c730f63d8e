import pytest
from pyspark.sql import functions as F

from conftest import d, mondays
from demandsmith.operators import reports
from demandsmith.schemas import TIMELINE_COLUMNS
from demandsmith.sources import export


def _timeline(spark, rows):
    """Rows of (Date, SKU, Sales, Constrained_Plan) padded to the timeline columns."""
    df = spark.createDataFrame(rows, "Date date, SKU string, Sales long, Constrained_Plan double")
    for c in TIMELINE_COLUMNS:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("string" if c == "Negotiation_Log" else
                                                   "long" if c in ("Promo_Flag", "Marketing_Spend") else "double"))
    return df.select(*TIMELINE_COLUMNS)


def test_monthly_totals_and_empty_month(spark):
    tl = _timeline(spark, [(day, "A", 100, None) for day in mondays("2024-01-01", 12)])
    got = {r.period: r.Sales for r in reports.resample(tl, "month").collect()}
    assert got == {d("2024-01-01"): 500, d("2024-02-01"): 400, d("2024-03-01"): 300}
    gap = _timeline(spark, [(d("2024-01-08"), "A", 5, None), (d("2024-03-04"), "A", 7, 1.5)])
    rows = {r.period: r for r in reports.resample(gap, "month").collect()}
    assert rows[d("2024-02-01")].Sales == 0 and rows[d("2024-02-01")].Constrained_Plan == 0.0
    q = reports.resample(gap, "quarter").collect()
    assert [(r.period, r.Sales) for r in q] == [(d("2024-01-01"), 12)]


def test_anchor_and_relative_ranges(spark):
    hist = [(day, "A", 10, None) for day in mondays("2024-01-01", 53)]
    plan = [(day, "A", None, 5.0) for day in mondays("2025-01-06", 52)]
    tl = _timeline(spark, hist + plan)
    assert reports.history_anchor(tl).first().anchor == d("2024-12-30")
    last = reports.filter_last_months(tl, 6).orderBy("Date").collect()
    assert len(last) == 27 and last[0].Date == d("2024-07-01")
    nxt = reports.filter_next_months(tl, 6).orderBy("Date").collect()
    assert len(nxt) == 26 and nxt[-1].Date == d("2025-06-30")
    plan_only = _timeline(spark, plan)
    assert reports.filter_next_months(plan_only, 6).count() == 0


def test_sku_filter_falls_back_to_all(spark):
    tl = _timeline(spark, [(d("2024-01-01"), "SKU_1", 1, None), (d("2024-01-01"), "SKU_2", 2, None)])
    assert reports.filter_sku_or_all(tl, "sku_1").count() == 1
    assert reports.filter_sku_or_all(tl, "SKU_999").count() == 2


def test_monitor_without_logs(spark):
    plan = spark.createDataFrame(
        [(d("2025-01-06"), "A", 100.0, 90.0, ""), (d("2025-01-06"), "B", 200.0, 200.0, "")],
        "Date date, SKU string, Plan double, Constrained_Plan double, Negotiation_Log string")
    r = reports.plan_monitor_report(plan).first()
    assert (r.total_volume, r.cut_rows, r.cut_volume, r.affected_skus) == (290.0, 0, 10.0, [])


def test_key_points(spark):
    values = [5, 9, 1, 7, 1, 9, 4, 6, 3, 8, 2, 5, 6, 7, 5, 4, 3, 6, 5, 4, 5]
    hist = spark.createDataFrame([(day, "A", v) for day, v in zip(mondays("2024-01-01", 21), values)],
                                 "Date date, SKU string, Sales long")
    got = sorted((r.Date, r.Sales) for r in reports.series_key_points(hist).collect())
    mean = sum(values) / len(values)
    near = min(range(21), key=lambda i: (abs(values[i] - mean), i))
    want = sorted({(mondays("2024-01-01", 21)[i], values[i]) for i in (2, 1, near)})
    assert got == want
    short = hist.where(F.col("Date") < d("2024-05-01"))
    assert reports.series_key_points(short).count() == short.count()


def test_top_k_ties(spark):
    per = spark.createDataFrame([("B", 5.0), ("A", 5.0), ("C", 1.0)], "SKU string, total double")
    assert [(r.rank, r.SKU) for r in reports.top_k(per, "total", 2).collect()] == [(1, "A"), (2, "B")]


def test_plan_grid_has_whole_numbers_and_dashes(spark):
    weeks = [d("2027-01-04"), d("2027-01-11")]
    plan = spark.createDataFrame([(weeks[0], "A", 1.5, 2.4, None), (weeks[1], "A", 10.0, 9.5, 12.0), (weeks[1], "B", 0.4, -0.5, 3.0)],
                                 "Date date, SKU string, Baseline_P50 double, Constrained_Plan double, Upside double")
    grid = reports.plan_grid(plan, weeks)
    assert grid.columns == ["SKU", "series", "2027-01-04", "2027-01-11"]
    assert sorted(map(tuple, grid.collect())) == [
        ("A", "Baseline", "2", "10"), ("A", "Constrained Plan", "2", "10"), ("A", "Upside", "-", "12"),
        ("B", "Baseline", "-", "0"), ("B", "Constrained Plan", "-", "0"), ("B", "Upside", "-", "3")]


def test_table_profile_counts_rows_and_names_columns(spark, scratch):
    spark.createDataFrame([("A", "x"), ("A", "x"), ("B", None)], "SKU string, Note string").write.parquet(f"{scratch}/strategic_skus.parquet")
    spark.createDataFrame([], "SKU string, Segment string").write.parquet(f"{scratch}/segment_overrides.parquet")
    found = export.table_profile(spark, scratch, ("strategic_skus", "segment_overrides"))
    assert sorted(map(tuple, found.collect())) == [("segment_overrides", 0, 2, ["SKU", "Segment"]), ("strategic_skus", 3, 2, ["SKU", "Note"])]
