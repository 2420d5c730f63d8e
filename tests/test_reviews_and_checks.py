"""Checks that fail, charts by range, plan reviews, stopped merges and text files, on small made-up rows."""

import datetime as dt
import os

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conftest import d, data_dir
from demandsmith import jobs, schemas
from demandsmith.operators import cleaning, forecast, history, plan_review, quality
from demandsmith.plans import adhoc, charts, planning
from demandsmith.sources import sales_files, segments, tables
from demandsmith.streaming.history_stream import HistoryStream
from demandsmith.streaming.reports_table import ReportsTable

PLAN = "Date date, SKU string, Baseline_P10 double, Baseline_P50 double, Plan double, Constrained_Plan double"


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def violations(df):
    return {r.column: (r.violations, r.passed) for r in df.collect()}


def test_every_check_counts_its_violations(spark):
    weeks = [d("2027-01-04"), d("2027-01-11")]
    plan = spark.createDataFrame([(weeks[0], "A", -1.0, 100.0, 50.0, 40.0), (weeks[1], "A", 1.0, None, 50.0, None), (weeks[0], "B", 1.0, 130.0, 50.0, 70.0), (weeks[0], "B", 1.0, 130.0, 50.0, -5.0)], PLAN)
    assert violations(quality.check_no_nulls(plan, ["Baseline_P50", "SKU"])) == {"Baseline_P50": (1, False), "SKU": (0, True)}
    assert violations(quality.check_non_negative(plan, ["Baseline_P10", "Plan"])) == {"Baseline_P10": (1, False), "Plan": (0, True)}
    assert violations(quality.check_horizon(plan, 2)) == {"Date": (1, False)}
    assert violations(quality.check_value_close(plan, "Baseline_P50", 100.0, 0.1)) == {"Baseline_P50": (3, False)}
    assert violations(quality.check_sum_limit(plan, F.lit(100))) == {"Constrained_Plan": (1, False)}
    books = spark.createDataFrame([("A", "stable_seasonal")], "SKU string, segment string")
    wanted = spark.createDataFrame([("A", ["intermittent"]), ("A", ["stable_seasonal"]), ("Z", ["intermittent"])], "SKU string, allowed array<string>")
    assert rows(quality.check_segments(books, wanted)) == [("A", True, "stable_seasonal", False), ("A", True, "stable_seasonal", True), ("Z", False, None, False)]


def test_a_value_beyond_three_deviations_is_a_violation(spark):
    cleaned = spark.createDataFrame([(d("2026-01-05") + dt.timedelta(7 * k), "A", 10.0 if k else 1000.0) for k in range(30)], "Date date, SKU string, Sales_Cleaned double").withColumn("Sales", F.col("Sales_Cleaned").cast("long"))
    assert [r.violations for r in cleaning.check_within_sigma(cleaned).collect()] == [1]


def test_chart_ranges(spark):
    dates = ["2025-12-29", "2026-01-05", "2026-02-02", "2026-05-04", "2026-08-03"]
    sales = [5, 7, 11, None, None]
    data = [(d(x), "A", s, *[None] * 2, *[1.0] * 7, "") for x, s in zip(dates, sales)]
    kinds = {c: "double" for c in schemas.PLAN_DOUBLE_COLUMNS} | {"Date": "date", "SKU": "string", "Sales": "long", "Promo_Flag": "int", "Marketing_Spend": "long", "Negotiation_Log": "string"}
    line = spark.createDataFrame(data, "Date date, SKU string, Sales long, Promo_Flag int, Marketing_Spend long, " + ", ".join(f"`{c}` double" for c in schemas.PLAN_DOUBLE_COLUMNS) + ", Negotiation_Log string").select(*[F.col(c).cast(kinds[c]).alias(c) for c in schemas.TIMELINE_COLUMNS])

    def periods(**ranges) -> list[str]:
        return sorted(str(r.period) for r in charts.requested_series(line, charts.ChartRequest("x", "A", **ranges)).collect())

    assert periods() == dates
    assert periods(year=2026) == dates[1:]
    assert periods(last_months=1) == dates[1:3]
    assert periods(next_months=6) == dates[3:4]
    assert periods(year=2025, last_months=2) == dates[:1]
    assert periods(year=2026, grain="quarter") == ["2026-01-01", "2026-04-01", "2026-07-01"]


def test_history_sales_count_once_for_each_sku(spark):
    spark.createDataFrame([("A", 10), ("A", 7)], "SKU string, Sales long").createOrReplaceTempView("sales")
    spark.createDataFrame([("A", 9.0, 8.0), ("A", 9.0, 6.0)], "SKU string, Plan double, Constrained_Plan double").createOrReplaceTempView("final_plan")
    spark.createDataFrame([("A", "intermittent")], "SKU string, segment string").createOrReplaceTempView("segmentation")
    assert rows(spark.sql(adhoc.DEFAULT_QUESTION)) == [("intermittent", 1, 4.0, 17)]


def test_labels_in_quotes_stay_as_written(spark):
    text = "{'segment': 'note: True', 'is_strategic': True, 'model_family': 'ETS', 'features': ['a: False']}"
    found = segments.scan_segment_overrides(spark.createDataFrame([("A", text)], "SKU string, Segment string")).first()
    assert (found.segment, found.is_strategic, found.features) == ("note: True", True, ["a: False"])


def test_a_stopped_merge_loses_nothing(spark, scratch, monkeypatch):
    valid = history.valid_reports(tables.site_sales(spark, data_dir("sf0.001")))
    early, late = valid.where(F.hash("Site", "SKU") % 2 == 0), valid.where(F.hash("Site", "SKU") % 2 != 0)
    table = ReportsTable(spark, os.path.join(scratch, "t"))
    table.merge(early)
    before = rows(table.read())
    # The merge stops after its weeks are written, before they are named as current.
    with monkeypatch.context() as stop:
        create = type(spark).createDataFrame
        stop.setattr(type(spark), "createDataFrame", lambda self, data, schema=None, **more: (_ for _ in ()).throw(KeyboardInterrupt) if "version" in str(schema) else create(self, data, schema, **more))
        with pytest.raises(KeyboardInterrupt):
            table.merge(late)
    assert rows(ReportsTable(spark, os.path.join(scratch, "t")).read()) == before
    again = ReportsTable(spark, os.path.join(scratch, "t"))
    again.merge(late)
    whole = ReportsTable(spark, os.path.join(scratch, "whole"))
    whole.merge(valid)
    assert rows(again.read()) == rows(whole.read())


def test_many_merges_leave_a_few_lists(spark, scratch):
    table = ReportsTable(spark, scratch)
    at = dt.datetime(2026, 1, 1)
    for k in range(8):
        table.merge(spark.createDataFrame([(d("2026-01-05"), "A", "ST-1", k, 0, 0, at + dt.timedelta(k))], schemas.SITE_SALES))
    assert len(os.listdir(f"{scratch}/reports/lists")) <= 4
    assert [r.Sales for r in ReportsTable(spark, scratch).read().collect()] == [7]


def test_quarantine_can_be_read_again_and_again(spark, scratch):
    stream = HistoryStream(spark, os.path.join(scratch, "s"))
    raw = tables.site_sales(spark, data_dir("sf0.001"))
    stream.process_batch(raw.limit(20).withColumn("SKU", F.lit(None).cast("string")), 0)
    assert stream.read_quarantine().count() == stream.read_quarantine().count() == 20
    assert tables.site_sales(spark, data_dir("sf0.001")).columns == schemas.SITE_SALES.names


def test_a_planning_cycle_fits_each_series_once(spark, scratch, monkeypatch):
    fits = spark.sparkContext.accumulator(0)
    fit = forecast._fit_batches

    def counted(*settings):
        run = fit(*settings)

        def inner(batches):
            for batch in run(batches):
                fits.add(batch["SKU"].nunique())
                yield batch

        return inner

    monkeypatch.setattr(forecast, "_fit_batches", counted)
    run = planning.planning_cycle(spark, data_dir("sf0.001"), scratch)
    smooth = spark.read.parquet(f"{scratch}/baseline").where(F.col("model_used").isin("holt_trend", "seasonal")).select("SKU").distinct().count()
    assert fits.value == smooth > 0
    assert spark.read.parquet(f"{scratch}/run_report").first().total_volume == run.total_volume


def test_sales_text_comes_back_without_its_bad_lines(spark, scratch):
    good = [(d("2026-01-05"), 'A "x", y', 5, 0, 1), (d("2026-01-12"), " B\nC", None, 1, None), (d("2026-01-12"), "back\\slash \\n \\\r\n\\", 1, 1, 1)]
    sales_files.write_sales_csv(spark.createDataFrame(good, schemas.HISTORY), scratch + "/csv")
    spark.createDataFrame([("Date,SKU,Sales,Promo_Flag,Marketing_Spend\n2026-13-45,A,5,0,0\n2026-01-05,\"A,5,0,0\n2026-01-05,A,many,0,0",)], "value string").coalesce(1).write.mode("append").text(scratch + "/csv")
    found, bad = sales_files.read_sales_csv(spark, scratch + "/csv")
    assert rows(found) == sorted(good, key=str)
    assert found.count() == len(good) and bad.count() == 3
    assert sorted(r.raw_text for r in bad.collect()) == ['2026-01-05,"A,5,0,0', "2026-01-05,A,many,0,0", "2026-13-45,A,5,0,0"]


def test_plan_versions_and_accuracy(spark):
    t, w = [dt.datetime(2026, 12, k) for k in (1, 2, 3)], [d("2026-12-07"), d("2026-12-14"), d("2026-12-21")]
    data = [("R1", t[0], w[0], "A", 1.0, 1.0, 1.0), ("R2", t[1], w[0], "A", 5.0, 6.0, 6.0), ("R2", t[1], w[1], "A", 5.0, 6.0, 6.0), ("R2", t[1], w[1], "B", 2.0, 2.0, 2.0),
            ("R3", t[2], w[1], "A", 5.0, 7.0, float("nan")), ("R3", t[2], w[1], "C", 1.0, 1.0, 1.0), ("R3", t[2], w[2], "A", 9.0, 9.0, 9.0)]
    versions = spark.createDataFrame(data + data[:2], schemas.PLAN_VERSIONS)
    assert rows(plan_review.compare_plan_versions(versions)) == [
        ("A", w[1], "changed", 6.0, None, 0.0, 1.0, None), ("B", w[1], "dropped", 2.0, None, None, None, None), ("C", w[1], "added", None, 1.0, None, None, None)]
    sold = spark.createDataFrame([(w[0], "A", 4), (w[1], "A", None)], "Date date, SKU string, Sales long")
    assert rows(plan_review.plan_accuracy(versions, sold)) == [("R1", "A", 1, 4, 1.0, 1.0, 3.0, 3.0), ("R2", "A", 1, 4, 5.0, 6.0, 1.0, 2.0)]


def test_promotion_effect_and_season_levels(spark):
    weeks = [d("2025-01-06") + dt.timedelta(7 * k) for k in range(104)]
    data = [(w, "A", float((10, 20, 30, 40)[(w.month % 12) // 3] + 7 * (k % 3 == 0)), int(k % 3 == 0)) for k, w in enumerate(weeks)]
    found = forecast.promotion_season_forecast(spark.createDataFrame(data, "Date date, SKU string, Sales_Cleaned double, Promo_Flag int")).collect()
    assert len(found) == 12 and all(r.promo_effect == pytest.approx(7) for r in found)
    assert {r.Date.month: round(r.forecast, 6) for r in found} == {1: 10, 2: 10, 3: 20}


def test_merged_overrides_do_not_depend_on_batches(spark):
    folder = data_dir("sf0.01")
    assert rows(jobs.merge_segment_overrides(spark, folder)) == rows(jobs.merge_segment_overrides(spark, folder, batches=1))


def test_reviews_agree_with_the_jobs_they_extend(spark):
    folder = data_dir("sf0.001")
    stress = jobs.scenario_stress_test(spark, folder).where("scenario = 'plan'").collect()
    cuts = {r.Date: r.c for r in jobs.allocate_capacity(spark, folder).groupBy("Date").agg(F.sum("Cut").alias("c")).collect()}
    assert {r.Date: pytest.approx(r.cut_volume) for r in stress} == cuts
    by_site = jobs.plan_by_site(spark, folder).groupBy("SKU", "Date").agg(F.sum("share").alias("s")).collect()
    assert by_site and all(r.s == pytest.approx(1) or r.s == pytest.approx(2) for r in by_site)
    both = jobs.forecast_model_comparison(spark, folder).join(jobs.baseline_forecast(spark, folder).select("SKU", "Date", "Baseline_P50"), ["SKU", "Date"]).collect()
    column = {"mean": "mean_p50", "intermittent": "intermittent_p50", "holt_trend": "trend_p50", "seasonal": "seasonal_p50"}
    assert both and all(r[column[r.model_used]] == pytest.approx(r.Baseline_P50) for r in both)
    assert isinstance(jobs.single_week_capacity_check(spark, folder), DataFrame)
    with pytest.raises(ValueError):
        jobs.single_week_capacity_check(spark, folder, "next week")
