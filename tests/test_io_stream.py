import datetime as dt
import json
import os
import re

import pytest
from pyspark.sql import functions as F

from conftest import d, data_dir, mondays
from demandsmith import jobs, schemas
from demandsmith.operators import history
from demandsmith.sources import export, plan_files, segments, tables
from demandsmith.streaming.history_stream import HistoryStream
from demandsmith.streaming.reports_table import ReportsTable
from demandsmith.streaming.week_table import WeekTable


def _plan_rows(spark):
    # Made-up plan rows with empty, missing and space-led logs and non-finite numbers.
    rows = [
        (d("2027-01-04"), "A", 1.0, 2.0, float("nan"), 2.0, float("inf"), 1.0, 2.0, ""),
        (d("2027-01-04"), "B", 1.0, 2.0, 3.0, 2.0, 3.0, 1.0, 0.5, " Cut 1.5 by Agent."),
        (d("2027-01-04"), "B", 1.0, 2.0, 3.0, 2.0, 3.0, 1.0, 0.5, " Cut 1.5 by Agent."),
        (d("2027-01-11"), "C", 0.1, 0.2, 0.30000000000000004, 0.2, 1e-300, 0.0, float("nan"), None),
        (d("2027-01-18"), "D", 1.0, 2.0, 3.0, 2.0, 3.0, 1.0, 1.0, 'Cut 1 due to capacity limit, "quoted"\n and \\n more\r\n'),
    ]
    return spark.createDataFrame(rows, schemas.PLAN)


def test_plan_file_round_trip(spark, scratch):
    plan = plan_files.scan_plan_file(_plan_rows(spark))
    folder = os.path.join(scratch, "plan")
    plan_files.write_plan_csv(plan, folder)
    plan_files.write_plan_csv(plan, folder)
    back = plan_files.read_plan_csv(spark, folder)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, plan.collect()), key=str)
    logs = sorted(r.Negotiation_Log for r in back.collect())
    assert "" in logs and " Cut 1.5 by Agent." in logs


def test_json_records(spark, scratch):
    recs = export.plan_json_records(plan_files.scan_plan_file(_plan_rows(spark)))
    export.write_json_records(recs, os.path.join(scratch, "json"))
    back = [json.loads(r.json) for r in export.read_json_records(spark, os.path.join(scratch, "json")).collect()]
    assert len(back) == 5 and all(set(o) == set(schemas.PLAN_COLUMNS) for o in back)
    a = [o for o in back if o["SKU"] == "A"][0]
    assert a["Baseline_P90"] is None and a["Upside"] is None and a["Negotiation_Log"] == "" and a["Date"] == "2027-01-04"


def test_segmentation_round_trip(spark, scratch):
    books = spark.createDataFrame(
        [("A", "stable_seasonal", True, "ETS", ["Season"]), ("B", "promo_sensitive", False, "Regression",
                                                             ["Promo_Flag", "Season"])],
        "SKU string, segment string, is_strategic boolean, model_family string, features array<string>")
    folder = os.path.join(scratch, "seg")
    segments.write_segmentation(books, folder)
    back = segments.read_segmentation(spark, folder)
    parsed = {r.SKU: json.loads(r.Segment) for r in back.collect()}
    assert parsed["A"] == {"segment": "stable_seasonal", "is_strategic": True, "model_family": "ETS",
                           "features": ["Season"]}
    again = {r.SKU: (r.segment, r.is_strategic, r.model_family, r.features)
             for r in segments.scan_segment_overrides(back).collect()}
    assert again == {r.SKU: (r.segment, r.is_strategic, r.model_family, r.features) for r in books.collect()}


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_upsert_in_batches_and_twice(spark, scratch):
    valid = history.valid_reports(tables.site_sales(spark, data_dir("sf0.001")))
    once = ReportsTable(spark, os.path.join(scratch, "once"))
    once.merge(valid)
    parts = [valid.where(F.pmod(F.hash("Site", "Date", "Loaded_At"), F.lit(3)) == i) for i in range(3)]
    split = ReportsTable(spark, os.path.join(scratch, "split"))
    for p in (parts[2], parts[0], parts[1], parts[0]):
        split.merge(p)
    assert _rows(once.read()) == _rows(split.read())
    assert once.read().count() == once.read().select("Site", "SKU", "Date").distinct().count()


def test_a_merge_deals_reports_out_once_and_a_first_one_reads_them_once(spark, scratch, monkeypatch):
    valid = history.valid_reports(tables.site_sales(spark, data_dir("sf0.001")))
    passes = spark.sparkContext.accumulator(0)

    def counted(batches):
        passes.add(1)
        yield from batches

    table = ReportsTable(spark, os.path.join(scratch, "t"))
    written = []
    replace = WeekTable.replace_weeks
    monkeypatch.setattr(WeekTable, "replace_weeks", lambda self, rows, weeks=None: (written.append(rows), replace(self, rows, weeks)))
    table.merge(valid.coalesce(1).mapInArrow(counted, valid.schema))
    assert passes.value == 1
    table.merge(valid)
    assert [_dealt_by(rows) for rows in written] == [["Date"], ["Date"]]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _dealt_by(df):
    """The first column of each shuffle by key."""
    return re.findall(r"Exchange hashpartitioning\((\w+)", _plan(df))


def test_odd_batches_merge_as_before(spark, scratch):
    at = dt.datetime(2026, 3, 1)
    week = d("2026-01-05")
    table = ReportsTable(spark, os.path.join(scratch, "t"))
    table.merge(spark.createDataFrame([], schemas.SITE_SALES))
    assert table.read().count() == 0
    # Made-up reports: without a site, without a load time or figures, sent twice, and without a week, which no table keeps.
    odd = [(week, "A", None, 1, 0, 0, at), (week, "A", None, 2, 0, 0, at), (week, "A", "ST-1", None, None, None, None),
           (week, "B", "ST-1", 5, 1, 2, at), (week, "B", "ST-1", 5, 1, 2, at), (None, "B", "ST-1", 7, 0, 0, at)]
    kept = {("A", None, 2), ("A", "ST-1", None), ("B", "ST-1", 5)}
    first = ReportsTable(spark, os.path.join(scratch, "first"))
    for merged in (table, first, first):
        merged.merge(spark.createDataFrame(odd, schemas.SITE_SALES))
        found = merged.read().collect()
        assert len(found) == 3 and {(r.SKU, r.Site, r.Sales) for r in found} == kept


def test_streamed_history_deals_reports_out_once_and_finds_skus_and_span_in_one_pass(spark, scratch, monkeypatch):
    at = dt.datetime(2026, 3, 1)
    weeks = mondays("2026-01-05", 3)
    # Made-up reports: a tie that counts twice, exact copies that count once, a site that is null, and a late restatement.
    first = [(weeks[0], " a", "ST-1", 4, 1, 1, at), (weeks[0], "A", "ST-1", 5, 0, 1, at), (weeks[2], "B", None, 3, 0, None, at), (weeks[2], "B", None, 3, 0, None, at),
             (None, "A", "ST-1", 9, 0, 0, at), (weeks[0], " ", "ST-1", 9, 0, 0, at)]
    late = [(weeks[2], "B", None, 8, 0, 2, at + dt.timedelta(1)), (weeks[1], "B", "ST-2", None, None, None, at)]
    stream = HistoryStream(spark, os.path.join(scratch, "s"))
    written = []
    replace = WeekTable.replace_weeks
    monkeypatch.setattr(WeekTable, "replace_weeks", lambda self, rows, weeks=None: (written.append(rows), replace(self, rows, weeks)))
    for k, rows in enumerate((first, late)):
        stream.process_batch(spark.createDataFrame(rows, schemas.SITE_SALES), k)
    assert [_dealt_by(rows) for rows in written[::2]] == [["Date"], ["Date"]]
    got = stream.read_history()
    assert _rows(got) == _rows(history.weekly_sales_panel(spark.createDataFrame(first + late, schemas.SITE_SALES)))
    # The SKUs and the span of weeks come from one pass.
    assert "ReusedExchange" in _plan(got)


def _stage(spark, folder, df, pieces):
    edges = df.select(F.percentile_approx(F.unix_micros("Loaded_At"),
                                          [i / pieces for i in range(1, pieces)])).first()[0]
    cuts = [None] + list(edges) + [None]
    for i in range(pieces):
        lo, hi = cuts[i], cuts[i + 1]
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.unix_micros("Loaded_At") > lo)
        if hi is not None:
            cond = cond & (F.unix_micros("Loaded_At") <= hi)
        df.where(cond).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"c{i:03d}"))


def test_stream_restart_equals_batch(spark, scratch):
    raw = tables.site_sales(spark, data_dir("sf0.001"))
    expected = _rows(history.weekly_sales_panel(raw))
    landing = os.path.join(scratch, "landing")
    _stage(spark, landing, raw, 4)
    state = HistoryStream(spark, os.path.join(scratch, "state"))
    # First run sees only the first two arrivals, then stops.
    first = os.path.join(scratch, "first")
    os.makedirs(first)
    for name in sorted(os.listdir(landing))[:2]:
        os.symlink(os.path.join(landing, name), os.path.join(first, name))
    state.run_available(os.path.join(first, "*", "*.parquet"))
    for name in sorted(os.listdir(landing))[2:]:
        os.symlink(os.path.join(landing, name), os.path.join(first, name))
    got = _rows(state.run_available(os.path.join(first, "*", "*.parquet")))
    assert got == expected
    state.process_batch(raw.limit(50), 99)
    assert _rows(state.read_history()) == expected


def test_registered_writers_return_what_they_wrote(spark):
    folder = data_dir("sf0.001")
    plan = jobs.write_plan(spark, folder)
    assert _rows(plan) == _rows(plan_files.scan_plan_file(tables.saved_plan(spark, folder)))
    assert jobs.allocate_capacity(spark, folder).count() == plan_files.plan_rows(
        tables.saved_plan(spark, folder)).count()
    with pytest.raises(Exception):
        jobs.weekly_sales_panel(spark, os.path.join(folder, "missing"))
