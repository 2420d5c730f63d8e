import datetime as dt

from pyspark.sql import functions as F

from conftest import d, data_dir
from demandsmith import schemas
from demandsmith.operators import history
from demandsmith.sources import tables
from demandsmith.testing.compare import compare_with_sql


def _reports(spark, rows):
    return spark.createDataFrame(rows, schemas.SITE_SALES)


T0 = dt.datetime(2025, 1, 13, 2, 0, 0)
T1 = dt.datetime(2025, 2, 1, 9, 0, 0)


def test_latest_report_wins_copies_count_once_and_weeks_fill(spark):
    w0, w1, w2 = d("2025-01-06"), d("2025-01-13"), d("2025-01-20")
    rows = [
        (w0, "SKU_A", "ST-1", 10, 0, 5, T0),
        (w0, "SKU_A", "ST-1", 10, 0, 5, T0),      # exact copy
        (w0, "sku_a ", "ST-1", 99, 1, 7, T1),     # later restatement, other spelling
        (w0, "SKU_A", "ST-2", 4, 0, None, T0),
        (w2, "SKU_A", "ST-1", None, None, None, T0),
        (w1, "SKU_B", "ST-1", -3, 1, 2, T0),
        (None, "SKU_B", "ST-1", 1, 0, 0, T0),     # no date
        (w1, "  ", "ST-1", 1, 0, 0, T0),          # blank SKU
    ]
    raw = _reports(spark, rows)
    got = {(r.SKU, r.Date): r for r in history.weekly_sales_panel(raw).collect()}
    assert len(got) == 6
    a0 = got[("SKU_A", w0)]
    assert (a0.Sales, a0.Promo_Flag, a0.Marketing_Spend) == (103, 1, 7)
    assert got[("SKU_A", w1)].Sales == 0
    assert got[("SKU_A", w2)].Sales is None and got[("SKU_A", w2)].Promo_Flag == 0
    assert got[("SKU_B", w0)].Sales == 0
    assert got[("SKU_B", w1)].Sales == -3
    q = history.quarantined_reports(raw).select("reason").collect()
    assert sorted(r.reason for r in q) == ["missing_date", "missing_sku"]


def test_many_tasks_make_the_week_grid(spark):
    w0, w9 = d("2025-01-06"), d("2025-03-10")
    rows = [(w, f"SKU_{i}", "ST-1", 1, 0, 0, T0) for i in range(40) for w in (w0, w9)]
    grid = history.full_grid(history.valid_reports(_reports(spark, rows)))
    by_task = grid.groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in by_task) == 40 * 10
    assert max(r["count"] for r in by_task) <= 40 * 10 / 4


def test_different_reports_of_one_load_all_count_and_their_copies_do_not(spark):
    w0 = d("2025-01-06")
    rows = [(w0, "SKU_A", "ST-1", sales, None, 1, T1) for sales in (5, 7, None, 7, None)] + [(w0, "SKU_A", "ST-1", 100, 1, 1, T0)]
    got = history.weekly_sales_panel(_reports(spark, rows)).collect()
    assert [tuple(r) for r in got] == [(w0, "SKU_A", 12, 0, 3)]


def test_latest_report_per_key_is_order_free_and_idempotent(spark):
    w0 = d("2025-01-06")
    rows = [
        ("ST-1", "SKU_A", w0, 5, 0, 1, T0),
        ("ST-1", "SKU_A", w0, 7, 0, 1, T1),
        ("ST-1", "SKU_A", w0, None, 1, 1, T1),
        ("ST-2", "SKU_A", w0, 2, 0, 1, T0),
    ]
    df = spark.createDataFrame(rows, "Site string, SKU string, Date date, Sales long, Promo_Flag int, "
                                     "Marketing_Spend long, Loaded_At timestamp")
    once = sorted(history.latest_report_per_key(df).collect())
    twice = sorted(history.latest_report_per_key(df.unionByName(df)).collect())
    assert once == twice
    st1 = [r for r in once if r.Site == "ST-1"][0]
    assert st1.Sales == 7 and st1.Loaded_At == T1


def test_history_matches_reference_sql(spark):
    for scale in ("sf0.01", "odd"):
        folder = data_dir(scale)
        panel = history.weekly_sales_panel(tables.site_sales(spark, folder))
        assert compare_with_sql(panel, folder, history.WEEKLY_SALES_PANEL_SQL) == []


def test_history_plan_keeps_aggregates_partial(spark):
    panel = history.weekly_sales_panel(tables.site_sales(spark, data_dir("sf0.001")))
    plan = panel._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "PythonUDF" not in plan
