import random

import pytest

from conftest import d, mondays
from demandsmith.operators import scenarios


def _baseline(spark, sku="A", p=(90.0, 100.0, 110.0), weeks=12, start="2025-01-06"):
    rows = [(day, sku, p[0], p[1], p[2]) for day in mondays(start, weeks)]
    return spark.createDataFrame(rows, "Date date, SKU string, Baseline_P10 double, Baseline_P50 double, "
                                       "Baseline_P90 double")


def _dated(spark, rows):
    return spark.createDataFrame(rows, "Event_Id long, SKU string, Date string, Uplift double")


def _offset(spark, rows):
    return spark.createDataFrame(rows, "Event_Id long, SKU string, Week_Offset int, Uplift double")


def test_single_dated_uplift(spark):
    out = scenarios.event_scenarios(_baseline(spark), _dated(spark, [(1, "A", "2025-01-06", 0.2)]), None) \
        .orderBy("Date").first()
    assert (out.Plan, out.Upside, out.Downside, out.Events_Applied) == pytest.approx((120.0, 134.0, 106.0, 1))


def test_stacked_events_are_capped_and_compound(spark):
    ev = _offset(spark, [(1, "A", 2, 0.2), (2, "A", 2, 0.9), (3, "A", 2, None), (4, "Z", 2, 0.3),
                         (5, "A", 12, 0.3), (6, "A", -1, 0.3), (7, "A", None, 0.3)])
    rows = {r.Date: r for r in scenarios.event_scenarios(_baseline(spark), None, ev).collect()}
    hit = rows[d("2025-01-20")]
    assert (hit.Plan, hit.Upside, hit.Downside, hit.Events_Applied) == pytest.approx((180.0, 206.0, 154.0, 2))
    assert sum(r.Events_Applied for r in rows.values()) == 2
    caps = {r.Event_Id: (r.Capped_Uplift, r.Was_Capped)
            for r in scenarios.cap_uplift(_dated(spark, [(9, "A", "x", -0.4)]), ev).collect()}
    assert caps[2] == (0.5, True) and caps[3] == (None, False) and caps[9] == (-0.4, False)


def test_event_days_truncate_toward_zero(spark):
    start = d("2025-01-06")
    days = ["2024-12-30", "2024-12-31", "2025-01-12", "2025-01-13", "TBD", "2025-02-30", " 2025-01-06", None]
    ev = _dated(spark, [(i, "A", s, 0.1) for i, s in enumerate(days)])
    rows = {r.Date: r.Events_Applied for r in scenarios.event_scenarios(_baseline(spark), ev, None).collect()}
    assert rows[start] == 2 and rows[d("2025-01-13")] == 1 and sum(rows.values()) == 3


def test_saved_uplift(spark):
    base = _baseline(spark, p=(308.3028, 668.5096, 1028.7164))
    out = scenarios.event_scenarios(base, None, _offset(spark, [(1, "A", 0, 0.5)])).orderBy("Date").first()
    assert (out.Plan, out.Upside, out.Downside) == pytest.approx((1002.7644, 1429.8222, 575.7066), abs=1e-3)


def _plan(spark, rows):
    return spark.createDataFrame(rows, "Date date, SKU string, Plan double")


def _strategic(spark, skus):
    return spark.createDataFrame([(s, "policy") for s in skus] or [("NONE", "x")], "SKU string, Note string")


def _greedy(rows, cap, strategic):
    by_week = {}
    for day, sku, plan in rows:
        by_week.setdefault(day, []).append([sku, plan])
    out = {}
    for day, items in by_week.items():
        items.sort(key=lambda x: (x[0] in strategic, -x[1], x[0]))
        short = sum(p for _, p in items) - cap
        for sku, p in items:
            cut = min(p, max(0.0, short)) if p > 0 else 0.0
            short -= cut
            out[(day, sku)] = p - cut
    return out
