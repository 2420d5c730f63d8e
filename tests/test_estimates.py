"""Missing sales, launches, promotions and drift against plain versions, on made-up histories."""

import datetime as dt

import numpy as np
import pytest

from conftest import d, data_dir, mondays
from demandsmith import jobs, schemas
from demandsmith.operators import drift, launches, missing_sales, promotions

HISTORY = "Date date, SKU string, Sales long, Promo_Flag int, Marketing_Spend long, Sales_Cleaned double"


def expected_level(weeks, sales, share):
    """Level and noise as one normal distribution; an unknown start is a mean to be estimated."""
    known = ~np.isnan(sales)
    t, y = weeks[known], sales[known]
    joint = share * np.minimum.outer(weeks - weeks[0], t - weeks[0])
    inverse = np.linalg.inv(joint[known] + np.eye(len(t)))
    mean = inverse.sum(0) @ y / inverse.sum()
    return mean + joint @ inverse @ (y - mean)


def likelihood(weeks, sales, share):
    """Of the differences between successive known sales."""
    known = ~np.isnan(sales)
    t, y = weeks[known], sales[known]
    step = np.diff(np.eye(len(t)), axis=0)
    spread = step @ (share * np.minimum.outer(t - t[0], t - t[0]) + np.eye(len(t))) @ step.T
    size = step @ y @ np.linalg.solve(spread, step @ y) / len(step)
    return -0.5 * (len(step) * np.log(size) + np.linalg.slogdet(spread)[1])


@pytest.mark.parametrize("share", [0.0, 0.01, 0.1, 1.0])
def test_levels_equal_a_dense_solution(share):
    draw = np.random.default_rng(int(share * 100))
    weeks = np.cumsum(draw.integers(1, 4, (40, 30)), axis=1).astype(float)
    sales = np.cumsum(draw.normal(0, np.sqrt(share), (40, 30)), axis=1) + draw.normal(50, 1, (40, 30))
    sales[draw.random(sales.shape) < 0.3] = np.nan
    for t, y, found in zip(weeks, sales, missing_sales.expected_levels(weeks, sales)):
        fits = {q: likelihood(t, y, q) for q in missing_sales.STEP_VARIANCES}
        best = min(q for q, fit in fits.items() if fit >= max(fits.values()) - 1e-6)
        assert found == pytest.approx(expected_level(t, y, best), rel=1e-9)


def test_levels_of_short_and_constant_series():
    weeks = np.arange(4.0)[None].repeat(4, 0)
    sales = np.array([[np.nan] * 4, [np.nan, 7, np.nan, np.nan], [5, np.nan, 5, 5], [2, np.nan, np.nan, 6]])
    found = missing_sales.expected_levels(weeks, sales)
    assert np.isnan(found[0]).all() and found[1].tolist() == [7] * 4 and found[2].tolist() == [5] * 4 and found[3].tolist() == [4] * 4


def test_missing_reports_are_filled_and_known_sales_stay(spark):
    weeks = mondays("2026-01-05", 4)
    at = dt.datetime(2026, 3, 1)
    data = [(weeks[0], "a", "ST-1", 10, 0, 0, at), (weeks[1], " A", "ST-1", None, 0, 0, at), (weeks[2], "A", "ST-1", 10, 0, 0, at),
            (weeks[1], "A", "ST-2", 3, 0, 0, at), (weeks[3], "A", "ST-3", None, 0, 0, at), (weeks[0], "B", "ST-1", None, 0, 0, at), (None, "B", "ST-1", 5, 0, 0, at)]
    found = missing_sales.fill_missing_sales(spark.createDataFrame(data, schemas.SITE_SALES)).collect()
    assert {(r.SKU, r.Date): (r.Sales_Filled, r.filled_reports) for r in found} == {
        ("A", weeks[0]): (10, 0), ("A", weeks[1]): (13, 1), ("A", weeks[2]): (10, 0), ("A", weeks[3]): (None, 0),
        ("B", weeks[0]): (None, 0), ("B", weeks[1]): (0, 0), ("B", weeks[2]): (0, 0), ("B", weeks[3]): (0, 0)}


def test_missing_sales_shuffle_no_figures_they_do_not_need(spark):
    weeks = mondays("2026-01-05", 2)
    at = dt.datetime(2026, 3, 1)
    # Made-up reports: loads that tie, with and without sales, a later load without sales, an exact copy, and no site.
    data = [(weeks[0], "A", "ST-1", 4, 1, 9, at), (weeks[0], "A", "ST-1", 6, 0, None, at), (weeks[0], "A", "ST-1", None, 1, 99, at),
            (weeks[1], "A", "ST-1", 8, 0, 0, at), (weeks[1], "A", "ST-1", None, None, None, at + dt.timedelta(1)),
            (weeks[1], "A", None, 3, 0, 0, None), (weeks[1], "A", None, 3, 0, 0, None)]
    found = missing_sales.fill_missing_sales(spark.createDataFrame(data, schemas.SITE_SALES))
    assert {(r.Date, r.Sales_Filled, r.filled_reports) for r in found.collect()} == {(weeks[0], 6, 0), (weeks[1], 9, 1)}
    above_the_scans = [x for x in found._jdf.queryExecution().executedPlan().toString().splitlines() if "Scan" not in x]
    assert not any("Marketing_Spend" in x or "Promo_Flag" in x for x in above_the_scans)


def test_new_skus_follow_earlier_launches(spark):
    weeks = mondays("2025-01-06", 60)
    draw = np.random.default_rng(1)
    launch = {"OLD": 0, "A": 2, "B": 20, "C": 45, "D": 50, "NEVER": 60}
    sales = {s: [0] * k + draw.integers(1, 50, 60 - k).tolist() for s, k in launch.items()}
    data = [(w, s, x or None if s == "A" else x, 0, 0, None) for s, xs in sales.items() for w, x in zip(weeks, xs)]
    found = launches.forecast_launches(spark.createDataFrame(data, HISTORY)).collect()
    since = {s: sales[s][k:] for s, k in launch.items() if 0 < k < 60}
    expected = {}
    for s, own in since.items():
        m = len(own)
        elders = [x for x in since.values() if len(x) >= m + 12]
        for h in range(1, 13 if m < 52 else 1):
            pace = sum(own) * sum(x[m + h - 1] for x in elders) / sum(sum(x[:m]) for x in elders) if elders else None
            expected[s, weeks[-1] + dt.timedelta(7 * h)] = (pace and pytest.approx(pace), m, len(elders))
    assert {(r.SKU, r.Date): (r.forecast, r.age, r.elders) for r in found} == expected


def test_promotions_are_unbroken_runs(spark):
    weeks = mondays("2026-03-02", 12)
    promo = [1, 1, 0, 0, 1, 0, 1, 1, 1, 0, 0, 1]
    # Spring sales of 20, and 8 more in a promotion; one week is unknown.
    sales = [20 + 8 * p for p in promo]
    data = [(w, "A", None if k == 7 else x, p, 4 * p, None if k == 7 else float(x)) for k, (w, p, x) in enumerate(zip(weeks, promo, sales))]
    data += [(w, "B", 5, 1, 0, 5.0) for w in weeks[:2]]
    found = promotions.promotion_results(spark.createDataFrame(data, HISTORY)).collect()
    assert {(r.SKU, r.start): (r.weeks, r.units, r.spend, r.extra_units and round(r.extra_units, 6), r.spend_per_extra_unit and round(r.spend_per_extra_unit, 6)) for r in found} == {
        ("A", weeks[0]): (2, 56, 8, 16, 0.5), ("A", weeks[4]): (1, 28, 4, 8, 0.5), ("A", weeks[6]): (3, 56, 12, 16, 0.75), ("A", weeks[11]): (1, 28, 4, 8, 0.5),
        ("B", weeks[0]): (2, 10, 0, None, None)}


def test_drift_equals_a_plain_loop(spark):
    weeks = mondays("2025-01-06", 60)
    draw = np.random.default_rng(4)
    errors = {f"S{k}": draw.normal(0, 10, 60) + (k - 4) * 3.0 * (np.arange(60) > 30) for k in range(9)} | {"FLAT": np.full(60, 3.0)}
    sold = [(w, s, 100 + int(e), 0, 0, None) for s, es in errors.items() for w, e in zip(weeks, es)]
    plans = [("R1", dt.datetime(2025, 1, 1), w, s, 0.0, 100.0, 0.0) for s in errors for w in weeks] + [("R0", dt.datetime(2024, 1, 1), w, "S0", 0.0, 900.0, 0.0) for w in weeks]
    expected = {}
    for s, es in errors.items():
        es = [float(int(e)) for e in es]
        deviation = np.std(es, ddof=1)
        sums, since = [0.0, 0.0], [0, 0]
        for k, e in enumerate(es if deviation > 1e-9 else []):
            for way, z in enumerate((e / deviation, -e / deviation)):
                since[way] = k if sums[way] == 0 else since[way]
                sums[way] = max(0.0, sums[way] + z - 0.5)
            if max(sums) > 5:
                way = int(sums[1] > 5)
                expected[s] = (weeks[k], ("above plan", "below plan")[way], weeks[since[way]], pytest.approx(np.mean(es[since[way]:k + 1])))
                break
    found = drift.forecast_drift(spark.createDataFrame(plans, schemas.PLAN_VERSIONS), spark.createDataFrame(sold, HISTORY)).collect()
    assert len(expected) > 2 and {r.SKU: (r.drift_date, r.direction, r.start, r.mean_error) for r in found} == expected


def test_jobs_on_the_sample_tables(spark):
    for folder in (data_dir("sf0.001"), data_dir("odd")):
        history = {(r.SKU, r.Date): r.Sales for r in jobs.weekly_sales_panel(spark, folder).collect()}
        filled = {(r.SKU, r.Date): r for r in jobs.fill_missing_sales(spark, folder).collect()}
        assert filled.keys() == history.keys()
        assert all(r.filled_reports or r.Sales_Filled == history[k] for k, r in filled.items())
        assert jobs.promotion_results(spark, folder).where("start IS NULL OR weeks < 1").count() == 0
        assert jobs.forecast_launches(spark, folder).where("forecast < 0").count() == 0
        assert jobs.forecast_drift(spark, folder).where(f"drift_date < start OR start < '{d('2025-01-06')}'").count() == 0
