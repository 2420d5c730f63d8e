"""Limited changes, weighted cuts and reconciled forecasts against plain solvers, on made-up plans."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir, mondays
from demandsmith import jobs
from demandsmith.operators import plan_change, reconcile, weighted_cuts


def projected(point, limits, rounds=20_000):
    """The nearest point at which no row of ``limits`` gives more than 0, by projecting on each in turn (Dykstra)."""
    x, kept = point.astype(float), np.zeros_like(limits)
    for _ in range(rounds):
        before = x
        for k, a in enumerate(limits):
            y = x + kept[k]
            x = y - max(0.0, a @ y) / (a @ a) * a
            kept[k] = y - x
        if np.abs(x - before).max() < 1e-13:
            break
    return x


def test_limited_plans_are_the_nearest(spark):
    draw = np.random.default_rng(0)
    for weeks in (2, 3, 5, 8):
        plans = draw.gamma(1, 50, (12, weeks)) * (draw.random((12, weeks)) > 0.2)
        plans[0] -= 60
        ahead, behind = np.eye(weeks)[1:], np.eye(weeks)[:-1]
        limits = np.r_[ahead - 1.2 * behind, 0.8 * behind - ahead]
        for plan, found in zip(plans, plan_change.nearest_within_change(plans, 0.2)):
            assert found == pytest.approx(projected(plan, limits), abs=1e-5)


def test_weeks_without_a_plan_stay_without(spark):
    weeks = mondays("2027-01-04", 3)
    data = [(weeks[2], "A", 120.0), (weeks[0], "A", 100.0), (weeks[1], "A", None), (weeks[0], "B", -5.0), (weeks[0], "C", 100.0), (weeks[1], "C", 200.0), (weeks[0], "D", None)]
    found = plan_change.limit_weekly_plan_change(spark.createDataFrame(data, "Date date, SKU string, Plan double")).collect()
    # C: the nearest pair (x, 1.2 x) to (100, 200).
    x = (100 + 1.2 * 200) / (1 + 1.2**2)
    assert {(r.SKU, r.Date): r.Limited_Plan for r in found} == {
        ("A", weeks[0]): 100, ("A", weeks[1]): None, ("A", weeks[2]): 120, ("B", weeks[0]): -5, ("C", weeks[0]): pytest.approx(x), ("C", weeks[1]): pytest.approx(1.2 * x), ("D", weeks[0]): None}


def test_weighted_cuts_cost_least(spark):
    folder = data_dir("sf0.01")
    found = jobs.policy_weighted_cuts(spark, folder).toPandas()
    limit = jobs.capacity_violations(spark, folder).first().capacity
    assert len(found) == jobs.cut_priority(spark, folder).count()
    for _, week in found.groupby("Date"):
        plan, importance = week["Plan"].fillna(0).clip(lower=0).to_numpy(), week["importance"].to_numpy()
        excess = max(0.0, plan.sum() - limit)
        low, high = 0.0, 1.0
        for _ in range(60):
            price = (low + high) / 2
            low, high = (price, high) if (plan * np.minimum(1, price / importance)).sum() < excess else (low, price)
        assert week["Cut"].to_numpy() == pytest.approx(plan * np.minimum(1, high / importance), abs=1e-6)
        assert week["Constrained_Plan"].sum() <= limit + 1e-6 or excess == 0


def test_importance_follows_the_policy(spark):
    week = mondays("2027-01-04", 1)[0]
    data = [(week, "A", 5.0, 10.0, 10.0, 10.0), (week, "B", 0.0, 5.0, 20.0, 10.0), (week, "C", None, None, None, None)]
    plan = spark.createDataFrame(data, "Date date, SKU string, Baseline_P10 double, Baseline_P50 double, Baseline_P90 double, Plan double")
    strategic = spark.createDataFrame([("A", "")], "SKU string, Note string")
    found = {r.SKU: r for r in weighted_cuts.policy_weighted_cuts(plan, strategic, F.lit(12.0)).collect()}
    share = 10 / (10 + 20 / 3)
    assert found["A"].importance == pytest.approx(0.4 * share + 0.3 + 0.2 + 0.1 * 0.5, abs=6e-4)
    assert found["B"].importance == pytest.approx(0.4 * share + 0.3 * 0.5, abs=6e-4)
    assert found["C"].Cut == 0 and found["C"].Constrained_Plan is None
    assert found["A"].Cut + found["B"].Cut == pytest.approx(8) and found["A"].Cut < found["B"].Cut


def least(b, s, t, steps=40_000):
    """The non-negative table with the least differences from guesses ``b`` and from row and column aims, one value at a time."""
    f = b.copy()
    rows, columns = b.sum(1), b.sum(0)
    for _ in range(steps):
        before = f.copy()
        for i, j in zip(*np.nonzero(b)):
            pull, weight = 1.0, 1 / b[i, j]
            for aim, total, volume in ((s[i], f[i].sum(), rows[i]), (t[j], f[:, j].sum(), columns[j])):
                if aim is not None:
                    pull, weight = pull + (aim - total + f[i, j]) / volume, weight + 1 / volume
            f[i, j] = max(0.0, pull / weight)
        if np.abs(f - before).max() < 1e-12:
            break
    return f


def test_reconciled_forecasts_equal_a_plain_solution(spark):
    draw = np.random.default_rng(2)
    b = draw.gamma(1, 20, (5, 4)) * (draw.random((5, 4)) > 0.3)
    b[0] += 1
    weeks = mondays("2027-01-04", 2)
    # The second week has aims far below recent demand, so that some forecasts end at 0, and some weeks have no aim.
    s = {weeks[0]: [float(x) for x in b.sum(1) * draw.uniform(0.8, 1.3, 5)], weeks[1]: [0.0, 0.0, None, *map(float, b.sum(1)[3:] * 2)]}
    t = {weeks[0]: [float(x) for x in b.sum(0) * draw.uniform(0.8, 1.3, 4)], weeks[1]: [0.0, None, *map(float, b.sum(0)[2:])]}
    pairs = spark.createDataFrame([(f"T{j}", f"S{i}", float(b[i, j])) for i, j in zip(*np.nonzero(b))], "Site string, SKU string, b double")
    skus = spark.createDataFrame([(f"S{i}", w, x) for w in weeks for i, x in enumerate(s[w])], "SKU string, Date date, s double")
    sites = spark.createDataFrame([(f"T{j}", w, x) for w in weeks for j, x in enumerate(t[w])], "Site string, Date date, t double")
    found = {(r.SKU, r.Site, r.Date): r.forecast for r in reconcile.reconcile(pairs, skus, sites).collect()}
    assert len(found) == 2 * np.count_nonzero(b)
    expected = {w: least(b, s[w], t[w]) for w in weeks}
    assert (expected[weeks[1]][b > 0] == 0).any()
    for (sku, site, week), value in found.items():
        assert value == pytest.approx(expected[week][int(sku[1:]), int(site[1:])], abs=1e-5)
