import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import d, mondays
from demandsmith.operators import forecast, smoothing


def _cleaned(spark, series):
    rows = []
    for sku, values in series.items():
        for day, v in zip(mondays("2024-01-01", len(values)), values):
            rows.append((day, sku, None if v is None else float(v)))
    return spark.createDataFrame(rows, "Date date, SKU string, Sales_Cleaned double")


def test_one_point_gives_twelve_flat_weeks(spark):
    out = forecast.forecast_bands(_cleaned(spark, {"A": [100]})).orderBy("Date").collect()
    assert len(out) == 12 and out[0].Date == d("2024-01-08") and out[-1].Date == d("2024-03-25")
    assert all((r.Baseline_P10, r.Baseline_P50, r.Baseline_P90) == (100.0, 100.0, 100.0) for r in out)


def test_intermittent_bands(spark):
    cleaned = _cleaned(spark, {"A": [0, 0, 0, 10, 30]})
    p = forecast.flat_forecast(cleaned, forecast.INTERMITTENT).first().forecast
    assert p == 10.0
    stats = forecast.forecast_stats(cleaned).withColumn("forecast", F.lit(p))
    b = forecast.with_bands(stats).first()
    assert b.Baseline_P10 == 0.0 and b.Baseline_P90 == pytest.approx(24.927, abs=1e-3)


def _trend_loop(y, horizon):
    """Straightforward loop over the grid, for comparison with the vectorised kernel."""
    t = [i + 1 for i, v in enumerate(y) if v is not None]
    v = [x for x in y if x is not None]
    tm, ym = sum(t) / len(t), sum(v) / len(v)
    slope = sum((a - tm) * (b - ym) for a, b in zip(t, v)) / sum((a - tm) ** 2 for a in t)
    best = None
    for i in range(11):
        for j in range(11):
            a, b = i / 10, j / 10
            lv, sl, sse = ym - slope * tm, slope, 0.0
            for obs in y:
                e = 0.0 if obs is None else obs - (lv + sl)
                lv, sl = lv + sl + a * e, sl + a * b * e
                sse += e * e
            key = round(sse, 4)
            if best is None or key < best[0]:
                best = (key, a, b, [lv + h * sl for h in range(1, horizon + 1)])
    return best


def _season_loop(y, horizon, m):
    n = len(y)
    first = [x for x in y[:m] if x is not None]
    l0 = sum(first) / len(first)
    cycles = []
    for c in range(n // m):
        seg = y[c * m:(c + 1) * m]
        vals = [x for x in seg if x is not None]
        cycles.append((seg, sum(vals) / len(vals)))
    s0 = []
    for j in range(m):
        devs = [seg[j] - cm for seg, cm in cycles if seg[j] is not None]
        s0.append(sum(devs) / len(devs) if devs else 0.0)
    best = None
    for i in range(11):
        for j in range(11 - i):
            a, g = i / 10, j / 10
            lv, s, sse = l0, list(s0), 0.0
            for t, obs in enumerate(y):
                k = t % m
                e = 0.0 if obs is None else obs - lv - s[k]
                lv += a * e
                s[k] += g * e
                sse += e * e
            key = round(sse, 4)
            if best is None or key < best[0]:
                best = (key, a, g, [lv + s[(n + h - 1) % m] for h in range(1, horizon + 1)])
    return best


def test_trend_kernel_matches_loop():
    rng = np.random.default_rng(7)
    series = [list(10 + 2 * np.arange(1, 21) + rng.normal(0, 3, 20)) for _ in range(4)]
    series[1][3] = None
    y = np.array([[np.nan if v is None else v for v in s] for s in series])
    fc, a, b = smoothing.fit_trend(y, 12)
    for k, s in enumerate(series):
        _, la, lb, lfc = _trend_loop(s, 12)
        assert (a[k], b[k]) == (la, lb)
        assert np.allclose(fc[k], lfc, rtol=1e-9, atol=1e-9)


def test_exact_trend_is_recovered(spark):
    out = forecast.forecast_holt_trend(_cleaned(spark, {"A": [10 + 2 * t for t in range(1, 21)]})) \
        .orderBy("Date").collect()
    assert [round(r.forecast, 6) for r in out[:3]] == [52.0, 54.0, 56.0]


def test_season_kernel_matches_loop():
    rng = np.random.default_rng(11)
    m = 52
    series = [list(100 + 20 * np.sin(np.arange(110) * 2 * np.pi / m) + rng.normal(0, 4, 110)) for _ in range(3)]
    series[2][60] = None
    y = np.array([[np.nan if v is None else v for v in s] for s in series])
    fc, a, g = smoothing.fit_season(y, 12, m)
    for k, s in enumerate(series):
        _, la, lg, lfc = _season_loop(s, 12, m)
        assert (a[k], g[k]) == (la, lg)
        assert np.allclose(fc[k], lfc, rtol=1e-9, atol=1e-9)


def test_repeating_season_repeats(spark):
    cycle = [float(10 + (i % 7)) for i in range(52)]
    out = forecast.forecast_seasonal(_cleaned(spark, {"A": cycle + cycle})).orderBy("Date").collect()
    assert [round(r.forecast, 9) for r in out] == [round(v, 9) for v in cycle[:12]]
    short = forecast.forecast_seasonal(_cleaned(spark, {"A": (cycle + cycle)[:103]})).count()
    assert short == 0


def test_baseline_dispatches_by_family(spark):
    cycle = [float(10 + (i % 7)) for i in range(52)]
    cleaned = _cleaned(spark, {"S": cycle + cycle, "T": [float(v) for v in range(1, 31)],
                               "C": [0, 0, 4, 0, 8], "M": [3, 5], "U": [1, None]})
    books = spark.createDataFrame(
        [("S", "ETS"), ("T", "ETS"), ("C", "Croston"), ("M", "Regression"), ("U", "ETS")],
        "SKU string, model_family string")
    got = {r.SKU: r.model_used for r in forecast.baseline_forecast(cleaned, books).collect()}
    assert got == {"S": "seasonal", "T": "holt_trend", "C": "intermittent", "M": "mean", "U": "mean"}
    rows = forecast.baseline_forecast(cleaned, books).collect()
    assert all(r.Baseline_P10 <= r.Baseline_P50 <= r.Baseline_P90 for r in rows)
    assert len(rows) == 5 * 12


def test_approximate_quartiles_meet_rank_bound(spark):
    import math

    from conftest import data_dir
    from demandsmith import jobs

    folder = data_dir("sf0.01")
    approx = {r.SKU: r for r in jobs.approx_describe_by_sku(spark, folder).collect()}
    values = {}
    for r in jobs.clip_outliers(spark, folder).where("Sales_Cleaned IS NOT NULL").collect():
        values.setdefault(r.SKU, []).append(r.Sales_Cleaned)
    for sku, vals in values.items():
        vals.sort()
        n = len(vals)
        row = approx[sku]
        assert row["count"] == n
        for q, got in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - q * n) for k in ranks) <= math.ceil(0.01 * n)
