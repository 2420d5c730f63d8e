import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from demandsmith.plans import planning


def test_planning_cycle_invariants_and_rerun(spark, scratch):
    folder = data_dir("sf0.01")
    run = planning.planning_cycle(spark, folder, scratch)
    plan = spark.read.parquet(run.plan_path)
    rows = plan.collect()
    assert rows and len({(r.SKU, r.Date) for r in rows}) == len(rows)
    hist = spark.read.parquet(run.history_path)
    assert plan.select("SKU").distinct().count() == hist.select("SKU").distinct().count()
    for r in rows:
        assert r.Baseline_P10 <= r.Baseline_P50 <= r.Baseline_P90
        assert -1e-9 <= r.Constrained_Plan <= r.Plan + 1e-9 or r.Plan <= 0
    weekly = hist.groupBy("Date").agg(F.sum(F.coalesce("Sales", F.lit(0))).alias("t"))
    cap = int(0.8 * weekly.agg(F.avg("t")).first()[0])
    for w in plan.groupBy("Date").agg(F.sum("Constrained_Plan").alias("c"), F.sum("Plan").alias("p")).collect():
        assert w.c == pytest.approx(min(w.p, cap), rel=1e-9, abs=1e-6)
    assert run.total_volume == pytest.approx(sum(r.Constrained_Plan for r in rows))
    again = planning.planning_cycle(spark, folder, scratch)
    assert sorted(map(tuple, spark.read.parquet(again.plan_path).collect())) == sorted(map(tuple, rows))
    assert spark.read.parquet(run.quarantine_path).count() > 0
