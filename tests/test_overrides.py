"""Segment overrides over time, on made-up logs."""

import datetime as dt

import pytest

from conftest import data_dir
from demandsmith import jobs, schemas
from demandsmith.operators import overrides


def at(day, hour=0):
    return dt.datetime(2026, 1, day, hour)


def log(spark, rows):
    return spark.createDataFrame([(k, s, label and f"{{'segment': '{label}'}}", t) for k, s, label, t in rows], schemas.OVERRIDE_LOG)


def test_changes_and_returns_within_and_between_days(spark):
    rows = [(1, "a", "x", at(1, 1)), (2, "A ", "y", at(1, 2)), (3, "A", "y", at(2, 1)), (4, "A", "x", at(2, 2)), (5, "A", "z", at(3)), (6, "A", "x", at(3)),
            (7, "B", "x", at(1)), (8, "B", None, at(2)), (9, " ", "x", at(1)), (10, None, "x", at(1)), (12, "C", "y", at(4)), (11, "C", "x", at(4))]
    found = overrides.override_history(log(spark, rows[::-1])).collect()
    assert {r.SKU: tuple(r)[1:] for r in found} == {
        "A": (6, 4, 2, ["x", "y", "z"], "x", at(3)), "B": (1, 0, 0, ["x"], "x", None), "C": (2, 1, 0, ["x", "y"], "y", at(4))}


def test_the_last_override_before_each_moment_is_in_force(spark):
    rows = [(1, "A", "x", at(2)), (2, "A", "y", at(4)), (3, "A", "z", at(4)), (4, "A", None, at(5)), (5, "B", "x", at(9))]
    moments = spark.createDataFrame([("m1", at(1)), ("m2", at(2)), ("m3", at(3)), ("m4", at(6)), ("m4b", at(6))], "moment string, at timestamp")
    found = {(r.moment, r.SKU): r.segment for r in overrides.overrides_in_force(log(spark, rows), moments).collect()}
    assert found == {("m2", "A"): "x", ("m3", "A"): "x", ("m4", "A"): "z", ("m4b", "A"): "z"}
    assert overrides.overrides_in_force(log(spark, rows), moments.limit(0)).count() == 0


def test_errors_by_override_add_up_to_those_by_sku(spark):
    folder = data_dir("sf0.01")
    whole = {r.Run_Id: r for r in jobs.plan_accuracy(spark, folder).groupBy("Run_Id").agg({"weeks": "sum", "plan_error": "sum", "SKU": "count"}).collect()}
    parts = jobs.accuracy_by_override(spark, folder).groupBy("Run_Id").agg({"weeks": "sum", "plan_error": "sum", "skus": "sum"}).collect()
    assert len(parts) == len(whole) > 1
    for r in parts:
        assert (r["sum(weeks)"], r["sum(skus)"]) == (whole[r.Run_Id]["sum(weeks)"], whole[r.Run_Id]["count(SKU)"])
        assert r["sum(plan_error)"] == pytest.approx(whole[r.Run_Id]["sum(plan_error)"])
