import math

import pytest
from pyspark.sql import functions as F

from conftest import mondays
from demandsmith.operators import cleaning, segmentation
from demandsmith.sources import segments


def _hist(spark, sku_values):
    rows = []
    for sku, values in sku_values.items():
        for day, v in zip(mondays("2024-01-01", len(values)), values):
            rows.append((day, sku, v))
    return spark.createDataFrame(rows, "Date date, SKU string, Sales long")


def _cleaned(spark, values, sku="A"):
    out = cleaning.clip_with_zscore(_hist(spark, {sku: values})).orderBy("Date").collect()
    return [r.Sales_Cleaned for r in out], [r.z_score for r in out]


def test_outlier_in_three_rows_is_unchanged(spark):
    cleaned, z = _cleaned(spark, [100, 100, 10000])
    assert cleaned == [100.0, 100.0, 10000.0]
    assert max(abs(x) for x in z) == pytest.approx(1.1547, abs=1e-4)


def test_missing_value_stays_null(spark):
    cleaned, _ = _cleaned(spark, [100, None, 100])
    assert cleaned == [100.0, None, 100.0]


def test_real_clip(spark):
    cleaned, z = _cleaned(spark, [100] * 19 + [1000])
    assert max(z) == pytest.approx(4.249, abs=1e-3)
    assert cleaned[-1] == pytest.approx(748.738, abs=1e-3)
    anomalies = cleaning.detect_anomalies(_hist(spark, {"A": [100] * 19 + [1000]})).count()
    assert anomalies == 1


def test_constant_and_single_rows(spark):
    cleaned, z = _cleaned(spark, [5, 5, 5])
    assert cleaned == [5.0, 5.0, 5.0] and z == [None, None, None]
    cleaned, z = _cleaned(spark, [5])
    assert cleaned == [5.0] and z == [None]


def _segment(spark, values):
    hist = _hist(spark, {"A": values}).withColumn("Sales_Cleaned", F.col("Sales").cast("double"))
    m = segmentation.sku_metrics(hist)
    return segmentation.classify_segments(m).first()


def test_segments_from_fixture_series(spark):
    volatile = _segment(spark, [10, 1000, 50])
    assert volatile.segment == "promo_sensitive" and volatile.cv == pytest.approx(1.586, abs=1e-3)
    stable = _segment(spark, [100, 105, 95])
    assert stable.segment == "stable_seasonal" and stable.cv == pytest.approx(0.05, abs=1e-9)
    assert _segment(spark, [0, 0, 0, 10, 30]).segment == "intermittent"
    edge = _segment(spark, [0, 0, 10, 10])
    assert edge.zero_proportion == 0.5 and edge.segment == "promo_sensitive"


def test_zero_share_counts_null_rows(spark):
    hist = _hist(spark, {"A": [0, None, 0, 4]}).withColumn("Sales_Cleaned", F.col("Sales").cast("double"))
    m = segmentation.sku_metrics(hist).first()
    assert m.zero_proportion == 0.5


def test_segment_text_parsing(spark):
    # Made-up planner playbooks in the saved forms: Python literal, JSON, cut off, empty.
    rows = [
        ("S1", "{'segment': 'intermittent', 'is_strategic': False, 'model_family': 'Croston', 'features': ['Season']}"),
        ("S2", '{"segment": "stable_seasonal", "is_strategic": true, "model_family": "Regression", "features": []}'),
        ("S3", "{'segment': 'promo_sensitive', 'is_strat"),
        ("S4", ""),
        ("S5", None),
        ("S6", "{'segment': 'new_product'}"),
    ]
    df = spark.createDataFrame(rows, "SKU string, Segment string")
    got = {r.SKU: r for r in segments.scan_segment_overrides(df).collect()}
    assert sorted(got) == ["S1", "S2", "S6"]
    assert got["S1"].is_strategic is False and got["S1"].features == ["Season"]
    assert got["S2"].model_family == "Regression" and got["S2"].is_strategic is True
    assert got["S6"].segment == "new_product" and got["S6"].model_family is None
    bad = {r.SKU: r.reason for r in segments.unreadable_segment_overrides(df).collect()}
    assert bad == {"S3": "unparsable", "S4": "empty", "S5": "null"}


def test_playbooks_from_labels(spark):
    labels = spark.createDataFrame(
        [("A", "stable_seasonal"), ("B", "intermittent"), ("C", "promo_sensitive"), ("D", "new_product"), ("E", None)],
        "SKU string, segment string")
    strategic = spark.createDataFrame([("A", "flagship")], "SKU string, Note string")
    got = {r.SKU: r for r in segmentation.assign_playbooks(labels, strategic).collect()}
    assert sorted(got) == ["A", "B", "C", "D"]
    assert got["A"].model_family == "ETS" and got["A"].is_strategic
    assert got["B"].model_family == "Croston" and got["C"].features == ["Promo_Flag", "Season"]
    assert got["D"].model_family == "Regression" and got["D"].features == ["Season"]
