import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from demandsmith.functions.columns import (clip_between, finite_or_null, normalize_sku,
                                            shortest_float_text, whole_number_half_even,
                                            whole_number_half_up)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.floats(min_value=1e-4, max_value=1e15, allow_nan=False), min_size=1, max_size=40))
def test_shortest_float_text_matches_python_repr(spark, values):
    rows = spark.createDataFrame([(v,) for v in values], "x double") \
        .select("x", shortest_float_text("x").alias("t")).collect()
    assert all(r.t == repr(r.x) for r in rows)


def test_shortest_float_text_edges(spark):
    vals = [6.0, 61.9, 0.1, 1e7, 12345678.9, 1e-4, 0.001, 2.5e-5, 1e16, 1e22, -3.5, 0.0, 1413.0]
    rows = spark.createDataFrame([(v,) for v in vals], "x double") \
        .select("x", shortest_float_text("x").alias("t")).collect()
    assert [r.t for r in rows] == [repr(v) for v in vals]


def test_rounding_texts(spark):
    df = spark.createDataFrame([(2.5,), (3.5,), (-2.5,), (0.49,)], "x double")
    out = df.select(whole_number_half_even(F.col("x")).alias("e"), whole_number_half_up(F.col("x")).alias("u")).collect()
    assert [r.e for r in out] == ["2", "4", "-2", "0"]
    assert [r.u for r in out] == ["3", "4", "-2", "0"]


def test_non_finite_and_clip_keep_nulls(spark):
    df = spark.createDataFrame([(float("nan"),), (float("inf"),), (-float("inf"),), (None,), (-1.0,), (5.0,)], "x double")
    out = [r[0] for r in df.select(finite_or_null("x")).collect()]
    assert out[:4] == [None, None, None, None] and out[4:] == [-1.0, 5.0]
    clipped = [r[0] for r in df.select(clip_between(finite_or_null("x"), F.lit(0.0), F.lit(2.0))).collect()]
    assert clipped == [None, None, None, None, 0.0, 2.0]


def test_normalize_sku(spark):
    # Made-up product codes with surrounding white space and lower case.
    df = spark.createDataFrame([(" sku_1 ",), ("\tSKU_2\n",), ("   ",), (None,)], "s string")
    assert [r[0] for r in df.select(normalize_sku("s")).collect()] == ["SKU_1", "SKU_2", "", None]
