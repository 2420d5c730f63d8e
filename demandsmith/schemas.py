"""Declared schemas of the planning tables, as Spark reads their Parquet files."""

from __future__ import annotations

from pyspark.sql import types as T

SITE_SALES = T.StructType([
    T.StructField("Date", T.DateType()),
    T.StructField("SKU", T.StringType()),
    T.StructField("Site", T.StringType()),
    T.StructField("Sales", T.LongType()),
    T.StructField("Promo_Flag", T.IntegerType()),
    T.StructField("Marketing_Spend", T.LongType()),
    T.StructField("Loaded_At", T.TimestampType()),
])

HISTORY = T.StructType([
    T.StructField("Date", T.DateType()),
    T.StructField("SKU", T.StringType()),
    T.StructField("Sales", T.LongType()),
    T.StructField("Promo_Flag", T.IntegerType()),
    T.StructField("Marketing_Spend", T.LongType()),
])

SEGMENT_OVERRIDES = T.StructType([
    T.StructField("SKU", T.StringType()),
    T.StructField("Segment", T.StringType()),
])

DATED_EVENTS = T.StructType([
    T.StructField("Event_Id", T.LongType()),
    T.StructField("SKU", T.StringType()),
    T.StructField("Date", T.StringType()),
    T.StructField("Uplift", T.DoubleType()),
])

OFFSET_EVENTS = T.StructType([
    T.StructField("Event_Id", T.LongType()),
    T.StructField("SKU", T.StringType()),
    T.StructField("Week_Offset", T.IntegerType()),
    T.StructField("Uplift", T.DoubleType()),
])

CUT_REQUESTS = T.StructType([
    T.StructField("Request_Id", T.LongType()),
    T.StructField("SKU", T.StringType()),
    T.StructField("Date", T.DateType()),
    T.StructField("Amount", T.DoubleType()),
    T.StructField("Requested_At", T.TimestampType()),
])

PLAN_DOUBLE_COLUMNS = (
    "Baseline_P10", "Baseline_P50", "Baseline_P90",
    "Plan", "Upside", "Downside", "Constrained_Plan",
)

PLAN = T.StructType(
    [T.StructField("Date", T.DateType()), T.StructField("SKU", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in PLAN_DOUBLE_COLUMNS]
    + [T.StructField("Negotiation_Log", T.StringType())]
)
PLAN_COLUMNS = tuple(f.name for f in PLAN.fields)

STRATEGIC_SKUS = T.StructType([
    T.StructField("SKU", T.StringType()),
    T.StructField("Note", T.StringType()),
])

PLAYBOOK = T.StructType([
    T.StructField("segment", T.StringType()),
    T.StructField("is_strategic", T.BooleanType()),
    T.StructField("model_family", T.StringType()),
    T.StructField("features", T.ArrayType(T.StringType())),
])

OVERRIDE_LOG = T.StructType([
    T.StructField("Override_Id", T.LongType()),
    T.StructField("SKU", T.StringType()),
    T.StructField("Segment", T.StringType()),
    T.StructField("Loaded_At", T.TimestampType()),
])

PLAN_VERSIONS = T.StructType([
    T.StructField("Run_Id", T.StringType()),
    T.StructField("Created_At", T.TimestampType()),
    T.StructField("Date", T.DateType()),
    T.StructField("SKU", T.StringType()),
    T.StructField("Baseline_P50", T.DoubleType()),
    T.StructField("Plan", T.DoubleType()),
    T.StructField("Constrained_Plan", T.DoubleType()),
])

TABLES = {
    "override_log": OVERRIDE_LOG,
    "plan_versions": PLAN_VERSIONS,
    "site_sales": SITE_SALES,
    "segment_overrides": SEGMENT_OVERRIDES,
    "dated_events": DATED_EVENTS,
    "offset_events": OFFSET_EVENTS,
    "cut_requests": CUT_REQUESTS,
    "saved_plan": PLAN,
    "strategic_skus": STRATEGIC_SKUS,
}

TIMELINE_COLUMNS = (
    "Date", "SKU", "Sales", "Promo_Flag", "Marketing_Spend",
    *PLAN_DOUBLE_COLUMNS, "Negotiation_Log",
)
