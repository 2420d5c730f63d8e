"""Segmenting SKUs by intermittency and volatility, and their playbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandsmith.operators.cleaning import with_cleaned
from demandsmith.policy import DEFAULT_POLICY, Policy
from demandsmith.sources.segments import SCAN_SEGMENT_OVERRIDES_SQL

# Segment labels and the model family and features each one plans with.
STABLE = "stable_seasonal"
PROMO = "promo_sensitive"
INTERMITTENT = "intermittent"
FAMILY_BY_SEGMENT = {STABLE: "ETS", INTERMITTENT: "Croston"}
OTHER_FAMILY = "Regression"
PROMO_FEATURES = ("Promo_Flag", "Season")
OTHER_FEATURES = ("Season",)


def sku_metrics(cleaned: DataFrame) -> DataFrame:
    """Per SKU: mean, sample std, zero share (all rows in the denominator) and CV."""
    x = F.col("Sales_Cleaned")
    agg = cleaned.groupBy("SKU").agg(
        F.avg(x).alias("mean_sales"),
        F.stddev_samp(x).alias("std_sales"),
        (F.count(F.when(x == 0, F.lit(1))) / F.count(F.lit(1))).alias("zero_proportion"),
    )
    cv = F.when(F.col("mean_sales") != 0, F.col("std_sales") / F.col("mean_sales"))
    return agg.withColumn("cv", cv)


def segment_rule(zero_proportion, cv, policy: Policy = DEFAULT_POLICY):
    """Intermittent above the zero-share threshold, else stable below the CV threshold."""
    return (F.when(zero_proportion > F.lit(policy.intermittent_zero_share), F.lit(INTERMITTENT))
            .when(cv < F.lit(policy.stable_cv), F.lit(STABLE))
            .otherwise(F.lit(PROMO)))


def classify_segments(metrics: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Segment label per SKU with the two metrics that decided it."""
    return metrics.select(
        "SKU", segment_rule(F.col("zero_proportion"), F.col("cv"), policy).alias("segment"),
        "zero_proportion", "cv")


def model_family_of(segment):
    return (F.when(segment == F.lit(STABLE), F.lit(FAMILY_BY_SEGMENT[STABLE]))
            .when(segment == F.lit(INTERMITTENT), F.lit(FAMILY_BY_SEGMENT[INTERMITTENT]))
            .otherwise(F.lit(OTHER_FAMILY)))


def features_of(segment):
    return (F.when(segment == F.lit(PROMO), F.array(*[F.lit(f) for f in PROMO_FEATURES]))
            .otherwise(F.array(*[F.lit(f) for f in OTHER_FEATURES])))


def flag_strategic(skus: DataFrame, strategic: DataFrame) -> DataFrame:
    """Adds ``is_strategic``: the SKU is listed in ``strategic`` (exact text).

    The list side is reduced to distinct SKUs first; Spark broadcasts it when
    its measured size is under the broadcast threshold and shuffles otherwise.
    """
    listed = strategic.select("SKU").distinct().withColumn("_listed", F.lit(True))
    return (skus.join(listed, "SKU", "left")
            .withColumn("is_strategic", F.coalesce(F.col("_listed"), F.lit(False)))
            .drop("_listed"))


def assign_playbooks(labels: DataFrame, strategic: DataFrame) -> DataFrame:
    """Playbooks from segment labels: family, features and strategic flag.

    Whatever family or flag the saved text claims is ignored; labels match
    exactly and any unknown label plans with the default family.
    """
    seg = F.col("segment")
    base = labels.where(seg.isNotNull()).select(
        "SKU", "segment", model_family_of(seg).alias("model_family"),
        features_of(seg).alias("features"))
    return flag_strategic(base, strategic).select(
        "SKU", "segment", "is_strategic", "model_family", "features")


def sku_playbooks(metrics: DataFrame, supplied: DataFrame, strategic: DataFrame,
                  policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One playbook per SKU of ``metrics``; a supplied label wins over the computed one.

    ``supplied`` holds parsed override rows (``SKU``, ``segment``); the
    metrics are always the computed ones.
    """
    labels = supplied.where(F.col("segment").isNotNull()).select(
        "SKU", F.col("segment").alias("_supplied"))
    computed = segment_rule(F.col("zero_proportion"), F.col("cv"), policy)
    joined = metrics.join(labels, "SKU", "left")
    seg = F.coalesce(F.col("_supplied"), computed)
    out = joined.select(
        "SKU", seg.alias("segment"),
        "mean_sales", "std_sales", "zero_proportion", "cv",
        F.when(F.col("_supplied").isNotNull(), F.lit("supplied")).otherwise(F.lit("computed")).alias("source"),
    )
    out = out.withColumn("model_family", model_family_of(F.col("segment"))) \
             .withColumn("features", features_of(F.col("segment")))
    return flag_strategic(out, strategic).select(
        "SKU", "segment", "is_strategic", "model_family", "features",
        "mean_sales", "std_sales", "zero_proportion", "cv", "source")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_FAMILY = ("CASE WHEN {s} = 'stable_seasonal' THEN 'ETS' WHEN {s} = 'intermittent' THEN 'Croston' "
           "ELSE 'Regression' END")
_FEATURES = "CASE WHEN {s} = 'promo_sensitive' THEN ['Promo_Flag', 'Season'] ELSE ['Season'] END"

_METRICS_BODY = """
SELECT SKU, avg(Sales_Cleaned) AS mean_sales, stddev_samp(Sales_Cleaned) AS std_sales,
  count(*) FILTER (WHERE Sales_Cleaned = 0) / count(*) AS zero_proportion,
  CASE WHEN avg(Sales_Cleaned) <> 0 THEN stddev_samp(Sales_Cleaned) / avg(Sales_Cleaned) END AS cv
FROM cleaned GROUP BY SKU
"""

_SEGMENT_RULE = ("CASE WHEN zero_proportion > 0.5 THEN 'intermittent' WHEN cv < 0.3 THEN 'stable_seasonal' "
                 "ELSE 'promo_sensitive' END")


_with_cleaned, _SCAN = with_cleaned, SCAN_SEGMENT_OVERRIDES_SQL

SKU_METRICS_SQL = _with_cleaned(_METRICS_BODY)
CLASSIFY_SEGMENTS_SQL = _with_cleaned(
    f", m AS ({_METRICS_BODY}) SELECT SKU, {_SEGMENT_RULE} AS segment, zero_proportion, cv FROM m")
ASSIGN_PLAYBOOKS_SQL = f"""
WITH o AS ({_SCAN})
SELECT o.SKU, o.segment, o.SKU IN (SELECT SKU FROM strategic_skus) AS is_strategic,
  {_FAMILY.format(s='o.segment')} AS model_family, {_FEATURES.format(s='o.segment')} AS features
FROM o WHERE o.segment IS NOT NULL
"""
SKU_PLAYBOOKS_BODY = f"""
, m AS ({_METRICS_BODY}), o AS (SELECT SKU, segment FROM ({_SCAN}) WHERE segment IS NOT NULL),
pb AS (SELECT m.*, coalesce(o.segment, {_SEGMENT_RULE}) AS seg,
              CASE WHEN o.segment IS NOT NULL THEN 'supplied' ELSE 'computed' END AS source
       FROM m LEFT JOIN o USING (SKU))
"""
SKU_PLAYBOOKS_SQL = _with_cleaned(SKU_PLAYBOOKS_BODY + f"""
SELECT SKU, seg AS segment, SKU IN (SELECT SKU FROM strategic_skus) AS is_strategic,
  {_FAMILY.format(s='seg')} AS model_family, {_FEATURES.format(s='seg')} AS features,
  mean_sales, std_sales, zero_proportion, cv, source
FROM pb""")
SEGMENT_VOLUME_MIX_SQL = _with_cleaned(SKU_PLAYBOOKS_BODY + """
, v AS (SELECT SKU, sum(coalesce(Sales, 0)) AS v FROM history GROUP BY SKU),
per AS (SELECT seg AS segment, count(*) AS sku_count, CAST(coalesce(sum(v.v), 0) AS BIGINT) AS total_sales
        FROM pb LEFT JOIN v USING (SKU) GROUP BY seg)
SELECT segment, sku_count, total_sales,
  CASE WHEN (SELECT sum(total_sales) FROM per) <> 0
       THEN total_sales / (SELECT sum(total_sales) FROM per) END AS share
FROM per""")
CHECK_SEGMENTS_SQL = _with_cleaned(SKU_PLAYBOOKS_BODY + """
, e AS (SELECT * FROM (VALUES ('SKU_000001', ['stable_seasonal', 'promo_sensitive']),
                              ('SKU_000005', ['stable_seasonal', 'promo_sensitive']),
                              ('SKU_999999', ['intermittent'])) t(SKU, allowed))
SELECT e.SKU, pb.SKU IS NOT NULL AS found, pb.seg AS segment,
  coalesce(pb.SKU IS NOT NULL AND list_contains(e.allowed, pb.seg), false) AS passed
FROM e LEFT JOIN pb USING (SKU)""")
FLAG_STRATEGIC_SQL = _with_cleaned(
    "SELECT DISTINCT SKU, SKU IN (SELECT SKU FROM strategic_skus) AS is_strategic FROM history")
