"""Saved segmentation: parsing planners' playbook text and writing playbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandsmith import schemas

_PARSE_SCHEMA = T.StructType(schemas.PLAYBOOK.fields + [T.StructField("_corrupt", T.StringType())])

_JSON_OPTIONS = {
    "allowSingleQuotes": "true",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt",
}


def _as_json_text(c):
    """Python literals ``True``/``False`` written after a colon outside quotes become JSON booleans.

    A value outside quotes is followed by a comma or the closing brace, and comes after a quoted key.
    """
    c = F.regexp_replace(c, r"""(?<=['"])(\s*:\s*)True(?=\s*[,}])""", "$1true")
    return F.regexp_replace(c, r"""(?<=['"])(\s*:\s*)False(?=\s*[,}])""", "$1false")


def parse_segment_text(overrides: DataFrame) -> DataFrame:
    """Adds ``parsed`` (the playbook struct) and ``parse_ok`` to each override row.

    The text is an object literal with single or double quotes and
    ``True``/``False`` or ``true``/``false``. A row parses when the text is a
    complete object; fields are taken as written and a missing key is null.
    """
    text = F.trim(F.col("Segment"))
    parsed = F.from_json(_as_json_text(text), _PARSE_SCHEMA, _JSON_OPTIONS)
    ok = (
        F.col("Segment").isNotNull()
        & text.startswith("{") & text.endswith("}")
        & F.col("_p").isNotNull() & F.col("_p._corrupt").isNull()
    )
    return (overrides.withColumn("_p", parsed)
            .withColumn("parse_ok", F.coalesce(ok, F.lit(False))))


def scan_segment_overrides(overrides: DataFrame) -> DataFrame:
    """Typed playbooks, one row per SKU whose saved text parses."""
    p = parse_segment_text(overrides)
    return p.where("parse_ok").select(
        "SKU",
        F.col("_p.segment").alias("segment"),
        F.col("_p.is_strategic").alias("is_strategic"),
        F.col("_p.model_family").alias("model_family"),
        F.col("_p.features").alias("features"),
    )


def unreadable_segment_overrides(overrides: DataFrame) -> DataFrame:
    """Override rows set aside because their text is null, empty or incomplete."""
    p = parse_segment_text(overrides)
    return p.where(~F.col("parse_ok")).select(
        "SKU", F.col("Segment").alias("raw_text"),
        F.when(F.col("Segment").isNull(), "null")
         .when(F.trim(F.col("Segment")) == "", "empty")
         .otherwise("unparsable").alias("reason"),
    )


def playbook_text(segment, is_strategic, model_family, features):
    """A playbook as JSON object text with exactly its four keys."""
    return F.to_json(F.struct(
        F.col(segment).alias("segment") if isinstance(segment, str) else segment.alias("segment"),
        F.col(is_strategic).alias("is_strategic") if isinstance(is_strategic, str) else is_strategic.alias("is_strategic"),
        F.col(model_family).alias("model_family") if isinstance(model_family, str) else model_family.alias("model_family"),
        F.col(features).alias("features") if isinstance(features, str) else features.alias("features"),
    ), {"ignoreNullFields": "false"})


SEGMENTATION_CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"'}


def write_segmentation(playbooks: DataFrame, folder: str) -> None:
    """Overwrite ``folder`` with one row per SKU: ``SKU`` and its playbook text."""
    out = playbooks.select(
        "SKU", playbook_text("segment", "is_strategic", "model_family", "features").alias("Segment"))
    out.write.mode("overwrite").options(**SEGMENTATION_CSV_OPTIONS).csv(folder)


def read_segmentation(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(schemas.SEGMENT_OVERRIDES).options(**SEGMENTATION_CSV_OPTIONS).csv(folder)


# Reference SQL (DuckDB): override text parsed as JSON after turning single
# quotes and Python booleans into JSON; complete objects only.
_PARSED_SQL = r"""
SELECT SKU, j FROM (
  SELECT SKU, regexp_replace(regexp_replace(replace(trim(Segment), '''', '"'),
           '(:\s*)True\b', '\1true', 'g'), '(:\s*)False\b', '\1false', 'g') AS j
  FROM segment_overrides WHERE Segment IS NOT NULL)
WHERE starts_with(j, '{') AND ends_with(j, '}') AND json_valid(j)
"""

SCAN_SEGMENT_OVERRIDES_SQL = f"""
SELECT SKU, json_extract_string(j, '$.segment') AS segment,
  CAST(json_extract(j, '$.is_strategic') AS BOOLEAN) AS is_strategic,
  json_extract_string(j, '$.model_family') AS model_family,
  CAST(json_extract(j, '$.features') AS VARCHAR[]) AS features
FROM ({_PARSED_SQL})
"""
