"""Plan files: scanning a saved plan, plan rows, and writing a plan file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandsmith import schemas
from demandsmith.functions.columns import finite_or_null, on_one_line, with_line_breaks

# Options for delimited plan files: a header row, quotes doubled inside
# quoted fields, and white space kept as written.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
}


def sanitize_non_finite(plan: DataFrame) -> DataFrame:
    """Every plan double that is NaN or infinite becomes null; all else is kept."""
    return plan.select(*[
        finite_or_null(c).alias(c) if c in schemas.PLAN_DOUBLE_COLUMNS else F.col(c)
        for c in schemas.PLAN_COLUMNS
    ])


def scan_plan_file(plan: DataFrame) -> DataFrame:
    """A saved plan as the reports read it: finite numbers, and '' for a missing log.

    Repeated rows are kept; logs keep their leading spaces.
    """
    return sanitize_non_finite(plan).withColumn(
        "Negotiation_Log", F.coalesce(F.col("Negotiation_Log"), F.lit(""))
    )


def plan_rows(plan: DataFrame) -> DataFrame:
    """Distinct plan rows with NaN and infinities as null.

    Exact copies of a row count once. The distinct runs as a hash aggregate,
    so copies collapse map-side before the shuffle.
    """
    return sanitize_non_finite(plan).distinct()


def write_plan_csv(plan: DataFrame, folder: str) -> None:
    """Overwrite ``folder`` with the plan as delimited text, header and no index.

    Every row takes one line, so that large files can be split; line breaks in logs are escaped.
    """
    (plan.select(*schemas.PLAN_COLUMNS).withColumn("Negotiation_Log", on_one_line("Negotiation_Log")).write.mode("overwrite")
     .options(**CSV_OPTIONS).csv(folder))


def read_plan_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read a plan file written by ``write_plan_csv`` with the declared plan schema.

    Delimited text cannot tell an empty log from a missing one, and plan files
    always carry '' for an uncut row, so an empty log field reads back as ''.
    """
    raw = spark.read.schema(schemas.PLAN).options(**CSV_OPTIONS).csv(folder)
    return raw.withColumn("Negotiation_Log", F.coalesce(with_line_breaks("Negotiation_Log"), F.lit("")))


def write_plan_table(plan: DataFrame, folder: str) -> None:
    """Overwrite ``folder`` with the plan as Parquet, for later jobs."""
    plan.write.mode("overwrite").parquet(folder)


# Reference SQL (DuckDB): the saved plan with NaN and infinities as null, repeats kept.
SANITIZE_NON_FINITE_SQL = """
SELECT Date, SKU,
  CASE WHEN isfinite(Baseline_P10) THEN Baseline_P10 END AS Baseline_P10,
  CASE WHEN isfinite(Baseline_P50) THEN Baseline_P50 END AS Baseline_P50,
  CASE WHEN isfinite(Baseline_P90) THEN Baseline_P90 END AS Baseline_P90,
  CASE WHEN isfinite(Plan) THEN Plan END AS Plan,
  CASE WHEN isfinite(Upside) THEN Upside END AS Upside,
  CASE WHEN isfinite(Downside) THEN Downside END AS Downside,
  CASE WHEN isfinite(Constrained_Plan) THEN Constrained_Plan END AS Constrained_Plan,
  Negotiation_Log
FROM saved_plan
"""

# Reference SQL (DuckDB): the plan as reports read it, '' for a missing log.
SCAN_PLAN_FILE_SQL = f"""
SELECT * REPLACE (coalesce(Negotiation_Log, '') AS Negotiation_Log) FROM ({SANITIZE_NON_FINITE_SQL})
"""

# Reference SQL (DuckDB): distinct plan rows, as a CTE body named ``plan``.
PLAN_ROWS_SQL = f"SELECT DISTINCT * FROM ({SANITIZE_NON_FINITE_SQL})"


def with_plan(sql: str) -> str:
    """Reference SQL over the distinct plan rows, available as ``plan``."""
    return f"WITH plan AS ({PLAN_ROWS_SQL}) {sql}"
