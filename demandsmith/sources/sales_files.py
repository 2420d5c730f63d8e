"""Sales history as delimited text, one line a row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandsmith import schemas
from demandsmith.functions.columns import on_one_line, with_line_breaks

OPTIONS = {
    "quote": '"', "escape": '"', "dateFormat": "yyyy-MM-dd", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}
_BAD = "_bad_line"


def read_sales_csv(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The history in ``folder``, and apart from it the lines with a field that does not fit its declared type, with their ``raw_text``.

    Each line is parsed by itself, so a stray quote costs one line, and large files are read by many tasks. Empty fields are null. Line breaks in SKUs are
    expected as ``write_sales_csv`` writes them.
    """
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.HISTORY.fields)
    lines = spark.read.text(folder).where(F.replace("value", F.lit('"'), F.lit("")) != ",".join(schemas.HISTORY.names)).where(F.trim("value") != "")
    rows = lines.select("value", F.from_csv("value", f"{kinds}, {_BAD} string", {**OPTIONS, "mode": "PERMISSIVE", "columnNameOfCorruptRecord": _BAD}).alias("row"))
    bad = F.col("row").isNull() | F.col(f"row.{_BAD}").isNotNull()
    good = rows.where(~bad).select("row.*").drop(_BAD).withColumn("SKU", with_line_breaks("SKU"))
    return good, rows.where(bad).select(F.col("value").alias("raw_text"))


def write_sales_csv(history: DataFrame, folder: str) -> None:
    """Writes the history with a header; line breaks in SKUs are escaped."""
    rows = history.select(*schemas.HISTORY.names).withColumn("SKU", on_one_line("SKU"))
    rows.write.options(**OPTIONS, header="true", quoteAll="true", nullValue="", emptyValue="").csv(folder)
