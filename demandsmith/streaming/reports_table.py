"""A stored table of current site reports, merged batch by batch.

A merge reads only the weeks that its batch touches and keeps, per (Site, SKU, Date), the latest report (``max`` over a
struct, which is associative, commutative and idempotent). Merging batches in any order, or the same batch twice, gives
the same table. A merge that is stopped changes nothing, and can be run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from demandsmith import schemas
from demandsmith.operators.history import REPORT_COLUMNS, latest_report_per_key
from demandsmith.streaming.week_table import WeekTable, dealt_by_week, weeks_of

REPORTS = T.StructType([f for f in schemas.SITE_SALES.fields if f.name in REPORT_COLUMNS])


class ReportsTable:
    """Current reports keyed by (Site, SKU, Date): the latest ``Loaded_At`` wins."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = WeekTable(spark, f"{root.rstrip('/')}/reports", REPORTS)

    def read(self) -> DataFrame:
        return self.table.read().select(*REPORT_COLUMNS)

    def merge(self, batch: DataFrame) -> None:
        """Merges a batch of valid reports into the weeks it touches."""
        batch = batch.select(*REPORT_COLUMNS)
        weeks = weeks_of(batch, self.table)
        if weeks != []:
            merged = dealt_by_week(self.table.read(weeks).select(*REPORT_COLUMNS).unionByName(batch), "Site", "SKU")
            self.table.replace_weeks(latest_report_per_key(merged, "Date", "part"), weeks)
