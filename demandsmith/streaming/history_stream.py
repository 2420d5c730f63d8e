"""Keeping the weekly history up to date while site reports arrive as a stream.

Reports are read with Structured Streaming from a folder of Parquet files and
handled per micro-batch in ``foreachBatch``:

1. invalid rows are written to the quarantine under the batch id;
2. the batch is merged into the table of current reports, which replaces
   only the weeks the batch touches; late and restated reports simply land in
   their old week;
3. the per-SKU totals of those weeks are recomputed and replace the same
   weeks of the stored sparse history.

Each replacement takes effect whole or not at all, and merging is
idempotent, so a batch that runs again after a stop changes nothing; the
streaming checkpoint records which batches are done, so a restart resumes
with the next one and no report is lost or counted twice. Reading the
history fills every SKU's missing weeks with zeros.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from demandsmith import schemas
from demandsmith.operators import history
from demandsmith.streaming.reports_table import REPORTS
from demandsmith.streaming.week_table import WeekTable, dealt_by_week, hadoop_path, weeks_of

_SPARSE = T.StructType([
    T.StructField("SKU", T.StringType()),
    T.StructField("Sales", T.LongType()),
    T.StructField("Promo_Flag", T.IntegerType()),
    T.StructField("Marketing_Spend", T.LongType()),
    T.StructField("Date", T.DateType()),
])


class HistoryStream:
    """Stored state of the streaming history under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.reports = WeekTable(spark, f"{self.root}/current_reports", REPORTS)
        self.totals = WeekTable(spark, f"{self.root}/history_weeks", _SPARSE)
        self.quarantine_path = f"{self.root}/quarantine"
        self.checkpoint_path = f"{self.root}/_stream_checkpoint"

    # ------------------------------------------------------------ state access

    def read_history(self) -> DataFrame:
        """The weekly history: one row per SKU and week over the weeks seen so far."""
        sparse = self.totals.read()
        return history.sum_reports_over_sites(sparse, history.full_grid(sparse))

    def read_quarantine(self) -> DataFrame | None:
        """Rows set aside so far, with the reason; None before the first batch."""
        fs, path = hadoop_path(self.spark, self.quarantine_path)
        if not fs.exists(path):
            return None
        schema = T.StructType([*schemas.SITE_SALES.fields, T.StructField("reason", T.StringType())])
        return self.spark.read.schema(schema).parquet(self.quarantine_path)

    # ------------------------------------------------------------ one batch

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.select(*[f.name for f in schemas.SITE_SALES.fields])
        history.quarantined_reports(batch).write.mode("overwrite").parquet(
            f"{self.quarantine_path}/batch={batch_id}")
        valid = history.valid_reports(batch)
        weeks = weeks_of(valid, self.reports)
        if weeks == []:
            return
        merged = dealt_by_week(self.reports.read(weeks).select(*history.REPORT_COLUMNS).unionByName(valid), "Site", "SKU")
        self.reports.replace_weeks(history.current_reports(merged, "Date", "part"), weeks)
        self.totals.replace_weeks(self._week_totals(self.reports.read(weeks)), weeks)

    @staticmethod
    def _week_totals(current: DataFrame) -> DataFrame:
        agg = current.groupBy("SKU", "Date").agg(
            F.sum("Sales").alias("Sales"),
            F.max(F.when(F.col("Promo_Flag") == 1, F.lit(1))).alias("_p"),
            F.sum("Marketing_Spend").alias("_m"))
        return agg.select("SKU", F.col("Sales").cast("long"),
                          F.coalesce("_p", F.lit(0)).cast("int").alias("Promo_Flag"),
                          F.coalesce("_m", F.lit(0)).cast("long").alias("Marketing_Spend"), "Date")

    # ------------------------------------------------------------ the stream

    def start(self, source_dir: str, max_files_per_trigger: int = 1,
              available_now: bool = True) -> StreamingQuery:
        """Starts reading Parquet report files from ``source_dir`` (oldest first)."""
        stream = (self.spark.readStream.schema(schemas.SITE_SALES)
                  .option("maxFilesPerTrigger", max_files_per_trigger)
                  .parquet(source_dir))
        writer = (stream.writeStream.foreachBatch(self.process_batch)
                  .option("checkpointLocation", self.checkpoint_path))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def run_available(self, source_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
        """Processes every file present in ``source_dir`` and returns the history."""
        q = self.start(source_dir, max_files_per_trigger, available_now=True)
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
        return self.read_history()
