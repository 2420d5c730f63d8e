"""Alerts for SKUs that stop reporting, while site reports arrive as a stream.

The clock is the latest ``Loaded_At`` seen. A SKU whose last report lies more than the allowed days behind the clock is silent, and the micro-batch that moves the
clock so far writes the alert at once. Another row follows when the SKU reports again.

Each micro-batch reads the last report of every SKU as the batch before left it, and writes its alerts and then the new state under its own number. A
batch that is run again after a stop finds the same state and writes the same rows in the same place, so no alert is lost or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from demandsmith import schemas
from demandsmith.functions.columns import normalize_sku
from demandsmith.streaming.week_table import hadoop_path

ALERTS = "SKU string, last_report timestamp, next_report timestamp"
#: One row a SKU, and one without a SKU for the clock.
STATE = "SKU string, last_report timestamp"


class SilenceStream:
    """Alerts and state under one root folder. Reports must arrive in the order of ``Loaded_At``, in batches of any size."""

    def __init__(self, spark: SparkSession, root: str, allowed_days: int = 21):
        if allowed_days < 1:
            raise ValueError("allowed_days must be at least 1")
        self.spark, self.root, self.allowed = spark, root.rstrip("/"), F.expr(f"INTERVAL {allowed_days} DAYS")

    def _state_before(self, batch_id: int) -> DataFrame:
        fs, folder = hadoop_path(self.spark, f"{self.root}/state")
        names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
        done = [int(n) for n in names if int(n) < batch_id and fs.exists(hadoop_path(self.spark, f"{self.root}/state/{n}/_SUCCESS")[1])]
        return self.spark.read.schema(STATE).parquet(f"{self.root}/state/{max(done)}") if done else self.spark.createDataFrame([], STATE)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        before = self._state_before(batch_id)
        sku = normalize_sku("SKU")
        # A day's first and last report of a SKU say all that counts, however many it has.
        days = (batch.select(F.when(sku != "", sku).alias("SKU"), F.col("Loaded_At").alias("first"), F.col("Loaded_At").alias("last"))
                .union(before.select("SKU", "last_report", "last_report"))
                .groupBy("SKU", F.to_date("first").alias("day")).agg(F.min("first").alias("first"), F.max("last").alias("last"))).persist()
        earlier = before.where("SKU IS NULL").agg(F.max("last_report")).first()[0]
        clock = days.agg(F.max("last")).first()[0]
        known = days.where("SKU IS NOT NULL")
        ended = known.select("SKU", F.lag("last").over(Window.partitionBy("SKU").orderBy("day")).alias("last_report"), F.col("first").alias("next_report")).where(F.col("next_report") > F.col("last_report") + self.allowed)
        latest = known.groupBy("SKU").agg(F.max("last").alias("last_report"))
        due = F.col("last_report") + self.allowed
        # Silences that an earlier clock had passed were reported then.
        begun = latest.where((due < F.lit(clock)) & (F.lit(True) if earlier is None else due >= F.lit(earlier)))
        ended.unionByName(begun.withColumn("next_report", F.lit(None).cast("timestamp"))).write.mode("overwrite").parquet(f"{self.root}/alerts/batch={batch_id}")
        now = self.spark.createDataFrame([(None, clock)], STATE)
        latest.union(now).write.mode("overwrite").parquet(f"{self.root}/state/{batch_id}")
        days.unpersist()

    def alerts(self) -> DataFrame:
        """One row a silence so far: when the SKU last reported, when the alert was due, and when it reported again, if it has."""
        fs, folder = hadoop_path(self.spark, f"{self.root}/alerts")
        rows = self.spark.read.schema(ALERTS).parquet(f"{self.root}/alerts") if fs.exists(folder) else self.spark.createDataFrame([], ALERTS)
        found = rows.groupBy("SKU", "last_report").agg(F.max("next_report").alias("next_report"))
        return found.select("SKU", "last_report", (F.col("last_report") + self.allowed).alias("alert_at"), "next_report")

    def start(self, source_dir: str, max_files_per_trigger: int = 1, available_now: bool = True) -> StreamingQuery:
        """Starts reading Parquet report files from ``source_dir``, oldest first."""
        stream = self.spark.readStream.schema(schemas.SITE_SALES).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir)
        writer = stream.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", f"{self.root}/_stream_checkpoint")
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()

    def run_available(self, source_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
        """Processes every file present in ``source_dir`` and returns the alerts."""
        query = self.start(source_dir, max_files_per_trigger)
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
        return self.alerts()
