"""A stored table whose weeks are replaced one batch at a time, safe to stop at any moment.

Each batch writes its weeks as new folders, ``data/Date=<week>/version=<id>``, and then a small list of the current
version of every week. Readers follow the newest complete list, so they see a batch whole or not at all: a batch that
was stopped leaves folders that no list names, and running it again writes others.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Files that one batch writes for a week, at most.
FILES_PER_WEEK = 8
#: Lists of versions that stay, so that a reader that has just found one can still open it.
KEPT_LISTS = 3


def hadoop_path(spark: SparkSession, path: str):
    """The file system of ``path`` and the path in Hadoop's form."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


class WeekTable:
    """Rows with a ``Date``, replaced by week. One writer at a time."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema
        self._written: set[tuple[str, str]] = set()
        self._replaced: set[tuple[str, str]] = set()
        self._own_lists: list[int] = []

    def _lists(self) -> list[int]:
        """Numbers of all lists, the newest first; the last one may be incomplete."""
        fs, folder = hadoop_path(self.spark, f"{self.root}/lists")
        return sorted((int(s.getPath().getName()) for s in fs.listStatus(folder)), reverse=True) if fs.exists(folder) else []

    def _newest(self) -> int | None:
        """The newest complete list; Spark marks a folder as complete after all of its files."""
        fs, _ = hadoop_path(self.spark, self.root)
        return next((n for n in self._lists() if fs.exists(hadoop_path(self.spark, f"{self.root}/lists/{n}/_SUCCESS")[1])), None)

    def is_new(self) -> bool:
        """Whether nothing has been stored yet."""
        return self._newest() is None

    def versions(self) -> dict[str, str]:
        """The current version of every week; one entry a week."""
        newest = self._newest()
        rows = self.spark.read.schema("week string, version string").parquet(f"{self.root}/lists/{newest}").collect() if newest is not None else []
        return {r.week: r.version for r in rows}

    def read(self, weeks: list[str] | None = None) -> DataFrame:
        """All rows, or those of some weeks ('yyyy-MM-dd')."""
        now = self.versions()
        paths = [f"{self.root}/data/Date={w}/version={v}" for w, v in sorted(now.items()) if weeks is None or w in weeks]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).option("basePath", f"{self.root}/data").parquet(*paths).select(*self.schema.names)

    def replace_weeks(self, rows: DataFrame, weeks: list[str] | None = None) -> None:
        """Replaces ``weeks``, or all weeks, by ``rows``, which may read this table; a week without rows becomes empty.

        Rows that ``dealt_by_week`` has dealt out, with its ``part``, are written as they lie; others are dealt out first.
        Versions that this object wrote are deleted one batch after they were replaced, and its lists a few batches later.
        """
        version, now = uuid.uuid4().hex, self.versions()
        dealt = rows if "part" in rows.columns else dealt_by_week(rows, *[c for c in self.schema.names if c != "Date"])
        (dealt.where(F.col("Date").isNotNull()).select(*self.schema.names).withColumn("version", F.lit(version))
         .write.mode("append").partitionBy("Date", "version").parquet(f"{self.root}/data"))
        fs, data = hadoop_path(self.spark, f"{self.root}/data")
        if weeks is None:
            folders = [s.getPath().getName() for s in fs.listStatus(data)]
            weeks = [name.removeprefix("Date=") for name in folders if name.startswith("Date=")]
        kept = [w for w in weeks if fs.exists(hadoop_path(self.spark, f"{self.root}/data/Date={w}/version={version}")[1])]
        after = {w: v for w, v in now.items() if w not in weeks} | dict.fromkeys(kept, version)
        number = max(self._lists(), default=0) + 1
        self.spark.createDataFrame(sorted(after.items()), "week string, version string").coalesce(1).write.mode("overwrite").parquet(f"{self.root}/lists/{number}")
        for week, old in self._replaced:
            fs.delete(hadoop_path(self.spark, f"{self.root}/data/Date={week}/version={old}")[1], True)
        self._own_lists.append(number)
        while len(self._own_lists) > KEPT_LISTS:
            fs.delete(hadoop_path(self.spark, f"{self.root}/lists/{self._own_lists.pop(0)}")[1], True)
        self._replaced = {(w, v) for w, v in now.items() if after.get(w) != v} & self._written
        self._written = (self._written | {(w, version) for w in kept}) - self._replaced


def dealt_by_week(rows: DataFrame, *key: str) -> DataFrame:
    """Rows dealt out as a ``WeekTable`` stores them: by ``Date`` and ``part``, a number that follows from ``key``.

    Rows of one key and week stay together. Grouped by ``Date``, ``part`` and the key, they need no second shuffle
    to be written, and no second sort, as they come in order of their weeks.
    """
    return rows.withColumn("part", F.pmod(F.hash(*key), F.lit(FILES_PER_WEEK))).repartition("Date", "part")


def weeks_of(rows: DataFrame, table: WeekTable) -> list[str] | None:
    """The weeks of ``table`` that ``rows`` touch, bounded by the span of weeks.

    None stands for all weeks: a table without any has none to choose from, so the rows need not be read for it.
    """
    if table.is_new():
        return None
    return [r[0] for r in rows.select(F.col("Date").cast("string")).distinct().collect()]
