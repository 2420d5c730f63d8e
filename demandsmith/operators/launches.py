"""Forecasting new SKUs from how earlier launches went on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandsmith.policy import DEFAULT_POLICY, Policy


def forecast_launches(history: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Each new SKU's total sales, carried on at the pace of the SKUs that are at least a horizon older.

    A SKU is new in its first ``season_length`` weeks. ``history`` has a row for every SKU and week. Launches in its first week may be older, so those SKUs
    are left out. Only sums by age and week since launch are compared, never SKUs with one another.
    """
    span = history.agg(F.struct(F.min("Date").alias("first"), F.max("Date").alias("last"))).scalar()
    sold = history.select("SKU", "Date", F.coalesce("Sales", F.lit(0)).alias("Sales"))
    launch = sold.where("Sales > 0").groupBy("SKU").agg(F.min("Date").alias("launch")).where(F.col("launch") > span["first"])
    weeks = sold.join(launch, "SKU").where("Date >= launch").select(
        "SKU", "Sales", (F.datediff(span["last"], "launch") / 7 + 1).cast("int").alias("age"), (F.datediff("Date", "launch") / 7 + 1).cast("int").alias("week"))

    # Total sales and number of all SKUs of at least an age, by week since launch: at most one row for each two weeks of the history.
    older = Window.partitionBy("week").orderBy(F.desc("age"))
    by_age = weeks.groupBy("age", "week").agg(F.sum("Sales").alias("sales"), F.count("*").alias("skus"))
    at_least = by_age.select("age", "week", F.sum("sales").over(older).alias("sales"), F.sum("skus").over(older).alias("skus"))
    ages = weeks.where(F.col("age") < policy.season_length).select("age").distinct().withColumn("least", F.col("age") + policy.horizon)
    # For every new age, the sums of the youngest SKUs that still are old enough.
    first = at_least.join(ages.withColumnRenamed("age", "new_age"), F.col("age") >= F.col("least")).groupBy("new_age", "week").agg(F.min_by(F.struct("sales", "skus"), "age").alias("s"))
    early = F.sum(F.when(F.col("week") <= F.col("new_age"), F.col("s.sales")))
    later = F.map_from_entries(F.collect_list(F.when(F.col("week").between(F.col("new_age") + 1, F.col("new_age") + policy.horizon), F.struct((F.col("week") - F.col("new_age")).alias("h"), F.col("s.sales").alias("sales")))))
    elders = first.groupBy(F.col("new_age").alias("age")).agg(early.alias("early"), later.alias("later"), F.max("s.skus").alias("elders"))

    new = weeks.where(F.col("age") < policy.season_length).groupBy("SKU", "age").agg(F.sum("Sales").alias("total"))
    steps = new.join(elders, "age", "left").withColumn("h", F.explode(F.sequence(F.lit(1), F.lit(policy.horizon))))
    pace = F.when(F.col("early") > 0, F.col("total") * F.try_element_at("later", F.col("h")) / F.col("early"))
    return steps.select("SKU", F.date_add(span["last"], F.col("h") * 7).alias("Date"), F.when(pace.isNotNull(), F.greatest(pace, F.lit(0.0))).alias("forecast"), "age", F.coalesce("elders", F.lit(0)).alias("elders"))
