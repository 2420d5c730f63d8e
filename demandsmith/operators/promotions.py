"""What past promotions brought."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandsmith.functions.columns import season_of
from demandsmith.operators.forecast import promotion_season_fit


def promotion_results(cleaned: DataFrame) -> DataFrame:
    """One row for each promotion, an unbroken run of a SKU's weeks with promotion: its start, length, units, spend and extra units.

    Extra units are sales above the season's level without promotion; levels come from the least-squares fit over the SKU's whole history. They are null where
    the fit can't tell a promotion effect.
    """
    # The history has every week, so in an unbroken run the week number and the row number grow alike.
    place = F.row_number().over(Window.partitionBy("SKU").orderBy("Date"))
    weeks = cleaned.where("Promo_Flag = 1").withColumn("run", F.datediff("Date", F.lit("1970-01-05").cast("date")) - 7 * place)
    rows, of_sku = promotion_season_fit(cleaned)
    levels = rows.join(of_sku.select("SKU", "promo_effect"), "SKU").select("SKU", "Season", ((F.col("y") - F.col("promo_effect") * F.col("p")) / F.col("n")).alias("level"))
    met = weeks.withColumn("Season", season_of("Date")).join(levels, ["SKU", "Season"], "left")
    found = met.groupBy("SKU", "run").agg(
        F.min("Date").alias("start"), F.count("*").cast("int").alias("weeks"), F.sum("Sales").alias("units"), F.sum("Marketing_Spend").alias("spend"), F.sum(F.col("Sales_Cleaned") - F.col("level")).alias("extra_units"))
    return found.drop("run").withColumn("spend_per_extra_unit", F.when(F.col("extra_units") > 1e-6, F.col("spend") / F.col("extra_units")))
