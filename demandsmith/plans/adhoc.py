"""Ad-hoc analyst questions as Spark SQL over the history, plan and segment tables.

Three temporary views are registered: ``sales`` (the weekly history),
``final_plan`` (plan rows, '' for an uncut log) and ``segmentation`` (parsed
planner playbooks). Spark parses, optimises and runs any SQL over them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from demandsmith.operators import history
from demandsmith.sources import plan_files, segments, tables

# A question analysts ask often: which segments carry the largest cuts. Plan and history are each summed per SKU
# before they meet, so that neither is counted once for every row of the other.
DEFAULT_QUESTION = """
SELECT s.segment, COUNT(*) AS skus, SUM(p.cut_volume) AS cut_volume, SUM(h.history_sales) AS history_sales
FROM (SELECT SKU, SUM(Plan - Constrained_Plan) AS cut_volume FROM final_plan GROUP BY SKU) p
JOIN segmentation s ON s.SKU = p.SKU
LEFT JOIN (SELECT SKU, SUM(COALESCE(Sales, 0)) AS history_sales FROM sales GROUP BY SKU) h ON h.SKU = p.SKU
GROUP BY s.segment
"""


@dataclass
class AnalystViews:
    spark: SparkSession

    @classmethod
    def register(cls, spark: SparkSession, tables_dir: str) -> "AnalystViews":
        history.weekly_sales_panel(tables.site_sales(spark, tables_dir)).createOrReplaceTempView("sales")
        plan_files.scan_plan_file(tables.saved_plan(spark, tables_dir)).distinct() \
            .createOrReplaceTempView("final_plan")
        segments.scan_segment_overrides(tables.segment_overrides(spark, tables_dir)) \
            .createOrReplaceTempView("segmentation")
        return cls(spark)

    def sql(self, query: str) -> DataFrame:
        return self.spark.sql(query)
