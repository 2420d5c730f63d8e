"""From raw documents to token records for training, in five stages.

Each stage's result is written as Parquet and read again before the next one starts, so a lost executor costs
at most part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandsmith.llm import queries
from demandsmith.llm.storage import stored

STAGES = [
    ("language", queries.keep_identified),
    ("near duplicates", queries.keep_one_of_near_duplicates),
    ("benchmark decontamination", queries.drop_benchmark_items),
    ("source mixture", queries.mix_by_source),
    ("token records", queries.encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of ``sf_dir``; returns the index of the records written."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
