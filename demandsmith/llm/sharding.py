"""Dealing records into shards of equal size by sampled splitters."""

from __future__ import annotations

from bisect import bisect_right

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandsmith.llm.storage import stored
from demandsmith.session import ship_package

#: Ranges for each shard, and sampled keys for each range.
RANGES, DRAWS = 32, 8


def _drawn(rows: DataFrame, bytes_each: float, salt: int) -> list[tuple[str, int]]:
    """Keys and row numbers drawn with a chance in proportion to the rows' sizes, one for about every ``bytes_each``."""
    place = F.pmod(F.xxhash64("_row", F.lit(salt)), F.lit(1 << 40)) / float(1 << 40)
    return sorted((r[0], r[1]) for r in rows.where(place < F.col("_size") / bytes_each).select("_key", "_row").collect())


def assign_shards(rows: DataFrame, shards: int, key: str, size: str) -> DataFrame:
    """Adds ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard) to every row.

    Shards are ranges of the string column ``key``, in byte order, and their sums of the non-negative long column ``size`` differ by no
    more than about one row. Keys drawn in proportion to size split the rows into many small ranges;
    ranges that turn out overfull are split again; then exact totals place each range, and a running sum each row of it.
    Only range totals and the drawn keys, some hundreds a shard, pass through the driver. Null keys count as ''; null sizes as
    0. Rows with equal keys are told apart by a number, so a key of any number of rows is split like all others, over several shards if need be.
    The rows are stored once with these numbers; give only the columns that the result needs. Existing columns named shard or slot are replaced.
    """
    ship_package(rows.sparkSession)
    # The caller's columns travel as one, so that none can clash with those made here.
    rows = rows.select(F.struct(*(F.col(f"`{c}`") for c in rows.columns if c.lower() not in ("shard", "slot"))).alias("given"), F.coalesce(F.col(key), F.lit("")).alias("_key"), F.greatest(F.coalesce(F.col(size), F.lit(0)), F.lit(0)).cast("long").alias("_size"))
    rows = stored(rows.withColumn("_row", F.monotonically_increasing_id()), "rows-to-shard")
    total = rows.agg(F.sum("_size")).first()[0] or 0
    if not total:
        total, rows = rows.count(), rows.withColumn("_size", F.lit(1).cast("long"))
    each = max(1.0, total / (shards * RANGES))
    borders = _drawn(rows, each / DRAWS, 0)[DRAWS - 1::DRAWS]

    def placed() -> DataFrame:
        edges = sorted(set(borders))

        @F.arrow_udf("int")
        def range_of(keys: pa.Array, numbers: pa.Array) -> pa.Array:
            return pa.array([bisect_right(edges, k) for k in zip(keys.to_pylist(), numbers.to_pylist())], pa.int32())

        return rows.withColumn("_range", range_of("_key", "_row"))

    for again in range(1, 4):
        split = placed()
        sums = split.groupBy("_range").agg(F.sum("_size").alias("bytes"), F.count("*").alias("rows")).orderBy("_range").collect()
        overfull = [r["_range"] for r in sums if r["bytes"] > 3 * each and r["rows"] > 1]
        more = set(_drawn(split.where(F.col("_range").isin(overfull)), each / DRAWS, again)[DRAWS - 1::DRAWS]) - set(borders) if overfull else ()
        if not more:
            break
        borders += more

    before, offsets = (0, 0), []
    for r in sums:
        offsets.append((r["_range"], *before))
        before = before[0] + r["bytes"], before[1] + r["rows"]
    offsets = rows.sparkSession.createDataFrame(offsets, "_range int, _bytes long, _rows long")
    inside = Window.partitionBy("_range").orderBy("_key", "_row")
    ranked = split.withColumns({"_sum": F.sum("_size").over(inside.rowsBetween(Window.unboundedPreceding, 0)), "_rank": F.row_number().over(inside)})
    middle = F.col("_bytes") + F.col("_sum") - F.col("_size") / 2
    ranked = ranked.join(F.broadcast(offsets), "_range").withColumns({
        "shard": F.least(F.floor(middle * shards / total), F.lit(shards - 1)).cast("int"), "_rank": F.col("_rows") + F.col("_rank")})
    first = ranked.groupBy("shard").agg(F.min("_rank").alias("_first"))
    return ranked.join(F.broadcast(first), "shard").withColumn("slot", F.col("_rank") - F.col("_first")).select("given.*", "shard", "slot")
