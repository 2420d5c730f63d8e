"""Mixing sources to target weights by temperature.

A source's weight is its share of all tokens, raised to an exponent between 0 (all sources alike) and 1 (as they
are), and normalised. The exponent is found by bisection: the smallest that keeps repetition within a limit and the
weights' entropy within a target. The mixture is then laid out in blocks that all have these weights.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Slices of a source among which the end of its last, partial pass is looked for.
SLICES = 4096


@dataclass(frozen=True)
class Mixture:
    """``weights`` and ``passes`` (times that a source is read, with a fraction) by source; ``exponent``; ``budget`` in tokens."""

    exponent: float
    budget: float
    weights: dict[str | None, float]
    passes: dict[str | None, float]


def _smallest(fits: Callable[[float], bool]) -> float:
    """The smallest exponent in [0, 1] that fits, if all above it fit; 1 if none does."""
    low, high = 0.0, 1.0
    if fits(low):
        return low
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (low, middle) if fits(middle) else (middle, high)
    return high


def temperature_mixture(tokens: Mapping[str | None, int], budget: float | None = None, max_passes: float | None = None, entropy: float | None = None) -> Mixture:
    """Plans a mixture of sources with these token counts; sources without tokens get none.

    ``budget``: tokens of the mixture; without it, as many as give every source at least one pass. ``max_passes``: no source is
    read more often (with a budget, this can only be met down to the proportional mixture). ``entropy``: the weights'
    entropy in nats is at most this.
    """
    names = [s for s, n in tokens.items() if n]
    if not names:
        return Mixture(1.0, 0.0, {}, {})
    count = np.array([tokens[s] for s in names], float)
    share = count / count.sum()

    def at(exponent: float) -> tuple[np.ndarray, np.ndarray, float]:
        weights = share**exponent / (share**exponent).sum()
        size = budget if budget is not None else (count / weights).max()
        return weights, weights * size / count, size

    exponent = max(
        _smallest(lambda e: max_passes is None or at(e)[1].max() <= max_passes * (1 + 1e-9)),
        _smallest(lambda e: entropy is None or -(at(e)[0] * np.log(at(e)[0])).sum() <= entropy + 1e-9))
    weights, passes, size = at(exponent)
    return Mixture(exponent, float(size), dict(zip(names, weights.tolist())), dict(zip(names, passes.tolist())))


def word_count(text: Column) -> Column:
    """Blank-separated words of a text, as a measure of its tokens; at least 1."""
    return F.length(text) - F.length(F.translate(text, " \n", "")) + 1


def mix(docs: DataFrame, source_col: str = "source", id_col: str = "doc_id", tokens: Column | None = None, blocks: int = 64, seed: int = 0,
        budget: float | None = None, max_passes: float | None = None, entropy: float | None = None) -> DataFrame:
    """The mixture: every document as often as its source is read, with the columns ``mix_pass``, ``mix_block`` and ``mix_place``.

    Each of the ``blocks`` has about the same number of tokens and the mixture's weights. Read the blocks in order, and each by
    ``mix_place``: a random permutation of all its documents. A last pass over part of a source takes documents in a random order until
    the source's budget is spent, to within one document. Only one row a source passes through the driver.
    ``tokens`` defaults to the words of the column text. Null sources are a source of their own. Documents whose token count is null or not positive
    count as one token. Columns that already have the new names are replaced.
    """
    count = tokens if tokens is not None else word_count(F.col("text"))
    made = ("mix_pass", "mix_block", "mix_place")
    # The caller's columns travel as one, so that none can clash with those made here.
    given = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c.lower() not in made))
    named = docs.select(given.alias("given"), F.col(source_col).alias("source"), F.col(id_col).alias("id"), F.greatest(F.coalesce(count, F.lit(1)), F.lit(1)).cast("long").alias("tokens"))
    total = {r[0]: r[1] for r in named.groupBy("source").agg(F.sum("tokens")).collect()}
    plan = temperature_mixture(total, budget, max_passes, entropy)
    spark, kind = docs.sparkSession, docs.schema[source_col].dataType.simpleString()
    rows = [(s, p, int(p), round((p - int(p)) * total[s])) for s, p in plan.passes.items()]
    passes = spark.createDataFrame(rows, f"of {kind}, passes double, whole int, rest long")

    def placed(extra: DataFrame, number: Column) -> DataFrame:
        """Documents with their sources' plans, once for each pass that ``number`` lists; ``place`` in the pass is a hash in [0, 2**62)."""
        # One row a source: the plan is small by its nature.
        both = named.join(F.broadcast(extra), F.col("source").eqNullSafe(F.col("of"))).withColumn("mix_pass", number)
        return both.withColumn("place", F.shiftrightunsigned(F.xxhash64("id", F.lit(seed), "mix_pass"), 2))

    slice_of = F.shiftright("place", 50).cast("int")
    last = placed(passes.where("rest > 0"), F.col("whole"))
    sums = last.groupBy("source", "rest", slice_of.alias("slice")).agg(F.sum("tokens").alias("n"))
    sums = sums.withColumn("before", F.sum("n").over(Window.partitionBy("source").orderBy("slice")) - F.col("n"))
    cuts = sums.where("before < rest AND before + n >= rest").select("source", "slice", "before").collect()
    cut = spark.createDataFrame(cuts, f"cut_of {kind}, slice int, before long")
    cut = passes.join(F.broadcast(cut), F.col("of").eqNullSafe(F.col("cut_of"))).drop("cut_of")

    whole = placed(passes.where("whole > 0"), F.explode(F.sequence(F.lit(0), F.col("whole") - 1)))
    partial = placed(cut, F.col("whole"))
    order = Window.partitionBy("source").orderBy("place", "id").rowsBetween(Window.unboundedPreceding, 0)
    edge = partial.where(slice_of == F.col("slice")).withColumn("sum", F.col("before") + F.sum("tokens").over(order) - F.col("tokens"))
    taken = whole.unionByName(partial.where(slice_of < F.col("slice")), True).unionByName(edge.where("sum < rest"), True)
    when = (F.col("mix_pass") + F.col("place") / float(1 << 62)) / F.col("passes")
    # Places in a pass decide the block. In it, another hash mixes the sources, however often each is read.
    block = F.least(F.floor(when * blocks), F.lit(blocks - 1)).cast("int")
    mixed = F.shiftrightunsigned(F.xxhash64("id", F.lit(seed), "mix_pass", "mix_block"), 2)
    return taken.withColumn("mix_block", block).select("given.*", "mix_pass", "mix_block", mixed.alias("mix_place"))
