"""Document fingerprints from spot signatures.

Common words are anchors. Each anchor, with the content words that follow it, forms a signature; headings, menus and
other text without running prose hardly add any. A fingerprint is the set of a text's signatures. Two fingerprints
are compared by Jaccard similarity, unless their set lengths lie in partitions too far apart for it to matter.
"""

from __future__ import annotations

import re
from base64 import b64encode
from collections.abc import Iterator
from hashlib import sha256
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from demandsmith.session import ship_package

#: Common words of English, German, French and Spanish.
ANCHORS = frozenset(
    "a an and are as at be by for from in is it of on or that the this to was with "
    "das dem den der des die ein eine ist mit und von zu "
    "dans des du elle est et il la le les pour que qui sur un une "
    "con de del el en es las los no para por se y".split())
CHAIN = 2
WORD = re.compile(r"[^\W\d_]+")
#: Likeness below this counts as none.
LEAST = 0.05
#: Cells that a range of ids is put together from, on average.
CELLS = 16


def signatures(text: str) -> frozenset[int]:
    """Hashed signatures of a text. A text without any has one, all its words; without words, its characters; '' has none."""
    words = WORD.findall(text.lower())
    following: tuple[str, ...] = ()
    found = set()
    for word in reversed(words):
        if word not in ANCHORS:
            following = (word, *following[:CHAIN - 1])
        elif len(following) == CHAIN:
            found.add(f"{word} {' '.join(following)}")
    if not found and text:
        found.add(" ".join(words) or text)
    return frozenset(xxh32_intdigest(x.encode("utf-8", "surrogatepass")) for x in found)


def as_text(found: frozenset[int]) -> str:
    """The set as text: four bytes a signature, in ascending order, in base 64."""
    return b64encode(np.sort(np.fromiter(found, "<u4", len(found))).tobytes()).decode()


def length_partition(length: int, least: float = LEAST) -> int:
    """Sets with a similarity of ``least`` or more lie in the same partition or in neighbouring ones."""
    return floor(log(length) / -log(least) + 1e-12) if length else -2


def likeness(one: frozenset[int], other: frozenset[int], least: float = LEAST) -> float:
    """Jaccard similarity, or 0 below ``least``; sets too different in length are not compared. Two empty sets are alike."""
    if not one and not other:
        return 1.0
    few, many = sorted((len(one), len(other)))
    if abs(length_partition(few, least) - length_partition(many, least)) > 1 or few < least * many:
        return 0.0
    shared = len(one & other)
    return found if (found := shared / (few + many - shared)) >= least else 0.0


def edited(text: str, following: str) -> str:
    """The text with its last half replaced by as much of the beginning of another."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def _in_ranges(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Documents in ranges of descending ids, each range followed by a copy of the next one's first document.

    Returns (part, copy, id, tie, text). Equal steps over the span of ids form cells; neighbouring cells form ranges of about
    equal size. Only cell sizes and one id a range pass through the driver.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("tie"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    low, high = rows.agg(F.min("id"), F.max("id")).first()
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cells = parts * CELLS
    span = max(1.0, ((high or 0) - (low or 0) + 1) / cells)
    cell = F.coalesce(F.least(F.floor((F.lit(high or 0) - F.col("id")) / span), F.lit(cells - 1)), F.lit(cells)).cast("int")
    sizes = np.zeros(cells + 1)
    for c, n in rows.groupBy(cell).agg(F.sum(F.octet_length("text") + 8)).collect():
        sizes[c] = n
    part_of = np.minimum((np.cumsum(sizes) - sizes) * parts // max(1, sizes.sum()), parts - 1).astype(int)
    placed = rows.withColumn("part", F.element_at(F.split(F.lit(",".join(map(str, part_of))), ","), cell + 1).cast("int"))
    firsts = sorted(placed.groupBy("part").agg(F.min(F.struct((-F.col("id")).alias("n"), "tie", "id")).alias("f")).select("part", "f.id", "f.tie").collect()) if high is not None else []
    moves = spark.createDataFrame([(firsts[k - 1][0], i, tie) for k, (_, i, tie) in enumerate(firsts)], "_part int, _id long, _tie long")
    copies = rows.join(F.broadcast(moves), F.col("id").eqNullSafe(F.col("_id")) & (F.col("tie") == F.col("_tie"))).dropDuplicates(["_part"])
    return placed.select("part", F.lit(False).alias("copy"), "id", "tie", "text").union(copies.select("_part", F.lit(True), "id", "tie", "text"))


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of every text and of an edited form of it, and how alike they find the two and the next document.

    The next document is that with the next smaller id, after the smallest the largest; the edited text has its last half
    replaced by the next document's beginning. Returns the id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited
    and near_next. Null texts are empty. Documents with one id are ordered by a hash of their text; null ids come last. A
    single document follows itself.
    """
    ship_package(docs.sparkSession)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            out = []
            for copy, key, text in zip(*(batch.column(c).to_pylist() for c in ("copy", "id", "text"))):
                found = signatures(text)
                if held:
                    mixed = edited(held[1], text)
                    other = signatures(mixed)
                    out.append((held[0], len(held[1]), sha256(mixed.encode("utf-8", "surrogatepass")).hexdigest(), as_text(held[2]), as_text(other), likeness(held[2], other), likeness(held[2], found)))
                held = None if copy else (key, text, found)
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64())
            yield pa.record_batch([pa.array([r[i] for r in out], kind) for i, kind in enumerate(kinds)], names)

    names = ["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    ordered = _in_ranges(docs, id_col, text_col).repartition("part").sortWithinPartitions("part", "copy", F.desc_nulls_last("id"), "tie")
    return ordered.mapInArrow(compare, "id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double").withColumnRenamed("id", id_col)
