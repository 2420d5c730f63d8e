"""Near-duplicate documents by SimHash, found through the bit counts of fingerprint segments.

A fingerprint is cut into two-bit segments, and the number of ones in each segment is a coordinate
on a grid. The Manhattan distance of two such points never exceeds the number of differing bits.
With a limit of d bits, the coordinates are dealt to d + 3 bands; two fingerprints within the
limit then agree exactly in at least three bands. Each fingerprint is therefore sent to the cells given by
every choice of three bands, and only those that meet in a cell are compared: by Manhattan
distance first, then by their bits. No link is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from demandsmith.llm.components import connected_components
from demandsmith.llm.storage import stored, unused
from demandsmith.session import ship_package

SEED = 42
SEGMENT_BITS = 2
SHARED_BANDS = 3
BLOCK = 1 << 16
#: Members of a cell that one task compares; larger cells are compared in parts.
MOST_COMPARED = 1 << 15


def fingerprint_of(text: str | None, shingle: int = 4) -> int:
    """64-bit SimHash of a text's word shingles; 0 for a null text or one without words.

    ASCII letters are lower-cased, words are split at ASCII white space. A text with fewer words
    than a shingle has one shingle, all its words.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    blanks = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts, ends = [0, *(blanks + 1).tolist()], [*blanks.tolist(), len(joined)]
    ends = ends[min(shingle, len(words)) - 1:]
    ones = np.zeros(64, np.int64)
    for k in range(0, len(ends), BLOCK):
        hashes = np.array([xxh64_intdigest(joined[i:j], SEED) for i, j in zip(starts[k:k + BLOCK], ends[k:k + BLOCK])], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(ends), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle: int = 4) -> Column:
    """The fingerprint of a text column as a signed long."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint_of(t.as_py(), shingle) for t in texts], np.uint64).view(np.int64))

    return of(text)


def segment_counts(prints: np.ndarray) -> np.ndarray:
    """Number of ones in each segment of each fingerprint, shape (n, 32)."""
    bits = np.unpackbits(prints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return bits.reshape(len(prints), -1, SEGMENT_BITS).sum(2, dtype=np.int8)


def _cells(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Every cell of every fingerprint."""
    bands = np.array_split(np.arange(64 // SEGMENT_BITS), distance + SHARED_BANDS)
    for batch in batches:
        prints = batch.column(0).to_numpy(zero_copy_only=False)
        counts = segment_counts(prints).astype(np.int64)
        codes = [counts[:, x] @ (3 ** np.arange(len(x))) for x in bands]
        for k, chosen in enumerate(combinations(range(len(bands)), SHARED_BANDS)):
            cell = np.full(len(prints), k, np.int64)
            for i in chosen:
                cell = cell * 3 ** len(bands[i]) + codes[i]
            yield pa.record_batch([pa.array(cell), pa.array(prints)], ["cell", "print"])


def _near(one: np.ndarray, ones: np.ndarray, prints: np.ndarray, counts: np.ndarray, distance: int) -> np.ndarray:
    """Which pairs lie within the limit: the Manhattan bound, then the bits of those that pass it."""
    near = np.abs(counts - ones).sum(1, dtype=np.int16) <= distance
    found = np.flatnonzero(near)
    apart = np.bitwise_count((prints[found] ^ (one[found] if one.ndim else one)).view(np.uint64))
    return found[apart <= distance]


def _links_of_cell(prints: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join all members of a large cell that are joined by links within it.

    Members that were reached are not compared again, so a group of near copies costs
    and gives about one link a member, not one a pair.
    """
    rest, counts = prints, segment_counts(prints)
    reached: list[tuple[np.ndarray, np.ndarray]] = []
    while len(rest) or reached:
        if reached:
            found, vectors = reached.pop()
        else:
            found, vectors, rest, counts = rest[:1], counts[:1], rest[1:], counts[1:]
        for one, ones in zip(found, vectors):
            if not len(rest):
                return
            hit = _near(one, ones, rest, counts, distance)
            if len(hit):
                yield np.full(len(hit), one), rest[hit]
                reached.append((rest[hit], counts[hit]))
                stay = np.ones(len(rest), bool)
                stay[hit] = False
                rest, counts = rest[stay], counts[stay]


def _links(batches: Iterator[pa.RecordBatch], distance: int, most: int | None = None, large: int = 64) -> Iterator[pa.RecordBatch]:
    """Links between the fingerprints of each cell; the rows come sorted by cell.

    Cells with more than ``most`` members are passed on as they are, as rows (cell, print) marked ``crowded``.
    """

    def result(a: np.ndarray, b: np.ndarray, crowded: bool = False) -> pa.RecordBatch:
        return pa.record_batch([pa.array(a), pa.array(b), pa.array(np.full(len(a), crowded))], ["a", "b", "crowded"])

    def of(cells: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        left, right = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        starts = np.flatnonzero(np.r_[True, cells[1:] != cells[:-1]])
        sizes = np.diff(np.r_[starts, len(cells)])
        for at, n in zip(starts[sizes > large], sizes[sizes > large]):
            for a, b in _links_of_cell(prints[at:at + n], distance):
                left.append(a)
                right.append(b)
        few = np.repeat(sizes <= large, sizes)
        cells, prints = cells[few], prints[few]
        for step in range(1, large):
            a = np.flatnonzero(cells[step:] == cells[:-step]) if len(cells) > step else np.empty(0, np.int64)
            if not len(a):
                break
            for k in range(0, len(a), BLOCK):
                x, y = prints[a[k:k + BLOCK]], prints[a[k:k + BLOCK] + step]
                hit = _near(x, segment_counts(x), y, segment_counts(y), distance)
                left.append(x[hit])
                right.append(y[hit])
        return result(np.concatenate(left), np.concatenate(right))

    held: list[tuple[np.ndarray, np.ndarray]] = []
    crowded = None
    for batch in batches:
        cells, prints = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        if crowded is not None:
            more = int(np.searchsorted(cells, crowded, "right"))
            yield result(cells[:more], prints[:more], True)
            cells, prints = cells[more:], prints[more:]
        if not len(cells):
            continue
        crowded = None
        if held and held[0][0][0] != cells[0]:
            yield of(*(np.concatenate(x) for x in zip(*held)))
            held = []
        cut = int(np.searchsorted(cells, cells[-1]))  # the last cell may go on in the next batch
        if cut:
            held.append((cells[:cut], prints[:cut]))
            yield of(*(np.concatenate(x) for x in zip(*held)))
            held = []
        held.append((cells[cut:], prints[cut:]))
        if most and sum(len(c) for c, _ in held) > most:
            yield result(*(np.concatenate(x) for x in zip(*held)), True)
            held, crowded = [], cells[-1]
    if held:
        yield of(*(np.concatenate(x) for x in zip(*held)))


def _in_parts(crowded: DataFrame, most: int) -> DataFrame:
    """Cells (cell, print) dealt to smaller ones, so that any two members of a cell meet in one of them.

    A cell is split by a hash into parts of at most about ``most`` members, and every two parts form a new cell. A cell of one part stays whole.
    """
    sizes = crowded.groupBy("cell").agg(F.ceil(F.count("*") / most).alias("parts"))
    split = crowded.join(sizes, "cell").withColumn("part", F.pmod(F.xxhash64("print"), "parts"))
    paired = split.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).where("part <> other OR parts = 1")
    return paired.select(F.xxhash64("cell", F.least("part", "other"), F.greatest("part", "other")).alias("cell"), "print")


def near_links(prints: DataFrame, distance: int = 4, most: int = MOST_COMPARED) -> DataFrame:
    """Links (a, b) between distinct fingerprints that differ in at most ``distance`` bits.

    ``prints``: one column of distinct longs. All fingerprints that such links join are joined by the
    links returned; within large cells, links that join nothing new are left out. No task compares more than about
    twice ``most`` fingerprints with each other.
    """
    if not 0 <= distance <= 8:
        raise ValueError("distance must lie between 0 and 8 bits")
    ship_package(prints.sparkSession)
    cells = prints.mapInArrow(lambda batches: _cells(batches, distance), "cell long, print long")

    def compared(cells: DataFrame, most: int | None) -> DataFrame:
        # The order in which a cell's members arrive is free; sorting only brings them together.
        met = cells.repartition("cell").sortWithinPartitions("cell")
        return met.mapInArrow(lambda batches: _links(batches, distance, most), "a long, b long, crowded boolean").distinct()

    found = stored(compared(cells, most), "cell-links")
    links, crowded = found.where("NOT crowded").select("a", "b"), found.where("crowded").toDF("cell", "print", "crowded").drop("crowded")
    if crowded.isEmpty():
        return links
    return links.union(compared(_in_parts(crowded, most), None).select("a", "b")).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, distance: int = 4) -> DataFrame:
    """Every document with its fingerprint and the smallest id that it reaches over near-duplicate links.

    Returns (id, fingerprint long, component_id), one row per input row. Null and blank texts have
    fingerprint 0 and are linked like any other. Repeated rows and ids stay; null ids are kept and count as
    no id, so a component of them alone has a null component_id. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    marked = stored(docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle).alias("print")), "fingerprints")
    firsts = stored(marked.groupBy("print").agg(F.min("id").alias("first")), "fingerprint-classes")
    roots = connected_components(near_links(firsts.select("print"), distance)).withColumnRenamed("node", "print")
    grouped = firsts.join(roots, "print")
    linked = grouped.select("print", "root").join(grouped.groupBy("root").agg(F.min("first").alias("least")), "root")
    classes = stored(firsts.join(linked, "print", "left").select("print", F.coalesce("least", "first").alias("component")), "components")
    return marked.join(classes, "print").select(F.col("id").alias(id_col), F.col("print").alias("fingerprint"), F.col("component").alias("component_id"))


def one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, distance: int = 4) -> DataFrame:
    """The documents without near duplicates: of each group, the one with the smallest id stays, with all its columns.

    If the same document occurs in several rows, one of them stays.
    """
    key, print_of = unused(docs, "kept_id"), unused(docs, "print")
    found = near_duplicates(docs, id_col, text_col, shingle, distance).toDF(key, "fingerprint", "component_id")
    first = stored(found.where(F.col(key).eqNullSafe(F.col("component_id"))).select(key, "fingerprint").distinct(), "kept")
    same = F.col(id_col).eqNullSafe(F.col(key))
    # Ids whose rows are not all kept as they are: repeated rows, or a second text under a kept id.
    several = stored(found.groupBy(key).agg(F.count("*").alias("n")).where("n > 1").select(key), "repeated")
    once = docs.join(first.select(key), same, "left_semi").join(several, same, "left_anti")
    again = docs.join(several, same, "left_semi").select("*", fingerprint(F.col(text_col), shingle).alias(print_of))
    again = again.join(first, same & (again[print_of] == first["fingerprint"]), "left_semi")
    return once.unionByName(again.dropDuplicates([id_col, print_of]).drop(print_of))
