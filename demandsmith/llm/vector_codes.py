"""Vectors compressed to short codes: one number for each part of a vector.

Vectors are cut into parts of equal length. Every part position has a codebook, and a part is replaced by the number of
its nearest entry. Codebooks start from the vectors with the smallest ids and are improved by Lloyd's rounds.

The nearest entry is found by equal-average search. The squared distance of two parts is at least the square of the
difference of their component sums, divided by their length. So entries are sorted by their sums, and the search goes outward from the part's own
sum, until that bound exceeds the best distance found.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandsmith.llm.vectors import matrix, whole_vectors
from demandsmith.session import ship_package


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``parts``, the number of the nearest of ``entries`` (the smallest, if several are) and its squared distance."""
    width = max(1, entries.shape[1])
    order = np.argsort(entries.sum(1), kind="stable")
    sums, own = entries.sum(1)[order], parts.sum(1)
    number = np.full(len(parts), len(entries))
    best = np.full(len(parts), np.iinfo(np.int64).max // width)
    middle = np.searchsorted(sums, own)
    ways = {1: (np.arange(len(parts)), middle), -1: (np.arange(len(parts)), middle - 1)}
    while any(len(rows) for rows, _ in ways.values()):
        for way, (rows, place) in ways.items():
            inside = (place >= 0) & (place < len(entries))
            rows, place = rows[inside], place[inside]
            near = (sums[place] - own[rows]) ** 2 <= best[rows] * width
            rows, place = rows[near], place[near]
            entry = order[place]
            distance = ((parts[rows] - entries[entry]) ** 2).sum(1)
            better = (distance < best[rows]) | ((distance == best[rows]) & (entry < number[rows]))
            best[rows[better]], number[rows[better]] = distance[better], entry[better]
            ways[way] = rows, place + way
    return number, best


@dataclass(frozen=True)
class Codebooks:
    """``entries``: whole numbers by part position, entry and component."""

    entries: np.ndarray

    @property
    def dims(self) -> int:
        return self.entries.shape[0] * self.entries.shape[2]

    def sha256(self) -> str:
        """Checksum of all components in order, as decimal numbers between commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Entry numbers and squared distances, both by vector and part position."""
        cut = vectors.reshape(len(vectors), len(self.entries), -1)
        found = [nearest_entries(cut[:, p], book) for p, book in enumerate(self.entries)]
        return np.stack([n for n, _ in found], 1), np.stack([d for _, d in found], 1)


def _improved(rows: DataFrame, books: Codebooks) -> Codebooks:
    """Every entry replaced by the mean, rounded down, of the parts that are nearest to it; unused entries stay.

    Each task returns a sum for each entry, not its vectors, and the driver gets one row an entry.
    """
    parts, size, width = books.entries.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros((parts * size, width), np.int64), np.zeros(parts * size, np.int64)
        for batch in batches:
            vectors = matrix(batch.column("v"), books.dims)
            place = (books.encode(vectors)[0] + np.arange(parts) * size).ravel()
            count += np.bincount(place, minlength=parts * size)
            np.add.at(total, place, vectors.reshape(-1, width))
        used = np.flatnonzero(count)
        yield pa.record_batch([pa.array(used), pa.array(count[used]), pa.array(total[used].tolist(), pa.list_(pa.int64()))], ["place", "n", "total"])

    found = rows.select("v").mapInArrow(sums, "place long, n long, total array<long>")
    whole = found.groupBy("place").agg(F.sum("n").alias("n"), *(F.sum(F.col("total")[k]).alias(f"c{k}") for k in range(width)))
    entries = books.entries.reshape(-1, width).copy()
    for place, n, *total in whole.collect():
        entries[place] = [c // n for c in total]
    return Codebooks(entries.reshape(books.entries.shape))


def train(rows: DataFrame, dims: int, parts: int = 16, entries: int = 64, rounds: int = 2, id_col: str = "vec_id", vector_col: str = "embedding") -> Codebooks:
    """Codebooks of up to ``entries`` entries, fitted to all usable vectors (see ``whole_vectors``).

    ``parts`` must divide ``dims``. Vectors with equal ids are taken in the order of their components. Without a usable vector the codebooks are empty.
    """
    if dims % parts:
        raise ValueError(f"{dims} components can't be cut into {parts} equal parts")
    ship_package(rows.sparkSession)
    whole = whole_vectors(rows, id_col, vector_col, dims)
    first = np.array([r.v for r in whole.orderBy("id", "v").limit(entries).collect()], np.int64).reshape(-1, parts, dims // parts)
    books = Codebooks(first.transpose(1, 0, 2))
    for _ in range(rounds if len(first) else 0):
        books = _improved(whole, books)
    return books


def encode(rows: DataFrame, books: Codebooks, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id``, ``code`` (two hexadecimal digits for each part) and ``error`` (squared distance to what the code stands for) of all usable vectors.

    Rows with equal ids each get a row.
    """
    ship_package(rows.sparkSession)
    if books.entries.shape[1] > 256:
        raise ValueError("two digits number at most 256 entries")

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number, distance = books.encode(matrix(batch.column("v"), books.dims))
            text = [row.tobytes().hex() for row in number.astype(np.uint8)]
            yield pa.record_batch([batch.column("id"), pa.array(text, pa.string()), pa.array(distance.sum(1))], ["id", "code", "error"])

    return whole_vectors(rows, id_col, vector_col, books.dims).mapInArrow(codes, "id long, code string, error long")
