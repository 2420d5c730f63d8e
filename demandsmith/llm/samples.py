"""Bounded samples of labelled rows, to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Hashes lie below this number.
PLACES = 1 << 62


def places_for(wanted: float, rows: int) -> int:
    """Below which place about ``wanted`` of so many rows lie; above 0 for any number of rows."""
    return min(PLACES, max(1, int(PLACES * (wanted / rows))))


def bounded(rows: DataFrame, key: str, total: int, by: str | None = None) -> DataFrame:
    """About ``total`` rows at most, the same on every run, chosen by a hash of ``key``.

    With ``by``, each of its values gets an equal part of the total, else every row has the same chance.
    Rows with a null key, or a null in ``by``, are left out.
    """
    group = F.col(by) if by else F.lit("all")
    rows = rows.where(F.col(key).isNotNull() & group.isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(group.alias("group")).count().collect()}
    if not counts:
        return rows.limit(0)
    place = F.shiftrightunsigned(F.xxhash64(F.col(key), F.lit("sample")), 2)
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, places_for(total / len(counts), n))])
    return rows.where(place < share[group])
