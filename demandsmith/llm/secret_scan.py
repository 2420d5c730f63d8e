"""Secrets in texts, told apart by who owns them.

Patterns find candidates. A corpus-wide count of each candidate's distinct owners and repositories then separates
values that are copied around, as examples in tutorials are, from those that one owner alone uses and that look live.
"""

from __future__ import annotations

import re
from collections import Counter
from hashlib import sha256
from math import log2

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from demandsmith.llm.storage import stored
from demandsmith.session import ship_package

#: Kind, least length, pattern of the whole span, and the group that holds the value. The first three are the base kinds.
KINDS = [
    ("assign", 6, re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 1),
    ("access", 20, re.compile(r"AKIA[A-Z0-9]+"), 0),
    ("hex", 24, re.compile(r"[0-9a-f]+"), 0),
    ("github", 40, re.compile(r"gh[pousr]_[A-Za-z0-9]+"), 0),
    ("slack", 20, re.compile(r"xox[abprs]-[A-Za-z0-9-]+"), 0),
    ("google", 39, re.compile(r"AIza[A-Za-z0-9_-]+"), 0),
    ("private", 0, re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*"), 0),
]
BASE = 3
#: Some text that every match has, in lower case; a text without it is not searched.
HINTS = {"assign": ("passw", "secret", "token", "apikey", "api_key"), "access": ("akia",), "github": ("gh",), "slack": ("xox",), "google": ("aiza",), "private": ("private key",)}
LONG_HEX = re.compile(r"[0-9a-f]{24}")
#: A value seen with more owners than this is a copied example.
EXAMPLE_OWNERS = 2


def spans_of(text: str) -> list[tuple[int, int, int, str]]:
    """(start, index of kind, end, value) of every secret, by start, then kind. Positions count code points."""
    lower, found = text.lower(), []
    for k, (kind, least, pattern, group) in enumerate(KINDS):
        if LONG_HEX.search(text) if kind == "hex" else any(h in lower for h in HINTS[kind]):
            found += [(m.start(), k, m.end(), m[group]) for m in pattern.finditer(text) if len(m[group]) >= least]
    return sorted(found)


def looks_random(value: str) -> bool:
    """Whether a value mixes letters and digits, and its characters carry at least 2.5 bits each."""
    n = len(value)
    return any(c.isdigit() for c in value) and any(c.isalpha() for c in value) and -sum(k / n * log2(k / n) for k in Counter(value).values()) >= 2.5


def _scan(text: Column) -> Column:
    kinds = ", ".join(f"n_{kind}:bigint" for kind, *_ in KINDS[:BASE])

    @F.arrow_udf(f"struct<{kinds}, base_sha256:string, spans:string, candidates:array<struct<value:bigint,random:boolean>>>")
    def of(texts: pa.Array) -> pa.Array:
        rows = []
        for t in texts:
            found = spans_of(t.as_py() or "")
            named = [f"{KINDS[k][0]}:{a}:{b}" for a, k, b, _ in found]
            base = ",".join(n for n, x in zip(named, found) if x[1] < BASE)
            rows.append((*(sum(x[1] == k for x in found) for k in range(BASE)), sha256(base.encode()).hexdigest(), ",".join(named),
                         [{"value": xxh3_64_intdigest(v) - (1 << 63), "random": looks_random(v)} for *_, v in found]))
        kinds = [pa.int64()] * BASE + [pa.string(), pa.string(), pa.list_(pa.struct([("value", pa.int64()), ("random", pa.bool_())]))]
        names = [f"n_{kind}" for kind, *_ in KINDS[:BASE]] + ["base_sha256", "spans", "candidates"]
        return pa.StructArray.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names)

    return of(text)


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source", repository_col: str | None = None) -> DataFrame:
    """One row per document with its secrets and whose they are.

    Returns the id; n_assign, n_access, n_hex; base_sha256, the digest of the base kinds' spans; spans, every span as
    kind:start:end; n_live, candidates that look random and that at most EXAMPLE_OWNERS owners use; n_copied, candidates that more
    owners use; repositories, the most repositories in which one of its candidates occurs, 0 without any. ``repository_col``
    defaults to the id: each document is then a repository. Null texts are empty; a null owner or repository is one of its own. Repeated rows
    stay. Values leave the executors only as hashes.
    """
    ship_package(docs.sparkSession)
    found = docs.select(F.col(id_col).alias("id"), F.col(owner_col).cast("string").alias("owner"), F.col(repository_col or id_col).cast("string").alias("repository"), _scan(F.col(text_col)).alias("s"))
    found = stored(found.select(F.monotonically_increasing_id().alias("row"), "id", "owner", "repository", "s.*"), "secrets")
    each = found.select("row", "owner", "repository", F.explode("candidates").alias("c")).select("row", "owner", "repository", "c.*")
    # Hot values shrink before each shuffle: to one row a task for each repository, owner and value.
    use = each.groupBy("value", "owner", "repository").count().groupBy("value", "owner").agg(F.count("*").alias("n")).groupBy("value").agg(F.count("*").alias("owners"), F.sum("n").alias("repositories"))
    judged = each.select("row", "value", "random").join(stored(use, "secret-owners"), "value")
    copied = F.col("owners") > EXAMPLE_OWNERS
    of_row = judged.groupBy("row").agg(F.count_if(~copied & F.col("random")).alias("n_live"), F.count_if(copied).alias("n_copied"), F.max("repositories").alias("repositories"))
    none = F.lit(0).cast("long")
    return found.join(of_row, "row", "left").select(F.col("id").alias(id_col), "n_assign", "n_access", "n_hex", "base_sha256", "spans", *(F.coalesce(c, none).alias(c) for c in ("n_live", "n_copied", "repositories")))
