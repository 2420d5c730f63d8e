"""Document quality by a factorisation machine.

A document is a vector of hashed words, statistics of its structure and numeric metadata. Besides a weight, every
feature has a short vector; the product of two features' vectors weighs their joint presence. By the
identity  sum over pairs = half of (square of the sum - sum of the squares),  all pairs are scored in linear time.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandsmith.llm.samples import bounded
from demandsmith.session import ship_package

WORD_DIMS = 1 << 11
#: Labelled documents to fit on, over both labels.
SAMPLE_ROWS = 6_000
GROUP = 512
#: Kinds of bytes whose shares describe a text's structure.
KINDS = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n", b".,;:?'\"-()", b"!#$%&*+/<=>@[\\]^_`{|}~", bytes(range(128, 256))]


def _kind_of_byte() -> np.ndarray:
    kinds = np.full(256, len(KINDS))
    for k, chars in enumerate(KINDS):
        kinds[list(chars)] = k
    return kinds


def features(texts: pa.Array, metadata: Sequence[pa.Array] = ()) -> np.ndarray:
    """One row for each text: hashed words, then structure, then metadata. A null text counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    n = len(texts)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + n + 1]
    raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    kinds, wide = _kind_of_byte(), len(KINDS) + 1
    shares = np.array([np.bincount(kinds[raw[a:b]], minlength=wide) for a, b in zip(offsets[:-1], offsets[1:])]).reshape(n, wide)
    size = np.diff(offsets)

    split = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
    owner, words = pc.list_parent_indices(split).to_numpy(), pc.list_flatten(split).dictionary_encode()
    names = words.dictionary.to_numpy(zero_copy_only=False)
    place = (pd.util.hash_array(names, categorize=False) % WORD_DIMS).astype(np.int64) if len(names) else np.empty(0, np.int64)
    code = words.indices.to_numpy()
    counts = np.bincount(owner * WORD_DIMS + place[code], minlength=n * WORD_DIMS).reshape(n, WORD_DIMS)
    total = np.bincount(owner, minlength=n)
    different = np.bincount(np.unique(owner.astype(np.int64) * max(1, len(names)) + code) // max(1, len(names)), minlength=n)
    lines = pc.split_pattern(texts, "\n")
    line_count = pc.list_value_length(lines).to_numpy()
    line_code = pc.list_flatten(lines).dictionary_encode()
    spread = max(1, len(line_code.dictionary))
    line_kinds = np.bincount(np.unique(pc.list_parent_indices(lines).to_numpy().astype(np.int64) * spread + line_code.indices.to_numpy()) // spread, minlength=n)

    root = np.sqrt(counts)
    root /= np.linalg.norm(root, axis=1, keepdims=True).clip(1)
    structure = np.c_[
        np.sqrt(shares / size[:, None].clip(1)), np.log1p(size) / 10, np.log1p(total) / 10, different / total.clip(1),
        np.minimum(size / total.clip(1), 30) / 10, line_kinds / line_count.clip(1), np.minimum(total / line_count.clip(1), 100) / 100, size == 0,
    ]
    more = [np.sign(x) * np.log1p(np.abs(x)) / 10 for m in metadata for x in [np.nan_to_num(pc.fill_null(m.cast(pa.float64()), 0).to_numpy(zero_copy_only=False), posinf=0, neginf=0)]]
    return np.column_stack([root, structure, *more]).astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def margin(self, x: np.ndarray) -> np.ndarray:
        pairs = (x @ self.factors) ** 2 - x**2 @ self.factors**2
        return self.bias + x @ self.weights + pairs.sum(1) / 2

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margin(x), -30, 30)))


def fit(x: np.ndarray, good: np.ndarray, rank: int = 8, passes: int = 40, rate: float = 0.02, decay: float = 1e-5) -> QualityModel:
    """Fits the machine to labels 0 and 1 by Adam over small batches."""
    if not len(x):
        return QualityModel(0.0, np.zeros(x.shape[1], np.float32), np.zeros((x.shape[1], rank), np.float32))
    draw = np.random.default_rng(11)
    share = np.clip(good.mean(), 0.01, 0.99)
    parts = [np.array([np.log(share / (1 - share))], np.float32), np.zeros(x.shape[1], np.float32), draw.normal(0, 0.05, (x.shape[1], rank)).astype(np.float32)]
    means, squares, step = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts], 0
    for _ in range(passes):
        order = draw.permutation(len(x))
        for k in range(0, len(x), 256):
            step += 1
            rows = x[order[k:k + 256]]
            off = (QualityModel(parts[0][0], parts[1], parts[2]).score(rows) - good[order[k:k + 256]]).astype(np.float32) / len(rows)
            slopes = [off.sum(keepdims=True), rows.T @ off + decay * parts[1],
                      rows.T @ (off[:, None] * (rows @ parts[2])) - ((rows**2).T @ off)[:, None] * parts[2] + decay * parts[2]]
            for p, g, m, v in zip(parts, slopes, means, squares):
                m += 0.1 * (g - m)
                v += 0.01 * (g**2 - v)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return QualityModel(float(parts[0][0]), parts[1], parts[2])


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
          metadata: Sequence[str] = (), sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fits the machine on at most about ``sample_rows`` labelled documents, chosen by a hash of their ids.

    ``labels`` has an id and a label of 0 or 1; rows with a null in either are left out, as are labels of unknown
    documents. Without labels every score is one half. ``metadata`` names numeric columns of ``docs``.
    """
    ship_package(docs.sparkSession)

    @F.arrow_udf("binary")
    def packed(texts: pa.Array, *more: pa.Array) -> pa.Array:
        return pa.array([x.astype(np.float16).tobytes() for x in features(texts, more)], pa.binary())

    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("good")).where("good IN (0, 1)")
    chosen = bounded(known, "id", sample_rows)
    facts = [f"fact{k}" for k in range(len(metadata))]
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("t"), *(F.col(m).alias(f) for m, f in zip(metadata, facts)))
    rows = texts.join(chosen, "id").select("id", "good", packed("t", *facts).alias("x"))
    found = rows.toPandas().sort_values(["id", "good", "x"])
    wide = features(pa.array([""]), [pa.array([0.0])] * len(metadata)).shape[1]
    x = np.frombuffer(b"".join(found["x"]), np.float16).reshape(len(found), wide).astype(np.float32)
    return fit(x, found["good"].to_numpy(np.float32))


def score(text: Column, model: QualityModel, metadata: Sequence[Column] = ()) -> Column:
    """Chance of label 1, from 0 to 1, for every text; null and empty texts get the score of an empty document."""

    @F.arrow_udf("double")
    def of(texts: pa.Array, *more: pa.Array) -> pa.Array:
        parts = [model.score(features(texts[k:k + GROUP], [m[k:k + GROUP] for m in more])) for k in range(0, len(texts), GROUP)]
        return pa.array(np.concatenate([*parts, np.empty(0)]), pa.float64())

    return of(text, *metadata)
