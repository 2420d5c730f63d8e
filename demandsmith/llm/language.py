"""Language identification with error-correcting output codes.

Each language has a codeword of bits. One linear classifier over character n-grams predicts each bit, and
the language whose codeword loses least against the predictions wins, bits counting by how
reliable they proved for that language. A narrow win marks the document as ambiguous.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandsmith.llm.samples import bounded
from demandsmith.session import ship_package

UNDETERMINED = "und"
DIMS = 1 << 12
ORDERS = (1, 2, 3)
BLOCK = 1 << 18
#: Documents to fit on, over all languages.
SAMPLE_ROWS = 4_000


def gram_profile(text: str) -> np.ndarray:
    """Unit vector of the square roots of hashed character n-gram counts; letters in lower case, all else as a blank."""
    chars = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    counts = np.zeros(DIMS)
    for k in range(0, len(chars), BLOCK):
        part = chars[max(0, k - max(ORDERS) + 1):k + BLOCK].astype(np.uint64)
        part[(part < 97) | ((part > 122) & (part < 170))] = 32
        part = part[np.r_[True, (part[1:] != 32) | (part[:-1] != 32)]]
        code = np.zeros(len(part), np.uint64)
        for n in ORDERS:
            code = code[:len(part) - n + 1] * np.uint64(1_000_003) + part[n - 1:]
            mixed = (code * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(52)
            counts += np.bincount(mixed.astype(np.int64), minlength=DIMS)
    root = np.sqrt(counts)
    return (root / max(1e-9, np.linalg.norm(root))).astype(np.float32)


def codewords(languages: int) -> np.ndarray:
    """Codewords of +1 and -1, one row a language: every way to split up to five languages in two, else random
    codes in which the closest pair lies as far apart as in the best of many draws."""
    if languages <= 5:
        splits = np.arange(2 ** max(0, languages - 1) - 1)
        rows = [np.ones(len(splits)), *(np.where(splits >> k & 1, 1, -1) for k in range(languages - 1))]
        return np.array(rows[:languages], np.float32).reshape(languages, len(splits))
    draw = np.random.default_rng(7)
    width = int(np.ceil(10 * np.log2(languages)))

    def apart(code: np.ndarray) -> float:
        return -(code @ code.T - width * np.eye(languages)).max()

    return max((draw.choice([-1, 1], (languages, width)).astype(np.float32) for _ in range(200)), key=apart)


@dataclass(frozen=True)
class LanguageModel:
    """``languages`` in order, their ``codes``, a column of ``weights`` for each bit and ``trust`` for each language's bits."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, how sure it is (0 to 1), and whether another language comes close."""
        if not self.languages or not text or not any(c.isalpha() for c in text):
            return UNDETERMINED, 0.0, True
        if len(self.languages) == 1:
            return self.languages[0], 1.0, False
        bits = np.r_[gram_profile(text), np.float32(1)] @ self.weights
        loss = (np.logaddexp(0, -self.codes * bits) * self.trust).sum(1)
        chance = np.exp(loss.min() - loss)
        chance /= chance.sum()
        best, other = np.argsort(-chance, kind="stable")[:2]
        return self.languages[best], float(chance[best]), bool(chance[best] < 1.2 * chance[other])


def fit_bits(profiles: np.ndarray, bits: np.ndarray, steps: int = 300, rate: float = 0.3, decay: float = 1e-6) -> np.ndarray:
    """Logistic regressions for all bits at once, by Adam; bits are +1 or -1. The last row of the result is the bias."""
    w = np.zeros((profiles.shape[1] + 1, bits.shape[1]), np.float32)
    m, v = np.zeros_like(w), np.zeros_like(w)
    for t in range(1, steps + 1):
        off = -bits / (1 + np.exp(np.clip(bits * (profiles @ w[:-1] + w[-1]), -30, 30))) / len(profiles)
        slope = np.r_[profiles.T @ off, off.sum(0, keepdims=True)] + decay * w
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope**2
        w -= rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.99**t)) + 1e-8)
    return w


def train(rows: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Fits the model on at most about ``sample_rows`` labelled documents, chosen by a hash of their ids.

    The sample's n-gram profiles are made on the executors; texts never reach the driver. Rows without
    a text, id or language are left out. Without any labelled row, every document is undetermined.
    """
    ship_package(rows.sparkSession)

    @F.arrow_udf("binary")
    def profile(texts: pa.Array) -> pa.Array:
        return pa.array([gram_profile(t.as_py()).astype(np.float16).tobytes() for t in texts], pa.binary())

    chosen = bounded(rows.where(F.col(text_col).isNotNull()), id_col, sample_rows, lang_col)
    found = chosen.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), profile(F.col(text_col)).alias("profile")).toArrow()
    found = found.take(pc.sort_indices(found, [("lang", "ascending"), ("id", "ascending"), ("profile", "ascending")]))
    langs = found["lang"].to_pylist()
    languages = sorted(set(langs))
    codes = codewords(len(languages))
    if len(languages) < 2:
        return LanguageModel(languages, codes, np.zeros((DIMS + 1, 0), np.float32), codes)
    # One matrix is all that the driver holds of the sample while it fits.
    profiles = np.empty((len(found), DIMS), np.float32)
    for k, one in enumerate(found["profile"]):
        profiles[k] = np.frombuffer(one.as_py(), np.float16)
    del found
    truth = np.searchsorted(languages, langs)
    weights = fit_bits(profiles, codes[truth])
    right = (profiles @ weights[:-1] + weights[-1]) * codes[truth] > 0
    trust = np.array([right[truth == k].mean(0) for k in range(len(languages))])
    return LanguageModel(languages, codes, weights, trust / trust.sum(1, keepdims=True).clip(1e-9) * codes.shape[1])


def identify(text: Column, model: LanguageModel) -> Column:
    """Struct (lang, score, ambiguous) for a text column.

    Null texts and texts without a letter are ``und`` with score 0, and ambiguous.
    """

    @F.arrow_udf("struct<lang:string,score:double,ambiguous:boolean>")
    def of(texts: pa.Array) -> pa.Array:
        found = [model.predict(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays([pa.array([x[k] for x in found], kind) for k, kind in enumerate((pa.string(), pa.float64(), pa.bool_()))], ["lang", "score", "ambiguous"])

    return of(text)
