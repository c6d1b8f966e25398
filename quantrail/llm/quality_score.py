"""Text quality by compression: which labelled texts does a text resemble?

Two zstandard dictionaries are trained, one on good and one on bad labelled
texts.  A text that compresses better with the good one resembles good texts.
It is compressed in short blocks, so that its own earlier content does not take
the dictionary's place, and the difference in size is divided by its length.  A
logistic curve fitted to other labelled texts turns that into a probability.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quantrail.llm.columns import text_or_empty

#: Bytes compressed at a time.
BLOCK = 2048

#: Added to a text's length, so that a few bytes in a short text weigh little.
PRIOR_BYTES = 256

LEVEL = 3
DICTIONARY_BYTES = 112_640


@lru_cache(maxsize=4)
def compressor_of(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=data, write_content_size=False, write_checksum=False, write_dict_id=False)


def size_difference(text: bytes, good: bytes, bad: bytes) -> float:
    """How much smaller the text gets with the good dictionary, per byte."""
    with_good, with_bad = compressor_of(good), compressor_of(bad)
    saved = 0
    for i in range(0, len(text), BLOCK):
        block = text[i : i + BLOCK]
        saved += len(with_bad.compress(block)) - len(with_good.compress(block))
    return saved / (len(text) + PRIOR_BYTES)


@dataclass(frozen=True)
class QualityModel:
    """Two dictionaries and a logistic curve; it fits in a task's closure.

    Without examples of both labels the dictionaries are empty and every text
    gets the same score, the share of good labels (0.5 without any).
    """

    good: bytes
    bad: bytes
    slope: float
    offset: float

    def margin(self, text: str | Column) -> Column:
        """The normalised size difference; 0 for a null or empty text."""
        if not self.good:
            return F.lit(0.0)
        good, bad = self.good, self.bad

        @F.arrow_udf("double")
        def difference(texts: pa.Array) -> pa.Array:
            return pa.array((size_difference(t.as_py().encode(), good, bad) for t in texts), pa.float64())

        return difference(text_or_empty(text))

    def score(self, text: str | Column) -> Column:
        """The probability that a text is good, from 0 to 1."""
        return 1 / (1 + F.exp(-(self.slope * self.margin(text) + self.offset)))


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, penalty: float = 1e-3) -> tuple[float, float]:
    """Slope and offset of a weighted logistic curve, by Newton's method."""
    scale = float(np.abs(x).mean()) or 1.0
    rows, beta = np.stack([x / scale, np.ones_like(x)], 1), np.zeros(2)
    weight = weight / weight.sum()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ beta, -30, 30)))
        gradient = rows.T @ (weight * (y - p)) - penalty * beta * [1, 0]
        curvature = (rows * (weight * p * (1 - p))[:, None]).T @ rows + np.diag([penalty, 1e-9])
        step = np.linalg.solve(curvature, gradient)
        beta += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0] / scale), float(beta[1])


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", per_label: int = 3000, pieces: int = 3) -> QualityModel:
    """Learn a model from labelled documents.

    ``labels`` has the key and ``quality`` (1 is good, 0 bad); rows with a null
    in either are ignored.  Per label, at most ``per_label`` documents train
    the dictionary and as many others the curve, chosen by a hash of the key.
    Each gives the dictionary at most ``pieces`` pieces of 1,024 characters,
    spread over its length, which bounds what the driver receives.
    """
    known = labels.where(F.col(key).isNotNull() & F.col("quality").isin(0, 1)).select(F.col(key).alias("_key"), F.col("quality").alias("label"))
    totals = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    if len(totals) < 2:
        return QualityModel(b"", b"", 0.0, {0: -30.0, 1: 30.0}[next(iter(totals))] if totals else 0.0)
    chosen = [
        known.where(F.col("label") == label).orderBy(F.xxhash64("_key"), "_key").limit(2 * per_label) for label in (0, 1)
    ]
    # At most 4 * per_label short rows, whatever the number of labels.
    sample = F.broadcast(chosen[0].union(chosen[1]).withColumn("curve", F.pmod(F.xxhash64("_key", F.lit("part")), F.lit(2)) == 1))
    joined = docs.select(F.col(key).alias("_key"), text_or_empty(text).alias("_text")).join(sample, "_key")
    starts = F.transform(F.sequence(F.lit(0), F.lit(pieces - 1)), lambda i: (i * F.greatest(F.length("_text") - 1024, F.lit(0)) / max(1, pieces - 1)).cast("int") + 1)
    cut = F.transform(F.array_distinct(starts), lambda s: F.substring("_text", s, F.lit(1024)))
    found = joined.where(~F.col("curve")).select("label", cut.alias("pieces")).collect()
    good, bad = (dictionary([p.encode() for r in found if r["label"] == label for p in r["pieces"]]) for label in (1, 0))
    model = QualityModel(good, bad, 1.0, 0.0)
    rows = joined.where("curve").select("label", model.margin("_text").alias("margin")).collect()
    y = np.array([r["label"] for r in rows], float)
    if len(set(y)) < 2:
        return QualityModel(b"", b"", 0.0, float(np.log(totals[1] / totals[0])))
    weight = np.where(y == 1, totals[1] / y.sum(), totals[0] / (1 - y).sum())
    return QualityModel(good, bad, *fit_logistic(np.array([r["margin"] for r in rows]), y, weight))


def dictionary(samples: list[bytes]) -> bytes:
    """A trained dictionary, or the samples themselves where they are too few."""
    samples = [s for s in samples if s]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(samples)[:DICTIONARY_BYTES] or b" "
