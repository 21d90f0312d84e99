"""Score text quality with a regularised quadratic discriminant over document statistics.

Each class is a Gaussian over transformed statistics of the text. Its covariance is
shrunk towards the pooled one; the score is the posterior probability of good
quality, from Mahalanobis log-densities by way of Cholesky factors computed once.
Class moments are summed over all labelled rows by Spark; only they reach the driver.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.batches import with_text_columns

UPPER = bytes(range(65, 91))
LETTERS = UPPER + bytes(range(97, 123)) + bytes(range(128, 256))
DIGITS = b"0123456789"
#: Marks of running prose; other ASCII signs count as symbols.
PROSE = b".,;:'\"()-"
SYMBOLS = bytes(b for b in range(33, 127) if b not in LETTERS + DIGITS + PROSE)


def statistics(text: str) -> list[float]:
    """Length, word, sign, case and repetition statistics of a text, scaled to be roughly Gaussian."""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    count, size = len(words), len(data)
    number = lambda signs: size - len(data.translate(None, signs))
    lines = [line for line in data.split(b"\n") if line.strip()]
    kinds = Counter(words)
    # The constants below the fractions keep the shares of very short texts near those of others.
    return [
        np.log1p(count),
        np.log1p((size + 30) / (count + 5)),
        np.sqrt(number(SYMBOLS) / (size + 30)),
        np.sqrt(number(DIGITS) / (size + 30)),
        np.sqrt(number(UPPER) / (number(LETTERS) + 30)),
        np.sqrt(number(PROSE) / (size + 30)),
        np.log(len(kinds) + 5) / np.log(count + 5),
        np.sqrt(max(kinds.values(), default=0) / (count + 5)),
        np.sqrt((len(lines) - len(set(lines))) / (len(lines) + 5)),
        np.log1p(count / (len(lines) + 1)),
    ]


def with_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``statistics``, an array of doubles (NULL text: as empty)."""
    make = lambda: lambda texts: [pa.array([statistics(t) for t in texts], pa.list_(pa.float64()))]
    return with_text_columns(docs, text_col, "statistics array<double>", make)


@dataclass(frozen=True)
class Discriminant:
    """Means, inverse Cholesky factors and log weights of the two classes."""

    means: np.ndarray
    factors: np.ndarray
    offsets: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of statistics."""
        log = [o - 0.5 * (((rows - m) @ f.T) ** 2).sum(axis=1) for m, f, o in zip(self.means, self.factors, self.offsets, strict=True)]
        return 1 / (1 + np.exp(np.clip(log[0] - log[1], -700, 700)))


def fit(labelled: DataFrame, label_col: str, shrinkage: float = 0.1) -> Discriminant:
    """A discriminant from all rows whose label is 0 or 1 (others are left out).

    A class without rows takes the pooled moments, so scores are then its prior.
    """
    rows = labelled.where(F.col(label_col).isin(0, 1)).select(F.col(label_col).cast("int").alias("y"), "statistics")
    products = F.transform("statistics", lambda a: F.transform("statistics", lambda b: a * b))
    cells = F.concat(F.array(F.lit(1.0)), F.col("statistics"), F.flatten(products))
    sums = rows.select("y", F.posexplode(cells).alias("cell", "value")).groupBy("y", "cell").agg(F.sum("value").alias("total")).collect()
    size = len(statistics(""))
    moments = np.zeros((2, 1 + size + size * size))
    for r in sums:
        moments[r["y"], r["cell"]] = r["total"]
    counts, everyone = moments[:, 0], moments.sum(axis=0)
    if not everyone[0]:
        everyone[0] = 1.0
    mean = lambda m: m[1 : size + 1] / m[0]
    spread = lambda m: m[size + 1 :].reshape(size, size) / m[0] - np.outer(mean(m), mean(m))
    own = [m if m[0] else everyone for m in moments]
    pooled = sum((max(n, 1) / max(counts.sum(), 2)) * spread(m) for n, m in zip(counts, own, strict=True))
    floor = np.eye(size) * 1e-4
    factors, offsets = [], []
    for n, m in zip(counts, own, strict=True):
        lower = np.linalg.cholesky((1 - shrinkage) * spread(m) + shrinkage * pooled + floor)
        factors.append(np.linalg.inv(lower))
        offsets.append(np.log((n + 1) / (counts.sum() + 2)) - np.log(np.diag(lower)).sum())
    return Discriminant(np.array([mean(m) for m in own]), np.array(factors), np.array(offsets))


def with_score(docs: DataFrame, model: Discriminant) -> DataFrame:
    """``docs``, which has ``statistics``, with ``score`` from 0 to 1 in its place."""

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        rows = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
        return pa.array(model.score(rows))

    return docs.withColumn("score", score("statistics")).drop("statistics")
