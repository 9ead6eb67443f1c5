"""Quality of documents by kernel ridge regression on text statistics, calibrated to probabilities."""
from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

#: Shares of these bytes in a text are statistics: capitals, small letters, digits, spaces, line ends, plain punctuation, symbols, non-ASCII.
BYTE_KINDS = [range(65, 91), range(97, 123), range(48, 58), [32], [10, 13], b".,;:'\"?-()", b"!#$%&*+/<=>@[\\]^_`{|}~", range(128, 256)]
_KINDS = np.array([[byte in kind for kind in BYTE_KINDS] for byte in range(256)], dtype=np.float64)
N_STATISTICS = len(BYTE_KINDS) + 8
FEATURES = 512
BINS = 4_096


def text_statistics(text: bytes | None) -> np.ndarray:
    """Length, words, repetition and kinds of characters of a UTF-8 text; null counts as empty."""
    text = text or b""
    words = text.split()
    n = max(len(words), 1)
    lengths = np.fromiter(map(len, words), dtype=np.float64, count=len(words)) if words else np.zeros(1)
    kinds = np.bincount(np.frombuffer(text, dtype=np.uint8), minlength=256) @ _KINDS / max(len(text), 1)
    return np.array([np.log1p(len(text)), np.log1p(len(words)), np.log1p(lengths.mean()), np.log1p(lengths.std()),
                     len(set(words)) / n, len(set(zip(words, words[1:]))) / n, sum(w[:1].isupper() for w in words) / n,
                     len(zlib.compress(text, 1)) / (len(text) + 20), *kinds])


def statistics(text: str) -> Column:
    """``text_statistics`` of the text column ``text`` as an array. Whole texts are read, however long."""

    @F.pandas_udf("array<double>")
    def measure(texts: pd.Series) -> pd.Series:
        return pd.Series([text_statistics(t) for t in texts])

    return measure(F.col(text).cast("binary"))


@dataclass
class KernelFeatures:
    """Random Fourier features: inner products of two rows approximate a Gaussian kernel of their scaled statistics."""

    mean: np.ndarray
    spread: np.ndarray
    width: float
    seed: int = 0

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        rng = np.random.default_rng(self.seed)
        directions = rng.normal(size=(N_STATISTICS, FEATURES)) / self.width
        phases = rng.uniform(0, 2 * np.pi, FEATURES)
        scaled = np.clip((rows - self.mean) / self.spread, -8, 8)
        return np.column_stack([np.sqrt(2 / FEATURES) * np.cos(scaled @ directions + phases), np.ones(len(rows))])


@dataclass
class QualityModel:
    """Ridge weights of the features, and the curve that turns their sum into the probability of good quality."""

    features: KernelFeatures
    weights: np.ndarray
    sums: np.ndarray
    chances: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        return np.interp(self.features(rows) @ self.weights, self.sums, self.chances)


def rising_fit(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence with the least weighted squared distance to ``values``."""
    blocks: list[tuple[float, float, int]] = []
    for value, weight in zip(values, weights):
        length = 1
        while blocks and blocks[-1][0] >= value:
            before, own, n = blocks.pop()
            value, weight, length = (before * own + value * weight) / (own + weight), own + weight, length + n
        blocks.append((value, weight, length))
    return np.repeat([b[0] for b in blocks], [b[2] for b in blocks])


def _normal_equations(rows: DataFrame, features: KernelFeatures) -> np.ndarray:
    """Sums of feature products, then of features times label, for each half of the rows (``half``, ``good``, ``stats``).

    Every partition sums its own rows; the sums are added up line by line, so that
    the driver gets two matrices whose size depends on the number of features only.
    """
    size = FEATURES + 1

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, size, size + 1))
        for batch in batches:
            if batch.num_rows:
                z = features(np.stack(batch["stats"].to_numpy(zero_copy_only=False)))
                half, good = batch["half"].to_numpy(), batch["good"].to_numpy()
                for h in (0, 1):
                    own = z[half == h]
                    total[h] += own.T @ np.column_stack([own, good[half == h]])
        yield pa.RecordBatch.from_pydict({"line": np.arange(2 * size), "sums": [line.tobytes() for line in total.reshape(2 * size, -1)]})

    def add(lines: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(s) for s in lines["sums"])
        return pd.DataFrame({"line": lines["line"][:1], "sums": [total.tobytes()]})

    found = rows.mapInArrow(partial, "line bigint, sums binary").groupBy("line").applyInPandas(add, "line bigint, sums binary").collect()
    total = np.zeros((2 * size, size + 1))
    for line, sums in found:
        total[line] = np.frombuffer(sums)
    return total.reshape(2, size, size + 1)


def train(measured: DataFrame, labels: DataFrame, width: float = 4.0, penalty: float = 0.1) -> QualityModel:
    """Fit on the rows of ``measured`` (``doc_id``, ``stats``) that ``labels`` (``doc_id``, ``quality``) marks with 0 or 1.

    All labelled rows take part; other and null labels don't. Statistics are scaled by
    their mean and spread over all of ``measured``. Each half of the labelled rows is
    scored by the weights of the other half, and the calibration curve is fitted on
    these scores. Without usable labels every text scores 0.5.
    """
    stats = [F.col("stats")[k] for k in range(N_STATISTICS)]
    scale = measured.agg(*[F.avg(s) for s in stats], *[F.stddev_pop(s) for s in stats]).first()
    scale = np.array([0.0 if v is None else v for v in scale]).reshape(2, -1)
    features = KernelFeatures(scale[0], np.where(scale[1] > 1e-9, scale[1], 1.0), width)
    labels = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", F.col("quality").cast("double").alias("good"))
    rows = (measured.select("doc_id", "stats").join(labels, "doc_id")
            .select(F.pmod(F.xxhash64("doc_id"), F.lit(2)).alias("half"), "good", "stats"))
    sums = _normal_equations(rows, features)

    def solve(total: np.ndarray) -> np.ndarray:
        return np.linalg.solve(total[:, :-1] + penalty * np.eye(FEATURES + 1), total[:, -1])

    others = [solve(sums[1]), solve(sums[0])]

    @F.pandas_udf("long")
    def binned(half: pd.Series, stats: pd.Series) -> pd.Series:
        z = features(np.stack(stats))
        score = np.where(half == 0, z @ others[0], z @ others[1])
        return pd.Series(np.floor((np.clip(score, -0.5, 1.5) + 0.5) * (BINS / 2)).astype(np.int64))

    bins = sorted(rows.groupBy(binned("half", "stats").alias("bin")).agg(F.count("*"), F.avg("good")).collect())  # at most BINS + 1
    if not bins:
        return QualityModel(features, np.zeros(FEATURES + 1), np.zeros(1), np.full(1, 0.5))
    at, weights, good = np.array(bins, dtype=np.float64).T
    return QualityModel(features, solve(sums.sum(axis=0)), (at + 0.5) * (2 / BINS) - 0.5, rising_fit(good, weights))


def quality(stats: str, model: QualityModel) -> Column:
    """Probability from 0 to 1 that a text with the statistics in the column ``stats`` is of good quality."""

    @F.pandas_udf("double")
    def score(rows: pd.Series) -> pd.Series:
        return pd.Series(model.scores(np.stack(rows)))

    return score(F.col(stats))
