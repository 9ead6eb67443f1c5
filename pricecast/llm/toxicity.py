"""Toxic documents by a linear classifier of character n-grams scaled by naive Bayes ratios."""
from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

ORDERS = (4, 5)
HASH_BITS = 18
CHARS_AT_ONCE = 1_000_000
SAMPLE_NGRAMS = 25_000_000
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class NgramReader:
    """Numbers of the distinct character n-grams of a text, each hashed to ``HASH_BITS`` bits."""

    def __init__(self):
        self.seen = np.zeros(1 << HASH_BITS, dtype=bool)

    def __call__(self, text: str | None) -> np.ndarray:
        text = f" {(text or '').lower()} "
        for s in range(0, len(text), CHARS_AT_ONCE):
            part = text[s:s + CHARS_AT_ONCE + max(ORDERS) - 1]
            code = np.frombuffer(part.encode("utf-32-le", "replace"), dtype="<u4").astype(np.uint64)
            gram = code
            for n in range(2, max(ORDERS) + 1):
                gram = gram[:-1] * _FACTOR + code[n - 1:]
                if n in ORDERS:
                    self.seen[(gram ^ gram >> np.uint64(29)) * _FACTOR >> np.uint64(64 - HASH_BITS)] = True
        found = np.flatnonzero(self.seen)
        self.seen[found] = False
        return found


@dataclass
class ToxicityModel:
    """Weight of each n-gram number in the log-odds of a text being toxic, and the log-odds of a text without any."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: Iterable[str | None]) -> np.ndarray:
        read = NgramReader()
        odds = np.array([self.weights[read(t)].sum() for t in texts], dtype=np.float64) + self.bias
        return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def fit(texts: list[str | None], toxic: np.ndarray, base_rate: float, steps: int = 100, penalty: float = 3.0) -> ToxicityModel:
    """Logistic regression on n-gram presence times the n-gram's naive Bayes log-count ratio.

    ``base_rate`` is the share of toxic texts where the model will be used. The bias
    moves half way to it from the share among ``texts``, which weighs missed toxic
    texts above false alarms. Once the texts so far hold ``SAMPLE_NGRAMS`` n-grams, each
    counted once a text, later ones are left out, which bounds memory. If all texts have one label, every text scores the
    base rate.
    """
    base_rate = np.clip(base_rate, 1e-6, 1 - 1e-6)
    read = NgramReader()
    grams, held = [], 0
    for text in texts:
        grams.append(read(text).astype(np.int32))
        held += len(grams[-1])
        if held > SAMPLE_NGRAMS:
            break
    toxic = toxic[:len(grams)]
    if toxic.all() or not toxic.any():
        return ToxicityModel(np.zeros(1 << HASH_BITS, np.float32), float(np.log(base_rate / (1 - base_rate))))
    sizes = np.array([len(g) for g in grams])
    texts_of = np.repeat(np.arange(len(grams), dtype=np.int32), sizes)
    grams = np.concatenate(grams)
    n = 1 << HASH_BITS
    inside = toxic[texts_of].astype(bool)
    yes, no = (np.bincount(grams[m], minlength=n) + 1.0 for m in (inside, ~inside))
    ratio = np.log(yes / yes.sum()) - np.log(no / no.sum())
    ratio[yes + no < 5] = 0  # in fewer than three texts
    keep = ratio[grams] != 0
    grams, texts_of = grams[keep], texts_of[keep]
    values = ratio[grams]

    weights, bias = np.zeros(n), 0.0
    mean, spread = np.zeros(n + 1), np.zeros(n + 1)
    for step in range(1, steps + 1):  # Adam on the whole sample
        odds = np.bincount(texts_of, weights[grams] * values, len(toxic)) + bias
        error = 1 / (1 + np.exp(-np.clip(odds, -500, 500))) - toxic
        slope = np.append(np.bincount(grams, error[texts_of] * values, n) + penalty * weights, error.sum()) / len(toxic)
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope ** 2
        move = 0.02 * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
        weights -= move[:-1]
        bias -= move[-1]
    shift = np.log(base_rate / (1 - base_rate)) - np.log(toxic.mean() / (1 - toxic.mean()))
    return ToxicityModel((weights * ratio).astype(np.float32), float(bias + shift / 2))


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = 4_000) -> ToxicityModel:
    """Fit on the documents (``doc_id``, ``text``) that ``labels`` (``doc_id``, ``toxic``) marks with 0 or 1.

    At most ``sample_rows`` labels are used, half of each kind, the first by hash
    of doc_id; one task fits them. The base rate comes from all labels. Null and
    other labels are left out; without usable labels every text scores near 0.
    """
    labels = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic")
    base_rate = labels.agg(F.avg("toxic")).first()[0] or 0.0
    kinds = [labels.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows // 2) for k in (0, 1)]
    sample = docs.select("doc_id", "text").join(F.broadcast(kinds[0].unionByName(kinds[1])), "doc_id")  # at most sample_rows

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("toxic", pa.int32())]))
        model = fit(table["text"].to_pylist(), table["toxic"].to_numpy().astype(np.float64), base_rate)
        yield pa.RecordBatch.from_pydict({"weights": [model.weights.tobytes()], "bias": [model.bias]})

    sample = sample.select(F.col("doc_id").cast("long"), "text", F.col("toxic").cast("int"))
    found = sample.repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "doc_id", "text", "toxic").mapInArrow(run, "weights binary, bias double").first()
    if found is None:
        return fit([], np.zeros(0), base_rate)
    return ToxicityModel(np.frombuffer(found["weights"], dtype=np.float32), found["bias"])


def toxicity(text: str, model: ToxicityModel) -> Column:
    """Score of the text column ``text`` from 0 to 1; null counts as empty. Whole texts are read, however long."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(texts))

    return score(F.col(text))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5, sample_rows: int = 4_000) -> DataFrame:
    """``docs`` whose text scores under ``threshold`` by a model trained on ``labels``; all columns stay."""
    return docs.where(toxicity("text", train(docs, labels, sample_rows)) < threshold)
