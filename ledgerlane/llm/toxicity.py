"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Only positives are taken as given.  Everything else is a mixture of clean and
toxic texts in a known proportion (the class prior), so the risk on clean texts
is the risk on unlabelled ones minus the prior's share of the positives; held at
zero or above, this estimate keeps a flexible model from overfitting.  The
classifier is linear over words and word beginnings, which also catch inflected
forms, and is trained with numpy on a bounded number of labelled texts.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.storage import ensure_checkpoint_dir

# About how many labelled texts are fitted at most.
MAX_TRAINING = 12_000
MAX_FEATURES = 2_000
MIN_POSITIVES = 3
# Standard errors by which a feature must be more frequent in positives.
MIN_LIFT = 3.0
PREFIXES = (4, 5, 6)
ROUNDS = 400
STEP = 0.1
DECAY = 1e-5
CACHED_WORDS = 300_000
EDGES = re.compile(r"^[\W_]+|[\W_]+$")


def features(word: str) -> list[str]:
    """The bare lower-case word and, marked by a hyphen, its beginnings."""
    bare = EDGES.sub("", word.lower())
    return [bare, *[f"{bare[:n]}-" for n in PREFIXES if len(bare) >= n]] if bare else []


@dataclass
class Model:
    weights: dict[str, float]
    bias: float

    def scorer(self):
        """A function from text to the chance that it is toxic; remembers words it has met."""
        known: dict[str, tuple[str, ...]] = {}

        def score(text: str | None) -> float:
            found: set[str] = set()
            for word in set((text or "").split()):
                hits = known.get(word)
                if hits is None:
                    if len(known) >= CACHED_WORDS:
                        known.clear()
                    hits = known[word] = tuple(f for f in features(word) if f in self.weights)
                found.update(hits)
            odds = self.bias + sum(self.weights[f] for f in sorted(found))
            return 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))

        return score


def fit_pu(found: list[list[int]], n_features: int, positive: np.ndarray, prior: float) -> tuple[np.ndarray, float]:
    """Weights and bias minimising the non-negative positive-unlabelled risk (logistic loss).

    ``found`` lists each text's features; unlabelled texts are all of them,
    labels hidden.  When the estimated risk on clean texts falls below zero,
    the step goes the other way on that part, as the estimate has begun to
    overfit.
    """
    row = np.repeat(np.arange(len(found)), [len(f) for f in found])
    column = np.array([i for f in found for i in f], np.int64)
    weights, bias = np.zeros(n_features), math.log(prior / (1 - prior))
    share_p, share_all = positive / positive.sum(), 1 / len(found)
    first, second = np.zeros(n_features + 1), np.zeros(n_features + 1)
    for step in range(1, ROUNDS + 1):
        odds = np.bincount(row, weights[column], len(found)) + bias
        loss_if_clean, toxic = np.logaddexp(0, odds), 1 / (1 + np.exp(-odds))
        clean_risk = (loss_if_clean * share_all).sum() - prior * (loss_if_clean * share_p).sum()
        pull = toxic * share_all - prior * toxic * share_p
        pull = pull + prior * (toxic - 1) * share_p if clean_risk >= 0 else -pull
        slope = np.append(np.bincount(column, pull[row], n_features) + DECAY * weights, pull.sum())
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        change = STEP * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        weights, bias = weights - change[:-1], bias - change[-1]
    return weights, float(bias)


def sample(docs: DataFrame, labels: DataFrame, label: str = "toxic", key: str = "doc_id", text: str = "text") -> DataFrame:
    """``positive, text`` of about ``MAX_TRAINING`` labelled texts, all of them if there are fewer.

    The sample is drawn from the labels by a hash of the identifier, so only
    its bounded list of identifiers is sent to the tasks that read the texts.
    """
    known = labels.filter(F.col(label).isNotNull()).select(F.col(key).alias("__key"), (F.col(label) == 1).alias("positive"))
    share = min(1.0, MAX_TRAINING / max(1, known.count()))
    place = F.pmod(F.xxhash64("__key"), F.lit(1_000_000))
    drawn = F.broadcast(known.filter(place < int(share * 1_000_000)))
    return docs.join(drawn, F.col(key) == F.col("__key")).select("positive", F.coalesce(F.col(text), F.lit("")).alias("text"))


def train(sampled: DataFrame) -> Model:
    """Choose the features more frequent in positives than overall, then fit their weights.

    Tasks count features and later reduce each text to the chosen ones, so the
    driver sees a bounded model and sample.  Without positives every text gets
    a score near 0.
    """
    ensure_checkpoint_dir(sampled.sparkSession)
    sampled = sampled.checkpoint()
    n, n_positive = sampled.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.col("positive").cast("long")), F.lit(0))).first()
    if not n_positive:
        return Model({}, -10.0)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            everywhere, among = Counter(), Counter()
            for text, positive in zip(frame["text"], frame["positive"]):
                found = {f for w in set(text.split()) for f in features(w)}
                everywhere.update(found)
                if positive:
                    among.update(found)
            yield pd.DataFrame({"feature": list(everywhere), "n": list(everywhere.values()), "k": [among[f] for f in everywhere]})

    counts = sampled.mapInPandas(count, "feature string, n long, k long").groupBy("feature").agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
    rate = F.col("n") / n
    lift = (F.col("k") / n_positive - rate) / F.sqrt(rate * (1 - rate) / n_positive + 1e-12)
    chosen = counts.filter((F.col("k") >= MIN_POSITIVES) & (lift > MIN_LIFT)).orderBy(lift.desc(), "feature").limit(MAX_FEATURES).select("feature")
    index = {r.feature: i for i, r in enumerate(chosen.collect())}

    def reduce(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [sorted({index[f] for w in set(t.split()) for f in features(w) if f in index}) for t in frame["text"]]
            yield pd.DataFrame({"positive": frame["positive"], "found": found})

    rows = sampled.mapInPandas(reduce, "positive boolean, found array<int>").collect()
    rows.sort(key=lambda r: (r.positive, r.found))
    positive = np.array([r.positive for r in rows], bool)
    weights, bias = fit_pu([r.found for r in rows], len(index), positive, min(0.99, n_positive / n))
    return Model(dict(zip(index, weights.tolist(), strict=True)), bias)


def score(docs: DataFrame, model: Model, text: str = "text", out: str = "score") -> DataFrame:
    """``docs`` with the column ``out`` instead of ``text``; null texts score as empty ones."""
    names = [c for c in docs.columns if c not in (text, out)]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rate = model.scorer()
        for frame in frames:
            yield frame[names].assign(**{out: [rate(t) for t in frame["__text"]]})

    rows = docs.select(*[F.col(f"`{c}`") for c in names], F.col(f"`{text}`").alias("__text"))
    return rows.mapInPandas(run, docs.select(*[F.col(f"`{c}`") for c in names], F.lit(0.0).alias(out)).schema)
