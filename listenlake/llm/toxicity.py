"""Toxicity scores from a few confirmed examples and unlabelled text.

Most toxic texts carry no label, so texts without one are not taken for clean:
the classifier is trained with the non-negative risk estimator of
positive-unlabelled learning (Kiryo et al., 2017). It corrects the risk on
unlabelled text by the share of toxic texts expected among them.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listenlake.llm.vocabulary import Remembered

WORD = re.compile(r"[^\W\d_]+")
BUCKETS = 1 << 20


def _word_features(word: str) -> bytes:
    """Buckets of a word and of its beginnings, which endings leave alone."""
    parts = {word, word[:4] + "-", word[:5] + "-"}
    return np.array([zlib.crc32(part.encode()) % BUCKETS for part in parts], np.int32).tobytes()


@lru_cache(maxsize=1)
def _known_words() -> Remembered:
    return Remembered(_word_features)


def text_features(text: str) -> np.ndarray:
    """Buckets of the different words of ``text`` and of their beginnings, in lower case."""
    words = set(WORD.findall(text.lower()))
    return np.unique(np.frombuffer(b"".join(map(_known_words().__getitem__, words)), np.int32))


@dataclass
class ToxicityModel:
    """A weight for each bucket of words, and the log-odds of a text without known words."""

    weights: np.ndarray
    bias: float

    def score(self, text: str) -> float:
        """Probability that ``text`` is toxic."""
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[text_features(text)].sum(), -30, 30))))


def fit_positive_unlabelled(positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float,
                            min_texts: int = 3, steps: int = 300, rate: float = 0.05,
                            penalty: float = 1e-4) -> ToxicityModel:
    """Fit a logistic model of the word buckets by the non-negative positive-unlabelled risk.

    ``prior`` is the share of toxic texts among the unlabelled ones. Buckets that
    fewer than ``min_texts`` toxic texts have are ignored, and the others count by how
    much more often toxic texts have them than unlabelled ones. The risk that unlabelled
    texts add as clean ones, less what the toxic ones among them account for,
    cannot truly be negative; where it gets there, the step goes the other way.
    """
    texts = [*positive, *unlabelled]
    inside = np.bincount(np.concatenate([np.empty(0, np.int32), *positive]), minlength=BUCKETS)
    wanted = inside >= min_texts
    used = np.flatnonzero(wanted)
    number = (np.cumsum(wanted, dtype=np.int32) - 1).astype(np.int32)
    # Only wanted buckets are put together, as the sample's texts have many others.
    known = [number[text[wanted[text]]] for text in texts]
    column = np.concatenate([np.empty(0, np.int32), *known])
    row = np.repeat(np.arange(len(texts), dtype=np.int32), [len(text) for text in known])
    inside, outside = inside[used], np.bincount(column[row >= len(positive)], minlength=len(used))
    signal = np.log((inside + 1) / (len(positive) + 2) * (len(unlabelled) + 2) / (outside + 1))
    toxic = np.arange(len(texts)) < len(positive)
    share = np.where(toxic, prior / max(1, len(positive)), 1 / max(1, len(unlabelled)))
    weights, bias = np.zeros(len(used)), float(np.log(prior / (1 - prior)))
    first, second = np.zeros(len(used) + 1), np.zeros(len(used) + 1)
    for step in range(1, steps + 1):
        logits = bias + np.bincount(row, (weights * signal)[column], minlength=len(texts))
        chance = 1 / (1 + np.exp(-np.clip(logits, -30, 30)))
        as_clean = np.logaddexp(0, logits)
        clean_risk = (share * as_clean)[~toxic].sum() - (share * as_clean)[toxic].sum()
        # Of a logistic loss, the slope is chance - 1 for a toxic text and chance for a clean one.
        slope = np.where(toxic, -share * chance, share * chance)
        slope = slope + np.where(toxic, share * (chance - 1), 0) if clean_risk >= 0 else -slope
        gradient = np.append(np.bincount(column, slope[row], minlength=len(used)) * signal + penalty * weights, slope.sum())
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient ** 2
        move = rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - float(move[-1])
    full = np.zeros(BUCKETS, np.float32)
    full[used] = weights * signal
    return ToxicityModel(full, bias)


def train_toxicity(docs: DataFrame, labels: DataFrame, max_positive: int = 2000, max_unlabelled: int = 6000,
                   seed: int = 5) -> ToxicityModel:
    """Train on confirmed toxic texts and on texts taken as unlabelled.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and
    ``toxic``. The model is fitted on at most ``max_positive`` rows that
    ``labels`` marks 1 and ``max_unlabelled`` documents of any kind, drawn by a hash of
    ``doc_id``; how toxic the unlabelled ones are expected to be is the share of
    1 in ``labels``, held between 0.001 and 0.5. Without any confirmed row, every text scores that share.
    """
    draw = F.xxhash64("doc_id", F.lit(seed))
    prior = labels.where("toxic is not null").agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    prior = min(max(prior, 1e-3), 0.5)
    toxic = labels.where("toxic = 1").select("doc_id").orderBy(draw, "doc_id").limit(max_positive)
    others = docs.select("doc_id").orderBy(draw, "doc_id").limit(max_unlabelled)
    # Both samples are bounded by the parameters above. A confirmed text may also be drawn as unlabelled.
    sample = (toxic.withColumn("_toxic", F.lit(True)).unionByName(others.withColumn("_toxic", F.lit(False)))
              .groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set("_toxic").alias("_as")))

    @F.pandas_udf("array<int>")
    def features(texts: pd.Series) -> pd.Series:
        return texts.map(text_features)

    rows = (docs.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("_id"))
            .select("_as", features(F.coalesce("text", F.lit(""))).alias("_buckets"))).toPandas()
    positive, unlabelled = ([np.asarray(buckets, np.int32) for marks, buckets in zip(rows["_as"], rows["_buckets"], strict=True)
                             if wanted in marks] for wanted in (True, False))
    if not positive or not unlabelled:
        return ToxicityModel(np.zeros(BUCKETS, np.float32), float(np.log(prior / (1 - prior))))
    return fit_positive_unlabelled(positive, unlabelled, prior)


def toxicity_score(docs: DataFrame, model: ToxicityModel):
    """A column function: the toxicity of a text from 0 to 1; NULL counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        own = shared.value
        return pd.Series([own.score(text or "") for text in texts], dtype="float64")

    return score
