"""Quality scores of texts from simple statistics, by kernel ridge regression at corpus size.

Random Fourier features turn a Gaussian kernel over the statistics into a plain
linear model, whose normal equations are sums over rows: every partition adds up
its own, and only the sums travel. Isotonic regression then turns ridge scores
into probabilities.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listenlake.session import require_checkpoint_dir

STATISTICS = ("log_bytes", "letters", "upper", "digits", "blanks", "lines", "stops", "signs", "high_bytes",
              "word_length", "longest_word", "different_words", "most_frequent_word", "repeated_lines", "signed_words")
FEATURES = 256
SCORE_BINS = 400


def _byte_classes() -> np.ndarray:
    """0 lower-case letters, 1 upper-case, 2 digits, 3 blanks, 4 line ends, 5 stops, 6 other signs, 7 non-ASCII."""
    classes = np.full(256, 6, np.uint8)
    for number, members in enumerate((range(97, 123), range(65, 91), range(48, 58), b" \t", b"\n\r", b".,;:!?'\"", b"",
                                      range(128, 256))):
        classes[list(members)] = number
    return classes


BYTE_CLASSES = _byte_classes()


def text_statistics(text: str) -> list[float]:
    """The STATISTICS of a text; shares are of its bytes, words or lines."""
    data = np.frombuffer(text.encode(), np.uint8)
    size = max(1, len(data))
    lower, upper, digits, blanks, lines, stops, signs, high = np.bincount(BYTE_CLASSES[data], minlength=8) / size
    words = text.split()
    n = max(1, len(words))
    different = Counter(words)
    own_lines = [line for line in text.split("\n") if line]
    return [np.log1p(len(data)), lower + high, upper, digits, blanks, lines, stops, signs, high,
            (size - n) / n, min(max(map(len, different), default=0), 200) / 20, len(different) / n ** 0.9,
            max(different.values(), default=0) / n,
            1 - len(set(own_lines)) / max(1, len(own_lines)),
            sum(not word[-1].isalnum() for word in words) / n]


@dataclass
class QualityModel:
    """Random features over standardised statistics, ridge weights and the calibration curve."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray | None = None
    levels: np.ndarray | None = None
    chances: np.ndarray | None = None

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """Random Fourier features of each row, and a constant."""
        scaled = np.clip((statistics - self.mean) / self.scale, -6, 6)
        waves = np.cos(scaled @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([waves, np.ones((len(waves), 1))])

    def ridge(self, statistics: np.ndarray) -> np.ndarray:
        """Uncalibrated scores."""
        return self.features(statistics) @ self.weights

    def score(self, statistics: np.ndarray) -> np.ndarray:
        """Calibrated scores from 0 to 1."""
        return np.interp(self.ridge(statistics), self.levels, self.chances)


def isotonic(levels: np.ndarray, means: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The non-decreasing curve nearest to ``means`` at ascending ``levels``, each weighted by its size."""
    blocks: list[list[float]] = []
    for mean, size in zip(means, sizes, strict=True):
        blocks.append([mean, size, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            mean_2, size_2, n_2 = blocks.pop()
            mean_1, size_1, n_1 = blocks.pop()
            both = size_1 + size_2
            blocks.append([(mean_1 * size_1 + mean_2 * size_2) / both, both, n_1 + n_2])
    return np.repeat([block[0] for block in blocks], [int(block[2]) for block in blocks])


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``statistics`` of every text; NULL counts as empty."""
    @F.pandas_udf("array<double>")
    def statistics(texts: pd.Series) -> pd.Series:
        return texts.map(text_statistics)

    return docs.select("doc_id", statistics(F.coalesce("text", F.lit(""))).alias("statistics"))


def _matrix(column: pd.Series) -> np.ndarray:
    return np.array(column.tolist(), dtype=np.float64).reshape(len(column), len(STATISTICS))


def train_quality(statistics: DataFrame, labels: DataFrame, width: float = 3.0, penalty: float = 1e-3,
                  seed: int = 11) -> QualityModel:
    """Fit ridge scores on four fifths of the labelled rows and calibrate them on the rest.

    ``statistics`` comes from ``document_statistics``; ``labels`` needs ``doc_id``
    and ``quality`` (0 or 1). All labelled rows are used. ``width`` is the
    kernel's, in standard deviations. Without any, every score is 0.5.
    """
    marked = (statistics.join(labels.where("quality is not null").select(F.col("doc_id").alias("_id"), F.col("quality").cast("double").alias("label")),
                              F.col("doc_id") == F.col("_id"))
              .select("statistics", "label", (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(5)) == 0).alias("later")))
    spread = marked.agg(*[f(F.col("statistics")[at]) for at in range(len(STATISTICS)) for f in (F.avg, F.stddev_pop)]).first()
    rng = np.random.default_rng(seed)
    model = QualityModel(np.array([x or 0.0 for x in spread[::2]]), np.array([max(x or 0.0, 1e-3) for x in spread[1::2]]),
                         rng.normal(size=(len(STATISTICS), FEATURES)) / width, rng.uniform(0, 2 * np.pi, FEATURES))

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            features = model.features(_matrix(batch["statistics"]))
            total += features.T @ np.column_stack([features, batch["label"]])
        yield pd.DataFrame({"row": range(len(total)), "sums": list(total)})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"row": rows["row"][:1], "sums": [np.sum(rows["sums"].tolist(), axis=0)]})

    parts = (marked.where("not later").select("statistics", "label").mapInPandas(sums, "row int, sums array<double>")
             .groupBy("row").applyInPandas(add, "row int, sums array<double>").toPandas().sort_values("row"))
    total = np.array(parts["sums"].tolist()) if len(parts) else np.zeros((FEATURES + 1, FEATURES + 2))
    n = max(1.0, total[-1, -2])
    ridge = penalty * n * np.eye(FEATURES + 1)
    ridge[-1, -1] = 1e-9
    model.weights = np.linalg.solve(total[:, :-1] + ridge, total[:, -1])

    @F.pandas_udf("int")
    def score_bin(own: pd.Series) -> pd.Series:
        return pd.Series((np.clip(model.ridge(_matrix(own)), -0.5, 1.5) * (SCORE_BINS / 2)).round().astype(np.int32))

    # At most SCORE_BINS + 1 rows, whatever the corpus holds.
    bins = (marked.where("later").groupBy(score_bin("statistics").alias("bin"))
            .agg(F.avg("label").alias("mean"), F.count("label").alias("size")).toPandas().sort_values("bin"))
    model.levels = bins["bin"].to_numpy(np.float64) * 2 / SCORE_BINS if len(bins) else np.zeros(1)
    model.chances = isotonic(model.levels, bins["mean"], bins["size"]) if len(bins) else np.full(1, 0.5)
    return model


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``score``, the chance that ``labels`` would mark the text 1 for quality.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` ``doc_id`` and
    ``quality``. Texts are read once: their statistics are kept in the checkpoint
    folder for training and scoring.
    """
    require_checkpoint_dir(docs.sparkSession)
    statistics = document_statistics(docs).checkpoint()
    model = train_quality(statistics, labels)

    @F.pandas_udf("double")
    def score(own: pd.Series) -> pd.Series:
        return pd.Series(model.score(_matrix(own)))

    return statistics.select("doc_id", score("statistics").alias("score"))
