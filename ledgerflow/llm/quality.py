"""Text quality by ordinal regression on graded ratings.

A cumulative-link model with one weight per hashed text feature, shared by all grades, and ordered
thresholds: P(grade > k) = sigmoid(score - threshold[k]). It gives each document an expected grade and the
probability of the top grade, by which documents are selected. Harmful texts have the lowest grade: a
few words make an otherwise good text harmful, so these need the strongest weights.

Features are the words' beginnings (so inflected forms share one), their shapes (case, digits and
signs) and immediate repetitions, each hashed, each as often as it occurs on a logarithmic scale.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 18
STEM_CHARS = 5
#: At most this many rated documents are used for fitting, chosen by a hash of their ids.
FIT_ROWS = 12_000
#: 0: harmful text, 1: unusable text, 2: good text.
GRADES = 3
#: Documents stay whose text is good with at least this probability.
MIN_GOOD = 0.6
#: A feature counts for a grade if its link with it is so many standard errors from none. This holds for any
#: number of rated documents: a few are enough for a word that only harmful texts have.
MIN_ERRORS = 5.0
KNOWN_WORDS = 1_000_000


class _WordFeatures(dict):
    """The hashed stem and shape of a word in one number, worked out at its first use."""

    def __missing__(self, word: str) -> int:
        letters = re.sub(r"[\W\d_]+", "", word).lower()[:STEM_CHARS]
        shape = re.sub(r"[^\W\d_]+", lambda m: "A" if m[0].isupper() and len(m[0]) > 1 else "a", word)
        shape = re.sub(r"\d+", "0", shape)[:8]
        stem = zlib.crc32(b"stem " + letters.encode()) % BUCKETS
        self[word] = both = stem * BUCKETS + zlib.crc32(b"shape " + shape.encode()) % BUCKETS
        return both


REPEATED = zlib.crc32(b"repeated") % BUCKETS


def text_features(text: str, known: _WordFeatures) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of a text's features and their values."""
    words = text.split()
    if not words:
        return np.zeros(0, np.int64), np.zeros(0)
    stems, shapes = np.divmod(np.fromiter(map(known.__getitem__, words), np.int64, len(words)), BUCKETS)
    repeated = np.full(np.count_nonzero(stems[1:] == stems[:-1]), REPEATED)
    buckets, counts = np.unique(np.concatenate([stems, shapes, repeated]), return_counts=True)
    if len(known) > KNOWN_WORDS:
        known.clear()
    return buckets, np.log1p(counts)


@dataclass(frozen=True)
class OrdinalModel:
    weights: np.ndarray  # one per bucket
    thresholds: np.ndarray  # ascending, one less than there are grades

    def tails(self, buckets: np.ndarray, values: np.ndarray) -> np.ndarray:
        """P(grade > k) for each k."""
        return _sigmoid(values @ self.weights[buckets] - self.thresholds)


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_ordinal(features: list[tuple[np.ndarray, np.ndarray]], grades: np.ndarray, min_errors: float = MIN_ERRORS,
                steps: int = 200, rate: float = 0.3, shrink: float = 1e-3) -> OrdinalModel:
    """Penalised maximum likelihood by AdaGrad over all rows in each step."""
    n = len(features)
    rows = np.repeat(np.arange(n, dtype=np.int32), [len(b) for b, _ in features])
    buckets = np.concatenate([b for b, _ in features]).astype(np.int32)
    values = np.concatenate([v for _, v in features]).astype(np.float32)
    above = (grades[:, None] > np.arange(GRADES - 1)).astype(float)
    thresholds = np.log(1 / above.mean(0).clip(1e-3, 1 - 1e-3) - 1)
    norms = np.sqrt(np.bincount(buckets, values ** 2, BUCKETS))
    telling = np.zeros(BUCKETS, bool)
    for surprise in (above - above.mean(0)).T:
        telling |= np.abs(np.bincount(buckets, values * surprise[rows], BUCKETS)) > min_errors * surprise.std() * norms
    has = telling[buckets]
    rows, values = rows[has], values[has]
    used, at = np.unique(buckets[has], return_inverse=True)
    weights, squares, squares_t = np.zeros(len(used)), np.full(len(used), 1e-8), np.full(GRADES - 1, 1e-8)
    each = np.arange(n)
    for _ in range(steps):
        score = np.bincount(rows, values * weights[at], n)
        # A grade's chance is the difference of two tails. Its logarithm grows with the score by 1 less both.
        tails = np.column_stack([np.ones(n), _sigmoid(score[:, None] - thresholds), np.zeros(n)])
        high, low = tails[each, grades], tails[each, grades + 1]
        gradient = np.bincount(at, values * (1 - high - low)[rows], len(used)) / n - shrink * weights
        squares += gradient ** 2
        weights += rate * gradient / np.sqrt(squares)
        steep = tails * (1 - tails) / np.maximum(high - low, 1e-9)[:, None]
        moved = np.array([(((grades == k) * 1.0 - (grades == k + 1)) * steep[:, k + 1]).mean() for k in range(GRADES - 1)])
        squares_t += moved ** 2
        thresholds = np.sort(thresholds + 0.1 * moved / np.sqrt(squares_t))
    full = np.zeros(BUCKETS)
    full[used] = weights
    return OrdinalModel(full, thresholds)


def grade(quality, toxic):
    """The grade of a rated document, from its ratings for quality and toxicity (null: not rated)."""
    return F.when(toxic == 1, 0).when(quality == 0, 1).when(quality == 1, 2).cast("int")


def fit_quality(docs: DataFrame, ratings: DataFrame, fit_rows: int = FIT_ROWS, id_col: str = "doc_id",
                text_col: str = "text") -> OrdinalModel:
    """Fits the model on up to `fit_rows` documents of `ratings` (id, quality, toxic).

    Rows without an id or a grade aren't used. Without any rated document the model rates every
    text as good.
    """
    chosen = (ratings.select(F.col(id_col).alias("id"), grade(F.col("quality"), F.col("toxic")).alias("grade"))
              .where("id IS NOT NULL AND grade IS NOT NULL").orderBy(F.xxhash64("id"), "id", "grade").limit(fit_rows))

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = _WordFeatures()
        for batch in batches:
            found = [text_features(text or "", known) for text in batch["text"]]
            yield pd.DataFrame({"id": batch["id"], "grade": batch["grade"], "buckets": [b.astype(np.int32).tobytes() for b, _ in found],
                                "counts": [v.astype(np.float32).tobytes() for _, v in found]})

    kind = docs.schema[id_col].dataType.simpleString()
    rows = (docs.selectExpr(f"`{id_col}` id", f"`{text_col}` text").join(F.broadcast(chosen), "id")
            .select("id", "grade", "text")
            .mapInPandas(features, f"id {kind}, grade int, buckets binary, counts binary")
            .toPandas().sort_values(["id", "grade"]))
    if rows.empty:
        return OrdinalModel(np.zeros(BUCKETS), np.full(GRADES - 1, -5.0))
    pairs = [(np.frombuffer(b, np.int32), np.frombuffer(v, np.float32)) for b, v in zip(rows["buckets"], rows["counts"])]
    return fit_ordinal(pairs, rows["grade"].to_numpy())


def rate_documents(docs: DataFrame, model: OrdinalModel, text_col: str = "text") -> DataFrame:
    """`docs` as struct `row`, with expected_grade, p_harmless, p_good and kept.

    Whole texts are rated. Texts that are null or have no words aren't good: their grade is 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # one weight per bucket: 2 MB

    def rate(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = _WordFeatures()
        for batch in texts:
            tails = np.zeros((len(batch), GRADES - 1))
            for i, text in enumerate(batch):
                buckets, values = text_features(text or "", known)
                if len(buckets):
                    tails[i] = shared.value.tails(buckets, values)
            yield pd.DataFrame({"expected_grade": tails.sum(1), "p_harmless": tails[:, 0], "p_good": tails[:, 1]})

    rated = F.pandas_udf(rate, "expected_grade double, p_harmless double, p_good double")
    return (docs.select(F.struct("*").alias("row"), rated(text_col).alias("rated"))
            .select("row", "rated.*", (F.col("rated.p_good") >= MIN_GOOD).alias("kept")))
