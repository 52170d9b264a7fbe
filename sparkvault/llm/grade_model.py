"""Document quality by ordinal regression on graded ratings.

Ratings are ordered grades 0, 1, 2, ... A cumulative-link model shares one weight vector over hashed
text features between all grades and separates them by ordered thresholds:

    P(grade > k) = sigmoid(score - threshold[k]),   threshold[0] < threshold[1] < ...

It yields an expected grade, for ranking, and the probability of reaching a grade, for selection.
"""

from __future__ import annotations

import re
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkvault.llm.frames import column, free_name

#: Hashed features; the weights take 1 MB.
BUCKETS = 2**18
#: Rated documents that a model is fitted on at most, chosen by the hash of their key.
MOST_RATED = 10_000
TOKEN = re.compile(rb"[A-Za-z0-9\x80-\xff]+|[^\sA-Za-z0-9\x80-\xff]+")


def features(text: str | None) -> np.ndarray:
    """Hashed features of a whole text: its different words and runs of symbols, and how large the
    shares of different words and of capitals are, in fifths."""
    data = (text or "").encode()
    tokens = TOKEN.findall(data.lower())
    found = set(tokens)
    capitals = len(data) - len(data.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    shape = (b" varied %d" % (5 * len(found) // (len(tokens) or 1)), b" capitals %d" % (5 * capitals // (len(data) or 1)))
    marks = np.fromiter(map(crc32, (*found, *shape)), dtype=np.uint32)
    return np.unique(marks % BUCKETS).astype(np.int32)


class GradeModel(NamedTuple):
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, texts) -> np.ndarray:
        """P(grade > k) for each text and each k below the highest grade."""
        scores = np.array([self.weights[features(t)].sum(dtype=np.float64) for t in texts])
        return sigmoid(scores[:, None] - self.thresholds)


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit(marks: list[np.ndarray], grades: np.ndarray, rounds: int = 300, rate: float = 1.0, decay: float = 1e-4,
        doubt: float = 3.0) -> GradeModel:
    """Maximum likelihood by gradient ascent.

    Each feature counts by how unevenly it occurs in texts of the top grade and in others (the log
    ratio of its smoothed rates), so that a few telling words outweigh many common ones. `doubt` is
    the number of unseen neutral occurrences that rare features start from."""
    top = max(1, int(grades.max(initial=0)))
    row = np.repeat(np.arange(len(marks)), list(map(len, marks)))
    mark = np.concatenate([np.zeros(0, np.int32), *marks])
    lower = grades < top
    share = min(max(lower.mean() if len(grades) else 0.5, 1e-3), 1 - 1e-3)
    inside = np.bincount(mark, lower[row], BUCKETS)
    outside = np.bincount(mark, minlength=BUCKETS) - inside
    tell = np.log(outside / (1 - share) + doubt) - np.log(inside / share + doubt)
    value = tell[mark]
    weights, thresholds, pace = np.zeros(BUCKETS), np.zeros(top), np.full(top, 1e-8)
    for k in range(top):  # thresholds that fit without any feature
        reached = min(max((grades > k).mean() if len(grades) else 0.5, 1e-3), 1 - 1e-3)
        thresholds[k] = np.log(1 / reached - 1) + 1e-3 * k
    for _ in range(rounds if len(marks) else 0):
        score = np.bincount(row, weights[mark] * value, len(marks))
        bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
        above, below = (sigmoid(bounds[grades + i] - score) for i in (1, 0))
        likely = np.maximum(above - below, 1e-9)
        slope = np.bincount(mark, (above + below - 1)[row] * value, BUCKETS) / len(marks)
        weights += rate * (slope - decay * weights)
        push = np.array([
            (above * (1 - above) / likely)[grades == k].sum() - (below * (1 - below) / likely)[grades == k + 1].sum()
            for k in range(top)
        ]) / len(marks)
        pace += push**2
        thresholds = np.maximum.accumulate(thresholds + 0.3 * push / np.sqrt(pace) + 1e-6 * np.arange(top))
    return GradeModel((weights * tell).astype(np.float32), thresholds)


def fit_grades(docs: DataFrame, ratings: DataFrame, key: str = "doc_id", text: str = "text", grade: str = "grade",
               most: int = MOST_RATED) -> GradeModel:
    """Fit a model on rated documents. `ratings` holds (key, grade); the lowest grade counts where a
    key is rated twice, and null keys or grades are left out. At most `most` ratings are used, those
    whose keys have the smallest hashes, so the sample is the same on every run. Each counts once: where
    documents share a key, the smallest text stands for it. Without ratings the model gives every text
    the same grade."""
    rated = ratings.select(column(ratings, key).alias("key"), column(ratings, grade).cast("int").alias("grade"))
    rated = rated.dropna().groupBy("key").agg(F.min("grade").alias("grade"))
    sample = rated.orderBy(F.xxhash64("key"), "key").limit(most)
    texts = docs.select(column(docs, key).alias("key"), column(docs, text).cast("string").alias("text"))
    # The sample is bounded by `most` rows of two numbers.
    joined = texts.join(F.broadcast(sample), "key").groupBy("key").agg(F.min("text").alias("text"), F.first("grade").alias("grade"))

    def each(batches):
        for batch in batches:
            yield pd.DataFrame({"grade": batch["grade"], "marks": [features(t).tobytes() for t in batch["text"]]})

    got = joined.select("text", "grade").mapInPandas(each, "grade int, marks binary").toPandas().sort_values(["grade", "marks"])
    return fit([np.frombuffer(m, dtype=np.int32) for m in got["marks"]], got["grade"].to_numpy(dtype=np.int64))


def graded(text: Column, model: GradeModel) -> Column:
    """A struct per text: `expected_grade`, and `reaches_top`, the probability of the highest grade."""
    @F.pandas_udf("expected_grade double, reaches_top double")
    def grade(texts: pd.Series) -> pd.DataFrame:
        tails = model.tails(texts)
        return pd.DataFrame({"expected_grade": tails.sum(axis=1), "reaches_top": tails[:, -1]})

    return grade(text.cast("string"))


def grade_documents(docs: DataFrame, model: GradeModel, text: str = "text", least: float = 0.7) -> DataFrame:
    """`docs` with the columns `expected_grade`, `reaches_top` and `selected`: whether the highest
    grade is reached with a probability of `least` or more.

    Input columns stay as they are: where one has such a name, the new column's name ends in `_`.
    Null and empty texts are graded alike, by the two shape features alone. All rows stay, repeated
    rows and null keys included; an empty table gives an empty result."""
    grade = free_name(docs, "grade")
    judged = docs.withColumn(grade, graded(column(docs, text), model))
    top = judged[grade]["reaches_top"]
    return judged.select(*(column(judged, c) for c in docs.columns), *(value.alias(free_name(docs, name)) for name, value in (
        ("expected_grade", judged[grade]["expected_grade"]), ("reaches_top", top), ("selected", top >= least))))
