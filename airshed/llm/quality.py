"""Quality scores of whole texts by a naive Bayes support vector machine.

A text's features are indicators of the byte n-grams that occur in it, each scaled by
the log ratio of how often the n-gram occurs in the two classes (Wang and Manning,
2012).  A linear model with hinge loss is then fitted by dual coordinate descent, and
its margins are turned into probabilities on texts that it did not learn from.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.llm.linear import FEATURES, chance, fit_hinge, fit_logistic, grams, parts
from airshed.llm.tables import class_sample
from airshed.llm.words import text_slices

WIDTHS = (1, 2, 3, 4)


def _present(data: np.ndarray, at: np.ndarray) -> Iterator[np.ndarray]:
    """Numbers of the n-grams that occur in each text."""
    own = [grams(data, w) if len(data) >= w else np.zeros(0, np.uint32) for w in WIDTHS]
    for a, b in parts(at):
        seen = np.zeros(FEATURES, bool)
        for w, g in zip(WIDTHS, own):
            seen[g[a: max(a, b - w + 1)]] = True
        yield np.flatnonzero(seen)


class QualityModel:
    """Scaled n-gram weights and the calibration of their margins."""

    def __init__(self, rows: list[tuple[int, np.ndarray, float]]):
        labels, stands_for = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
        self.prior = float(np.average(labels, weights=stands_for)) if len(rows) else 0.5
        self.ratio = self.weights = None
        if len(set(labels.tolist())) < 2:
            return
        fit = [k for k in range(len(rows)) if k % 5]
        rest = [k for k in range(len(rows)) if not k % 5]
        if len(set(labels[fit].tolist())) < 2 or len(set(labels[rest].tolist())) < 2:
            fit = rest = range(len(rows))
        counts = np.ones((2, FEATURES))
        for k in fit:
            counts[labels[k], rows[k][1]] += 1
        counts /= counts.sum(axis=1, keepdims=True)
        self.ratio = np.log(counts[1] / counts[0])
        self.squares = self.ratio ** 2
        scaled = [(rows[k][1], (self.ratio[rows[k][1]] / self._norm(rows[k][1])).astype(np.float32)) for k in fit]
        weights, self.bias = fit_hinge(scaled, np.where(labels[fit] == 1, 1, -1))
        self.weights = weights * self.ratio
        self.scale = fit_logistic(np.array([[self.margin(rows[k][1])] for k in rest]), labels[rest], stands_for[rest])

    def _norm(self, own: np.ndarray) -> float:
        return max(1e-9, float(np.sqrt(self.squares[own].sum())))

    def margin(self, own: np.ndarray) -> float:
        return float(self.weights[own].sum()) / self._norm(own) + self.bias

    def score(self, own: np.ndarray) -> float:
        """How likely a text with these n-grams has label 1."""
        return self.prior if self.weights is None or not len(own) else float(chance(self.scale[0] * self.margin(own) + self.scale[1]))

    def scores(self, texts: pa.Array) -> np.ndarray:
        """How likely each text has label 1."""
        return np.array([self.score(own) for _, data, at in text_slices(texts) for own in _present(data, at)], float)


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = 4000, label_col: str = "quality", id_col: str = "doc_id", text_col: str = "text") -> QualityModel:
    """Learn from about ``sample`` labelled texts of each class (all, where there are fewer).

    ``labels`` has ``id_col`` and ``label_col`` (0 or 1; null rows are left out).  With
    fewer than two classes every score is the share of label 1.
    """
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, at in text_slices(batch.column(1)):
                own = [x.astype("<u2").tobytes() for x in _present(data, at)]
                yield pa.record_batch([batch.column(0).slice(row, len(own)), pa.array(own, pa.binary()), batch.column(2).slice(row, len(own))], ["label", "grams", "weight"])

    chosen = class_sample(labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("label in (0, 1)"), "label", sample)
    found = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null").join(F.broadcast(chosen), "id")
             .select("label", "text", "weight").mapInArrow(features, "label int, grams binary, weight double").collect())
    rows = sorted((bytes(r.grams), r.label, r.weight) for r in found)
    order = np.random.default_rng(0).permutation(len(rows)).tolist()
    return QualityModel([(rows[k][1], np.frombuffer(rows[k][0], "<u2"), rows[k][2]) for k in order])


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, score) of every row: how likely its whole text is of quality, 0 to 1.

    Null and empty texts get the share of label 1 among the labels.  Other columns are
    ignored.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch.column(0), pa.array(model.scores(batch.column(1)))], ["id", "score"])

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(score, "id long, score double").withColumnRenamed("id", id_col))
