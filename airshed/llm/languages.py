"""Language identification in two steps: first the language family, then the language.

Both steps let linear support vector machines vote, one for each pair of families and
one for each pair of languages within a family, over the mean byte trigram profile
of the whole text.  Close relatives are so told apart by models that saw only them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.llm.linear import chance, fit_hinge, grams, parts
from airshed.llm.tables import class_sample
from airshed.llm.words import text_slices

#: ISO 639-1 codes by family; a language that is not here is a family of its own.
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "fy", "is", "lb", "nl", "nn", "no", "sv", "yi"],
    "romance": ["ca", "es", "fr", "gl", "it", "la", "oc", "pt", "ro"],
    "slavic": ["be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
    "uralic": ["et", "fi", "hu"],
    "turkic": ["az", "kk", "ky", "tr", "tt", "uz"],
    "indo-aryan": ["bn", "gu", "hi", "mr", "ne", "pa", "ur"],
    "semitic": ["am", "ar", "he", "mt"],
}
UNDETERMINED = "und"
_FAMILY = {code: family for family, codes in FAMILIES.items() for code in codes}
#: Digits, marks and controls read as a blank; A-Z as a-z.
_LETTERS = np.array([b + 32 if 65 <= b < 91 else b if 97 <= b < 123 or b > 127 else 32 for b in range(256)], np.uint8)


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each sample text's trigram numbers, as 16-bit numbers, and their shares, as 32-bit ones."""
    for batch in batches:
        for row, data, at in text_slices(batch.column(1)):
            for i, (a, b) in enumerate(parts(at)):
                own, counts = np.unique(grams(_LETTERS[data[a:b]], 3) if b - a > 2 else np.zeros(0, np.uint32), return_counts=True)
                yield pa.record_batch([batch.column(0).slice(row + i, 1), pa.array([own.astype(np.uint16).tobytes()]),
                                       pa.array([(counts / max(1, counts.sum())).astype(np.float32).tobytes()])], ["lang", "grams", "shares"])


class LanguageModel:
    """Pairwise models of families and, within them, of languages."""

    def __init__(self, rows: list[tuple[str, np.ndarray, np.ndarray]]):
        self.languages = sorted({r[0] for r in rows})
        family = {code: _FAMILY.get(code, code) for code in self.languages}
        self.families = sorted(set(family.values()))
        self.members = {f: [x for x in self.languages if family[x] == f] for f in self.families}
        scaled = [(i, v / max(np.float32(1e-12), np.sqrt(v @ v))) for _, i, v in rows]
        norm = np.mean([np.sqrt(v @ v) for _, _, v in rows if len(v)] or [1.0])
        self.models: dict[tuple[str, str], tuple[np.ndarray, float]] = {}
        groups = [(self.families, [family[r[0]] for r in rows])] + [(m, [r[0] for r in rows]) for m in self.members.values()]
        for names, labels in groups:
            for a, b in combinations(names, 2):
                own = [k for k, x in enumerate(labels) if x in (a, b)]
                weights, bias = fit_hinge([scaled[k] for k in own], np.array([1 if labels[k] == a else -1 for k in own]))
                self.models[a, b] = weights / norm, bias

    def margins(self, data: np.ndarray, at: np.ndarray) -> dict[tuple[str, str], np.ndarray]:
        """Of each pairwise model: how far each text lies on the first one's side."""
        out = {pair: np.full(len(at) - 1, bias) for pair, (_, bias) in self.models.items()}
        size = np.maximum(0, np.diff(at) - 2)
        if len(data) > 2:
            own = grams(_LETTERS[data], 3)
            filled = np.flatnonzero(size)
            # each text's trigrams, then the two that reach into the next text
            edges = np.stack([at[filled], at[filled + 1] - 2], axis=1).reshape(-1)
            inside = edges < len(own)
            for pair, (weights, _) in self.models.items():
                sums = np.add.reduceat(weights[own], edges[inside])[::2]
                out[pair][filled] += sums / size[filled]
        return out

    def vote(self, names: list[str], margins: dict) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``names`` wins most of its pairs (ties by total margin), and the winner's weakest chance."""
        n = len(next(iter(margins.values()), []))
        wins, least = np.zeros((len(names), n)), np.ones((len(names), n))
        for (i, a), (j, b) in combinations(enumerate(names), 2):
            m = margins[a, b]
            wins[i] += (m > 0) + 0.01 * np.tanh(m)
            wins[j] += (m <= 0) - 0.01 * np.tanh(m)
            least[i], least[j] = np.minimum(least[i], chance(3 * m)), np.minimum(least[j], chance(-3 * m))
        best = wins.argmax(axis=0)
        return best, least[best, np.arange(n)]

    def predict(self, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Language and score of each text."""
        margins = self.margins(data, at) or {("", ""): np.zeros(len(at) - 1)}
        family, sure = self.vote(self.families, margins)
        names = np.empty(len(at) - 1, object)
        for k, f in enumerate(self.families):
            language, score = self.vote(self.members[f], margins)
            own = family == k
            names[own] = np.array(self.members[f], object)[language[own]]
            sure[own] = np.minimum(sure[own], score[own])
        return names, sure

    def accepts(self, texts: pa.Array) -> np.ndarray:
        """Whether each text has a letter and a language that wins all its pairs."""
        letters = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        if not self.languages:
            return np.zeros(len(texts), bool)
        scores = [self.predict(data, at)[1] for _, data, at in text_slices(texts)]
        return letters & (np.concatenate([np.zeros(0), *scores]) >= 0.5)


def fit_languages(docs: DataFrame, sample: int = 1000, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn from about ``sample`` texts of each language (all, where there are fewer)."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where("lang is not null and text rlike '\\\\p{L}'")
    found = class_sample(rows, "lang", sample).select("lang", "text").mapInArrow(_profiles, "lang string, grams binary, shares binary").collect()
    return LanguageModel([(r.lang, np.frombuffer(r.grams, np.uint16), np.frombuffer(r.shares, np.float32)) for r in found])


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, lang_pred, score) of every row, from its whole text alone.

    ``score`` (0 to 1) is the weakest decision on the way to the language.  Null texts,
    texts without a letter, and all texts when nothing could be learned are ``und`` with
    score 0.  Other columns are ignored.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            letters = batch.column(2).to_numpy(zero_copy_only=False).astype(bool)
            for row, data, at in text_slices(batch.column(1)):
                n = len(at) - 1
                names, score = model.predict(data, at) if model.languages else (np.full(n, UNDETERMINED, object), np.zeros(n))
                known = letters[row: row + n]
                yield pa.record_batch([batch.column(0).slice(row, n), pa.array(np.where(known, names, UNDETERMINED), pa.string()), pa.array(np.where(known, score, 0.0))],
                                      ["id", "lang_pred", "score"])

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)).alias("letters"))
            .mapInArrow(predict, "id long, lang_pred string, score double").withColumnRenamed("id", id_col))
