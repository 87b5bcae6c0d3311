"""Toxicity by compression distance.

Two zstandard dictionaries are built, one from ordinary and one from toxic text.  A
window is one word between fixed marks (a long word gives several windows); toxic
wording, and new words on the same stems, compress to fewer bytes with the toxic
dictionary.  How many windows of a text save at least 1, 2, ... 6 bytes is turned into a
probability that was calibrated on texts the dictionaries were not built from.

The toxic dictionary repeats the ordinary one and adds the wording that sets toxic texts
apart, so that ordinary words cost the same with both.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.llm.linear import chance, fit_logistic
from airshed.llm.tables import class_sample, stored

LEVEL = 5
ORDINARY_BYTES = 4096
WORD_BYTES, WORD_STEP = 64, 48
#: What surrounds a word: the front lets every window compress, and a match can't begin in the last bytes.
FRONT, BACK = b"~0123456789abcdef# ", b" @{}^$%_+"
SAVED = (1, 2, 3, 4, 5, 6)
SLICE_BYTES = 16 << 20
#: Texts that must hold a toxic stem, and its least log-likelihood ratio (chance alone exceeds that once in 100,000 stems).
LEAST_TEXTS, LEAST_RATIO = 5, 19.5


class Dictionaries:
    """Compressors for ordinary and for toxic text."""

    def __init__(self, ordinary: bytes, toxic: bytes):
        settings = zstandard.ZstdCompressionParameters.from_level(
            LEVEL, dict_size=len(ordinary) + len(toxic), write_content_size=0, write_checksum=0, write_dict_id=0, format=zstandard.FORMAT_ZSTD1_MAGICLESS)
        self.compressors = [zstandard.ZstdCompressor(compression_params=settings, dict_data=zstandard.ZstdCompressionDict(x + FRONT[:-1], dict_type=zstandard.DICT_TYPE_RAWCONTENT))
                            for x in (ordinary, ordinary + toxic)]

    def saved(self, words: list[bytes]) -> np.ndarray:
        """Bytes that the toxic dictionary saves on each word, at the window where it saves most."""
        windows, owner = [], []
        for k, word in enumerate(words):
            for at in range(0, max(1, len(word) - WORD_BYTES + WORD_STEP), WORD_STEP):
                windows.append(FRONT + word[at: at + WORD_BYTES] + BACK)
                owner.append(k)
        out = np.full(len(words), -100)
        if words:
            sizes = np.fromiter(map(len, windows), np.uint64, len(windows))
            segments = np.stack([np.cumsum(sizes) - sizes, sizes], axis=1).astype("<u8").tobytes()
            data = zstandard.BufferWithSegments(b"".join(windows), segments)
            plain, toxic = (np.fromiter(map(len, c.multi_compress_to_buffer(data, threads=1)), np.int64, len(windows)) for c in self.compressors)
            np.maximum.at(out, np.array(owner), plain - toxic)
        return out

    def features(self, texts: pa.Array) -> np.ndarray:
        """Per text: for each number of saved bytes, how many words save as much, as a logarithm and as a share."""
        blank = pc.replace_substring(texts.fill_null("").cast(pa.large_string()), "\n", " ")
        lists = pc.split_pattern(blank, " ")
        pieces = lists.flatten().dictionary_encode()
        saved = self.saved([x.lower().encode() for x in pieces.dictionary.to_numpy(zero_copy_only=False).tolist()])
        first = lists.offsets.to_numpy() - lists.offsets[0].as_py()
        own, words = saved[pieces.indices.to_numpy(zero_copy_only=False)], np.maximum(1, np.diff(first))
        out = []
        for k in SAVED:
            ends = np.concatenate([[0], np.cumsum(own >= k)])
            count = ends[first[1:]] - ends[first[:-1]]
            out += [np.log1p(count), 10 * count / words]
        return np.stack(out, axis=1)


def _slices(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    row = 0
    while row < len(texts):
        to = max(row + 1, int(np.searchsorted(ends, (ends[row - 1] if row else 0) + SLICE_BYTES, "right")))
        yield row, texts.slice(row, to - row)
        row = to


class ToxicityModel:
    def __init__(self, ordinary: bytes, toxic: bytes, weights: np.ndarray):
        self.ordinary, self.toxic, self.weights = ordinary, toxic, weights


def _ordinary_content(samples: list[bytes]) -> bytes:
    """What ordinary texts share most, as far as zstandard can train on so few samples."""
    try:
        return zstandard.train_dictionary(4 * ORDINARY_BYTES, samples).as_bytes()[-ORDINARY_BYTES:]
    except zstandard.ZstdError:
        return b" ".join(samples)[-ORDINARY_BYTES:]


def _longest(stems: dict[str, int]) -> list[str]:
    """One form of each stem, rare ones first: the longest that nearly as many texts hold as its shortest one."""
    kept: dict[str, int] = {}
    for stem in sorted(stems, key=lambda x: (len(x), x)):
        shorter = next((k for k in kept if stem.startswith(k)), None)
        if shorter is None:
            kept[stem] = stems[stem]
        elif stems[stem] >= 0.8 * kept[shorter]:
            kept[stem] = kept.pop(shorter)
    return sorted(kept, key=lambda x: (kept[x], x))


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 3000, label_col: str = "toxic", id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """Learn from about ``sample`` labelled texts of each class (all, where there are fewer).

    Toxic wording is every beginning of a word that significantly more toxic than ordinary
    texts hold, at over ten times the rate (near copies count once); so a rare language or
    topic adds its own.  Two thirds of the texts build the dictionaries, the rest calibrates.
    """
    chosen = class_sample(labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("label in (0, 1)"), "label", sample)
    rows = stored(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
                  .join(F.broadcast(chosen), "id").withColumn("rest", F.pmod(F.xxhash64("id", F.lit("rest")), F.lit(3)) == 0), "toxicity-sample")
    stems = F.expr("array_distinct(flatten(transform(words, w -> transform(sequence(3, greatest(3, least(length(w), 16))), n -> substring(w, 1, n)))))")
    # near copies mostly share the least hash of their words; they count as one text
    parsed = (rows.where("not rest").withColumn("words", F.expr(r"transform(array_remove(array_distinct(split(lower(text), '[^\\p{L}]+')), ''), w -> concat(w, ' '))"))
              .withColumn("copy", F.expr("array_min(transform(words, w -> xxhash64(w)))")))
    sizes = {r[0]: r[1] for r in parsed.groupBy("label").agg(F.count_distinct("copy")).collect()}
    ordinary, toxic = max(1, sizes.get(0, 0)), max(1, sizes.get(1, 0))
    both = (F.col("t") + F.col("o")) / (toxic + ordinary)
    found = (parsed.select("label", "copy", F.explode(stems).alias("stem")).where("length(stem) >= 3").distinct()
             .groupBy("stem").agg(F.sum("label").alias("t"), F.sum(1 - F.col("label")).alias("o"))
             .where((F.col("t") >= LEAST_TEXTS) & (F.col("o") / ordinary < 0.1 * F.col("t") / toxic))
            .where(2 * (F.col("t") * F.log(F.col("t") / both / toxic) + F.col("o") * F.log(F.greatest("o", F.lit(1)) / both / ordinary)) >= LEAST_RATIO).collect())
    wording = _longest({r.stem: r.t for r in found})
    texts = rows.where("label = 0 and not rest").select(F.expr("substring(text, int(pmod(xxhash64(id), greatest(1, length(text) - 400))) + 1, 400)").alias("x")).orderBy("x").collect()
    content = _ordinary_content([r.x.encode() for r in texts if r.x]), b"".join(b" " + x.encode() for x in wording)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Dictionaries(*content)
        for batch in batches:
            for row, texts in _slices(batch.column(1)):
                yield pa.record_batch([batch.column(0).slice(row, len(texts)), pa.array(own.features(texts).tolist(), pa.list_(pa.float64())), batch.column(2).slice(row, len(texts))], ["label", "x", "weight"])

    held = rows.where("rest").select("label", "text", "weight").mapInArrow(features, "label int, x array<double>, weight double").collect()
    width = 2 * len(SAVED)
    return ToxicityModel(*content, fit_logistic(np.array([r.x for r in held]).reshape(-1, width), np.array([r.label for r in held], float), np.array([r.weight for r in held], float)))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, score) of every row: how likely its whole text is toxic, 0 to 1.

    Null and empty texts score like a text without toxic words.  Other columns are ignored.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Dictionaries(model.ordinary, model.toxic)
        for batch in batches:
            for row, texts in _slices(batch.column(1)):
                x = own.features(texts)
                yield pa.record_batch([batch.column(0).slice(row, len(texts)), pa.array(chance(x @ model.weights[:-1] + model.weights[-1]))], ["id", "score"])

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(score, "id long, score double").withColumnRenamed("id", id_col))
