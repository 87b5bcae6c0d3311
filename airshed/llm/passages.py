"""Passages that documents repeat from earlier ones, found even when some words differ.

Every document gives seeds: runs of ``seed_words`` words that are the least of some
window of ``window`` runs, so that two texts sharing ``seed_words + window - 1``
words in a row share a seed.  Each occurrence of a seed is matched with its first one
(smallest document id), never with all others, so a passage in a million documents
makes a million matches.  Where a document shares seed after seed but no passage with those first
holders, as when each part of it was quoted by another one, its seeds are matched again, with the
holder before it.  The matches of two documents are chained in order, with a
cost for the gaps, through a Fenwick tree.  Along each chain the words of both texts are
aligned, over changed, added and missing words; where they stop agreeing the passage
ends, and a later match of the chain begins another one.  What a document repeats from
one or several earlier ones is then merged into passages.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.llm.tables import stored, stored_alone
from airshed.llm.words import runs_of, text_bytes, text_slices, words_of

GAP_COST = 0.1
#: Most words that may differ at one place of a passage, and how many must agree after it.
MOST_CHANGED, AGREEING = 8, 4
#: Words compared beyond the outer matches of a chain; text that agrees for longer has a match of its own.
MARGIN = 96
#: Shorter parts don't count, as common phrases agree by chance.
LEAST_PART = 16
#: Documents in which the one before a document is looked up; a seed with more holders has several such groups.
HOLDERS = 1024
PASSAGES = "id long, begin long, end long, other long, other_begin long, other_end long"


def _slide(x: np.ndarray, window: int, pick: Callable) -> np.ndarray:
    """For each position, ``pick`` over it and the ``window - 1`` after it; ``x`` is padded by the caller."""
    done = 1
    while done < window:
        step = min(done, window - done)
        x = pick(x[:-step], x[step:])
        done += step
    return x


def _seeds(texts: DataFrame, seed_words: int, window: int) -> DataFrame:
    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        most = np.uint64(2**64 - 1)
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for row, data, at in text_slices(batch.column(1)):
                words, _, first = words_of(data, at)
                if not len(words):
                    continue
                runs = np.full(len(words), most)
                whole = runs_of(words, seed_words)
                runs[: len(whole)] = whole
                for last in first[1:].tolist():
                    runs[max(0, last - seed_words + 1): last] = most
                padded = np.concatenate([np.full(window - 1, most), runs, np.full(window - 1, most)])
                least = _slide(padded, window, np.minimum)
                at_word = np.flatnonzero((_slide(np.where(least == most, 0, least), window, np.maximum) == runs) & (runs != most))
                text = np.searchsorted(first, at_word, "right") - 1
                yield pa.record_batch([pa.array(runs[at_word].view(np.int64)), pa.array(ids[row + text]), pa.array((at_word - first[text]).astype(np.int32))],
                                      ["seed", "id", "pos"])

    return texts.mapInArrow(seeds, "seed long, id long, pos int")


def _coded(texts: DataFrame) -> DataFrame:
    """(id, words): every text as UTF-16, one character a word."""
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, at in text_slices(batch.column(1)):
                words, _, first = words_of(data, at)
                # below the surrogates, so that every code is a character
                codes = (words % np.uint64(0xD7FF) + np.uint64(1)).astype("<u2").tobytes()
                yield pa.record_batch([batch.column(0).slice(row, len(at) - 1), pa.array([codes[2 * a: 2 * b] for a, b in zip(first[:-1].tolist(), first[1:].tolist())], pa.binary())],
                                      ["id", "words"])

    return texts.mapInArrow(code, "id long, words binary")


_STEPS = sorted(((x, y) for x in range(MOST_CHANGED + 1) for y in range(MOST_CHANGED + 1) if x or y), key=lambda s: (max(s), abs(s[0] - s[1])))


def _reach(a: str, b: str, i: int, j: int) -> tuple[int, int]:
    """Where ``a`` from ``i`` and ``b`` from ``j`` on stop agreeing, apart from words changed, added or missing."""
    while True:
        while a[i: i + 64] == b[j: j + 64] and i + 64 <= len(a) and j + 64 <= len(b):
            i, j = i + 64, j + 64
        while i < len(a) and j < len(b) and a[i] == b[j]:
            i, j = i + 1, j + 1
        for x, y in _STEPS:
            if j + y + AGREEING <= len(b) and a.startswith(b[j + y: j + y + AGREEING], i + x):
                i, j = i + x, j + y
                break
        else:
            return i, j


def align(a: str, b: str, matches: list[tuple[int, int]]) -> list[tuple[int, int, int, int]]:
    """Stretches (begin and end in ``a``, then in ``b``) where the texts agree around ``matches``, which ascend in both."""
    out, end, other_end = [], 0, 0
    for p, q in matches:
        if p < end or q < other_end:
            continue
        left, other_left = _reach(a[end: p][::-1], b[other_end: q][::-1], 0, 0)
        end, other_end = _reach(a, b, p, q)
        out.append((p - left, end, q - other_left, other_end))
    return out


def chain(own: list[int], other: list[int], seed_words: int) -> list[list[int]]:
    """Split matches into chains that ascend in both texts: the indexes of each, best first.

    ``own`` ascends.  A match adds the words of its seed and pays for the words skipped
    since its predecessor in either text.  That cost splits into a part of each end, so
    the best predecessor is a prefix maximum in a Fenwick tree over ``other``.
    """
    rank = {p: i + 1 for i, p in enumerate(sorted(set(other)))}
    tree: list[tuple[float, int]] = [(-1e18, -1)] * (len(rank) + 1)
    score, previous = [0.0] * len(own), [-1] * len(own)
    waiting: list[int] = []
    for i, (p, q) in enumerate(zip(own, other)):
        if waiting and own[waiting[0]] < p:
            for j in waiting:
                value, k = (score[j] + GAP_COST * (own[j] + other[j]), j), rank[other[j]]
                while k < len(tree):
                    if tree[k] < value:
                        tree[k] = value
                    k += k & -k
            waiting = []
        best, k = (-1e18, -1), rank[q] - 1
        while k:
            if tree[k] > best:
                best = tree[k]
            k -= k & -k
        gained = best[0] - GAP_COST * (p + q)
        if gained > 0:
            score[i], previous[i] = seed_words + gained, best[1]
        else:
            score[i] = seed_words
        waiting.append(i)
    used, out = [False] * len(own), []
    for i in sorted(range(len(own)), key=lambda i: -score[i]):
        if not used[i]:
            links = [i]
            used[i] = True
            while (j := previous[links[-1]]) >= 0 and not used[j]:
                links.append(j)
                used[j] = True
            out.append(links[::-1])
    return out


def _chained(matches: DataFrame, seed_words: int) -> DataFrame:
    """(id, other, own_at, other_at): chains of the places that a document shares with one earlier document."""
    def chains(rows: list[tuple]) -> Iterator[tuple]:
        own, other = [r[2] for r in rows], [r[3] for r in rows]
        for links in chain(own, other, seed_words):
            yield (*rows[0][:2], [own[i] for i in links], [other[i] for i in links])

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        kinds = pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32())
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], ["id", "other", "own_at", "other_at"])

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group: list[tuple] = []
        for batch in batches:
            out: list[tuple] = []
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if group and group[-1][:2] != row[:2]:
                    out += chains(group)
                    group = []
                group.append(row)
            if out:
                yield batch_of(out)
        if group:
            yield batch_of(list(chains(group)))

    return (matches.repartition("id", "other").sortWithinPartitions("id", "other", "pos", "first_pos")
            .select("id", "other", "pos", "first_pos").mapInArrow(walk, "id long, other long, own_at array<int>, other_at array<int>"))


def _aligned(chains: DataFrame, coded: DataFrame, seed_words: int) -> DataFrame:
    """Passages (begin and end in words) along the chains, from the words of both documents."""
    def part(at: str) -> F.Column:
        return F.expr(f"substring(words, 2 * greatest(0, {at}[0] - {MARGIN}) + 1, 2 * (element_at({at}, -1) - greatest(0, {at}[0] - {MARGIN}) + {seed_words + MARGIN}))")

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for id_, other, own_at, other_at, own, source in zip(*(c.to_pylist() for c in batch.columns)):
                p, q = max(0, own_at[0] - MARGIN), max(0, other_at[0] - MARGIN)
                for a, b, c, d in align(own.decode("utf-16-le"), source.decode("utf-16-le"), [(x - p, y - q) for x, y in zip(own_at, other_at)]):
                    if b - a >= LEAST_PART:
                        out.append((id_, a + p, b + p, other, c + q, d + q))
            if out:
                yield _batch(out)

    return (chains.join(coded, "id").withColumn("own", part("own_at")).drop("words")
            .join(coded.withColumnRenamed("id", "other"), "other").withColumn("source", part("other_at"))
            .select("id", "other", "own_at", "other_at", "own", "source").mapInArrow(walk, PASSAGES))


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows)], ["id", "begin", "end", "other", "other_begin", "other_end"])


def repeated_passages(docs: DataFrame, min_words: int = 40, seed_words: int = 6, window: int = 8,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per passage of at least ``min_words`` words that a document repeats from earlier ones.

    Columns: the document's id; ``begin_word`` and ``end_word`` (exclusive, counted from
    0) of the passage; ``source_id``, the earlier document that holds most of it, with
    ``source_begin_word`` and ``source_end_word`` of that share.  "Earlier" means a
    smaller id; repeats inside one document don't count.  Passages of one document don't
    overlap.  Null, empty and short texts have none.  Ids must be unique whole numbers;
    other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    found = stored_alone(docs.sparkSession, lambda: _passages(texts, min_words, seed_words, window), "passages")
    return found.select(F.col("id").alias(id_col), F.col("begin").alias("begin_word"), F.col("end").alias("end_word"), F.col("other").alias("source_id"),
                        F.col("other_begin").alias("source_begin_word"), F.col("other_end").alias("source_end_word"))


def _passages(texts: DataFrame, min_words: int, seed_words: int, window: int) -> DataFrame:
    seeds = stored(_seeds(texts, seed_words, window), "passage-seeds")
    # Spark splits a hot seed only in joins with a table that is read, not with an aggregate
    first = stored(seeds.groupBy("seed").agg(F.min("id").alias("other"), F.max("id").alias("last"), F.count(F.lit(1)).alias("holders"))
                   .where("other < last").select("seed", "other", "holders"), "first-holders")
    shared = stored(seeds.join(first, "seed"), "shared-seeds")
    # one place for a seed that its first document holds several times
    places = stored(shared.where("id = other").groupBy("seed").agg(F.min("pos").alias("first_pos")), "first-places")
    coded = _coded(texts)
    parts = stored(_aligned(_chained(shared.where("id > other").join(places, "seed"), seed_words), coded, seed_words), "passage-parts")
    again = _aligned(_chained(_earlier_holders(shared, _unexplained(shared, parts, min_words, seed_words + window)), seed_words), coded, seed_words)
    return _merged(parts.union(again), min_words)


def _unexplained(shared: DataFrame, parts: DataFrame, min_words: int, most_apart: int) -> DataFrame:
    """(id, begin, end): stretches of ``min_words`` words or more full of shared seeds of which ``parts`` leave as many words out."""
    own = Window.partitionBy("id").orderBy("pos")
    runs = (shared.where("id > other").select("id", "pos").withColumn("new", (F.col("pos") - F.lag("pos", 1, -1_000_000).over(own) > most_apart).cast("int"))
            .withColumn("run", F.sum("new").over(own)).groupBy("id", "run").agg(F.min("pos").alias("begin"), F.max("pos").alias("end")).where(F.col("end") - F.col("begin") >= min_words - most_apart))
    # parts of a document may overlap, so each word counts by the part that reaches it first
    reach = Window.partitionBy("id").orderBy("begin", "end").rowsBetween(Window.unboundedPreceding, -1)
    known = parts.select("id", F.greatest("begin", F.coalesce(F.max("end").over(reach), F.lit(0))).alias("from"), F.col("end").alias("to")).where("from < to")
    covered = F.greatest(F.lit(0), F.least("end", "to") - F.greatest("begin", "from"))
    return (runs.join(known, "id", "left").groupBy("id", "begin", "end").agg(F.coalesce(F.sum(covered), F.lit(0)).alias("covered"))
            .where(F.col("end") - F.col("begin") - F.col("covered") >= min_words - most_apart).select("id", "begin", "end"))


def _earlier_holders(shared: DataFrame, stretches: DataFrame) -> DataFrame:
    """(id, other, pos, first_pos): the seeds within ``stretches``, each with the last document before that holds it too.

    The holders of a very common seed are dealt to groups, and the one before is looked up within a group.
    """
    group = F.pmod(F.xxhash64("id"), F.ceil(F.col("holders") / HOLDERS))
    # the largest smaller id, at its first place; one pass over all shared seeds, however many holders the wanted ones have
    earlier = Window.partitionBy("seed", group).orderBy("id").rangeBetween(Window.unboundedPreceding, -1)
    before = shared.select("id", "pos", F.max(F.struct("id", (-F.col("pos")).alias("back"))).over(earlier).alias("before")).where("before IS NOT NULL")
    return (before.join(stored(stretches, "unexplained-stretches"), "id").where("pos BETWEEN begin AND end")
            .select("id", F.col("before.id").alias("other"), "pos", (-F.col("before.back")).alias("first_pos")))


def _merged(found: DataFrame, min_words: int) -> DataFrame:
    """Join touching passages of a document; keep the long ones with the source of their largest part."""
    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now: tuple | None = None
        for batch in batches:
            out = []
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if now and row[0] == now[0] and row[1] <= now[2]:
                    part = row if row[2] - row[1] > now[6] else (*now[:6],)
                    now = (now[0], now[1], max(now[2], row[2]), *part[3:6], max(now[6], row[2] - row[1]))
                else:
                    if now and now[2] - now[1] >= min_words:
                        out.append(now[:6])
                    now = (*row, row[2] - row[1])
            if out:
                yield _batch(out)
        if now and now[2] - now[1] >= min_words:
            yield _batch([now[:6]])

    return found.repartition("id").sortWithinPartitions("id", "begin", "end", "other").mapInArrow(walk, PASSAGES)


def without_passages(docs: DataFrame, passages: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the given passages cut out of their texts; the first document to hold one keeps it.

    The cut runs from the passage's first word to the word after it.  A text that held
    nothing else becomes empty.  Rows, columns and null texts stay.
    """
    spans = passages.groupBy(F.col(id_col).alias("_id")).agg(F.sort_array(F.collect_list(F.struct("begin_word", "end_word"))).alias("_spans"))
    joined = docs.join(spans, F.col(id_col) == F.col("_id"), "left").drop("_id")

    @F.pandas_udf("string")
    def cut(texts, spans):
        import pandas as pd
        out = []
        for text, own in zip(texts, spans):
            data, at = text_bytes(pa.array([text], pa.string()))
            _, begin, _ = words_of(data, at)
            begin = [*begin.tolist(), len(data)]
            raw, to, kept = data.tobytes(), 0, []
            for span in own:
                kept.append(raw[to: begin[span["begin_word"]]])
                to = begin[min(span["end_word"], len(begin) - 1)]
            out.append(b"".join([*kept, raw[to:]]).decode())
        return pd.Series(out)

    changed = joined.where(F.col("_spans").isNotNull()).withColumn(text_col, cut(text_col, "_spans"))
    return changed.union(joined.where(F.col("_spans").isNull())).drop("_spans")
