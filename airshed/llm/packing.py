"""Packing tokenized documents into fixed-length training sequences with little padding.

Texts longer than a sequence are cut into full sequences and a rest; short texts are joined
to bundles of up to a quarter sequence.  The rests and bundles are a
cutting-stock problem: their lengths form a histogram of at most ``capacity / GRAIN``
classes, however many documents there are.  A linear program over patterns (how many
pieces of each class share a sequence) is solved by column generation, where a
knapsack programme finds the pattern that the current prices favour most.  Whole
uses of each pattern are then dealt to the pieces by their rank within a class; what
rounding leaves over, a few pieces per pattern, is packed by best fit.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.llm.bpe import encoded_slices
from airshed.llm.tables import stored

#: Tokens by which classes of length differ; a piece wastes less than that.
GRAIN = 16
PIECES = "id long, start long, length long, ids_crc32 long, doc_tokens long, part int, class int, nth long"


def _best_pattern(prices: np.ndarray, sizes: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """Most valuable multiset of classes that fits: an unbounded knapsack, solved for every smaller room first."""
    best, choice = np.zeros(room + 1), np.full(room + 1, -1)
    fitting = np.searchsorted(sizes, np.arange(room + 1), "right")
    for r in range(int(sizes[0]), room + 1):
        k = fitting[r]
        values = best[r - sizes[:k]] + prices[:k]
        c = int(values.argmax())
        if values[c] > best[r - 1]:
            best[r], choice[r] = values[c], c
        else:
            best[r] = best[r - 1]
    pattern, r = np.zeros(len(sizes)), room
    while r > 0:
        if choice[r] < 0:
            r -= 1
        else:
            pattern[choice[r]] += 1
            r -= int(sizes[choice[r]])
    return float(best[room]), pattern


def cutting_stock(sizes: np.ndarray, demand: np.ndarray, room: int, gap: float = 1e-3) -> list[tuple[np.ndarray, int]]:
    """Patterns and how often to use each, so that every piece is placed.

    ``sizes`` ascend.  The simplex method runs until no pattern is worth more than
    ``1 + gap`` sequences, so the programme's value is within ``gap`` of the optimum.
    """
    m = len(sizes)
    if not m:
        return []
    columns = np.diag((room // sizes).astype(float))
    inverse = np.diag(1 / np.diag(columns))
    use = inverse @ demand
    while True:
        value, pattern = _best_pattern(np.maximum(inverse.sum(axis=0), 0), sizes, room)
        if value <= 1 + gap:
            break
        step = inverse @ pattern
        able = step > 1e-9
        ratio = np.where(able, use / np.where(able, step, 1), np.inf)
        out = int(ratio.argmin())
        use -= ratio[out] * step
        use[out] = ratio[out]
        row = inverse[out] / step[out]
        inverse -= np.outer(step, row)
        inverse[out] = row
        columns[:, out] = pattern
    left, plan = demand.astype(np.int64).copy(), []
    for i in np.argsort(-use):
        pattern = columns[:, i].astype(np.int64)
        used = pattern > 0
        times = min(int(use[i] + 1e-6), int((left[used] // pattern[used]).min()))
        if times > 0:
            plan.append((pattern, times))
            left -= times * pattern
    return plan + _best_fit(sizes, left, room)


def _best_fit(sizes: np.ndarray, left: np.ndarray, room: int) -> list[tuple[np.ndarray, int]]:
    """Pack the pieces left over, largest first, each into the fullest sequence that has room."""
    by_room: list[list[np.ndarray]] = [[] for _ in range(room + 1)]
    for c in range(len(sizes) - 1, -1, -1):
        size = int(sizes[c])
        for _ in range(int(left[c])):
            free = next((r for r in range(size, room) if by_room[r]), room)
            pattern = by_room[free].pop() if free < room else np.zeros(len(sizes), np.int64)
            pattern[c] += 1
            by_room[free - size].append(pattern)
    return [(pattern, 1) for patterns in by_room for pattern in patterns]


def _pieces(docs: DataFrame, path: str, capacity: int, end_id: int) -> DataFrame:
    """Each document's ids, closed by ``end_id``, in pieces of at most ``capacity``; numbered within task and class.

    Short pieces are first joined to bundles, which share a number and so a sequence.
    """
    # bundles of several sizes, so that small ones fill what large ones leave
    short, limits = capacity // 32, [capacity // 4, capacity // 8, capacity // 16, capacity // 32]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        seen = np.zeros(capacity // GRAIN + 2, np.int64)
        bundle, held, closed = [], 0, 0

        def placed(pieces: list[tuple], length: int) -> list[tuple]:
            kind = -(-length // GRAIN)
            seen[kind] += 1
            return [(*p, part, kind, int(seen[kind]) - 1) for p in pieces]

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 5 + [pa.int32()] * 2 + [pa.int64()])],
                                   ["id", "start", "length", "ids_crc32", "doc_tokens", "part", "class", "nth"])

        for batch in batches:
            doc_ids = batch.column(0).to_pylist()
            for row, found in encoded_slices(batch.column(1), path):
                for text, ids, at in found.ids_of_texts():
                    rows = []
                    raw, end = ids.astype("<u4"), np.array([end_id], "<u4").tobytes()
                    for i, (a, b) in enumerate(zip(at[:-1].tolist(), at[1:].tolist())):
                        own, total = raw[a:b].tobytes() + end, b - a + 1
                        for start in range(0, total, capacity):
                            length = min(capacity, total - start)
                            piece = (doc_ids[row + text + i], start, length, crc32(own[4 * start: 4 * (start + length)]), total)
                            if length > short:
                                rows += placed([piece], length)
                                continue
                            if held + length > limits[closed % 4]:
                                if bundle:
                                    rows += placed(bundle, held)
                                bundle, held, closed = [], 0, closed + 1
                            bundle.append(piece)
                            held += length
                    if rows:
                        yield batch_of(rows)
        if bundle:
            yield batch_of(placed(bundle, held))

    return docs.mapInArrow(cut, PIECES)


def _slots(plan: list[tuple[np.ndarray, int]], sizes: np.ndarray, single: int, kind: int) -> dict[str, np.ndarray]:
    """For each class, which sequences take its pieces by rank: ``each`` pieces a sequence from ``sequence`` on."""
    rows, sequence, taken = [], 0, dict.fromkeys(sizes.tolist(), 0)
    for pattern, times in plan:
        for c in np.flatnonzero(pattern).tolist():
            size, each = int(sizes[c]), int(pattern[c])
            rows.append((size, taken[size], each, sequence))
            taken[size] += each * times
        sequence += times
    if single:
        rows.append((kind, 0, 1, sequence))
    rows.sort()
    return dict(zip(("class", "rank", "each", "sequence"), np.array(rows, np.int64).reshape(-1, 4).T))


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 2,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every document's token ids, followed by ``end_id``, in sequences of at most ``capacity`` ids.

    One row per piece: the document's id, ``start`` and ``length`` of the piece in its
    ids, ``ids_crc32`` of the piece (little-endian 32-bit ids), ``doc_tokens``,
    ``sequence_id`` and ``offset`` there; a sequence has no gaps.  Only documents longer
    than ``capacity`` are cut.  A null or empty text is just its end id.  An empty table
    gives no rows.  ``packed_sequences`` lays out the ids themselves.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    pieces = stored(_pieces(texts, tokenizer, capacity, end_id), "pieces")
    counts = pieces.groupBy("part", "class").agg((F.max("nth") + 1).alias("n"))
    histogram = {r["class"]: r.n for r in counts.groupBy("class").agg(F.sum("n").alias("n")).collect()}
    room = capacity // GRAIN
    single = sum(n for kind, n in histogram.items() if kind >= room)
    sizes = np.array(sorted(k for k in histogram if k < room), np.int64)
    plan = cutting_stock(sizes, np.array([histogram[k] for k in sizes.tolist()], float), room)
    slots = _slots(plan, sizes, single, room)
    keys = slots["class"] << 44 | slots["rank"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kind, rank = np.minimum(batch.column(5).to_numpy(), room).astype(np.int64), batch.column(6).to_numpy()
            at = np.searchsorted(keys, kind << 44 | rank, "right") - 1
            sequence = slots["sequence"][at] + (rank - slots["rank"][at]) // slots["each"][at]
            yield pa.record_batch([*batch.columns[:5], pa.array(sequence)], ["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id"])

    before = Window.partitionBy("class").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.withColumn("first", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n")
    own = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "id", "start").rowsBetween(Window.unboundedPreceding, -1)
    return (pieces.join(firsts, ["part", "class"])
            .select("id", "start", "length", "ids_crc32", "doc_tokens", "class", (F.col("first") + F.col("nth")).alias("rank"))
            .mapInArrow(place, "id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long")
            .withColumn("offset", F.coalesce(F.sum("length").over(own), F.lit(0))).withColumnRenamed("id", id_col))


def packed_sequences(docs: DataFrame, placed: DataFrame, tokenizer: str, end_id: int = 2,
                     id_col: str = "doc_id", text_col: str = "text", owner_col: str | None = None) -> DataFrame:
    """(sequence_id, ids array<int>, documents array<long>): the sequences that ``pack_documents`` laid out.

    ``documents`` names the owner of each piece, in order, by ``owner_col`` (``id_col``
    unless given); only ``id_col`` must be unique.  Padding is left to the
    loader, which knows the id it wants.
    """
    from airshed.llm.bpe import token_ids

    ids = token_ids(docs, tokenizer, id_col, text_col).select(F.col(id_col).alias("_id"), F.concat("ids", F.array(F.lit(end_id))).alias("_ids"))
    owners = docs.select(F.col(id_col).alias("_row"), F.col(owner_col or id_col).cast("long").alias("_owner"))
    pieces = placed.join(owners, F.col(id_col) == F.col("_row")).join(ids, F.col(id_col) == F.col("_id")).select(
        "sequence_id", F.struct("offset", F.col("_owner").alias("owner"), F.expr("slice(_ids, int(start + 1), int(length))").alias("ids")).alias("piece"))
    return (pieces.groupBy("sequence_id").agg(F.sort_array(F.collect_list("piece")).alias("own"))
            .select("sequence_id", F.flatten("own.ids").alias("ids"), F.col("own.owner").alias("documents")))
