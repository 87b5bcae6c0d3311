"""Groups of documents whose sets of word runs overlap: a size-aware similarity join.

Two sets that overlap enough must share an element among their rarest ones, and two
elements when one more is taken (the prefix principle).  Small sets are joined on
the pairs of their rarest elements, which hardly ever meet by chance; large sets,
which have too many pairs, are found in inverted lists of single elements.  The
boundary between small and large is the size up to which pairs cost less than
scanning the lists.  Large sets are listed under a twentieth more of their elements than
needed, and must then share that many with others, which a quotation in common doesn't
do.  Candidates are then compared exactly.

Equal sets are one set from the start.  Within a list, every set is first compared
with one pivot; what that links needs no further comparison, so a list of copies
costs as many comparisons as it has members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.llm.tables import connected_components, stored, stored_alone
from airshed.llm.words import text_slices, word_sets

BUCKET_BITS = 18
COUNTS_PER_ROW = 4096
#: What comparing two sets costs, in entries of a list.
COMPARISON = 8


def _bucket_counts(texts: DataFrame, width: int) -> np.ndarray:
    """How many sets hold an element of each of 2**18 hash buckets: a megabyte, whatever the corpus."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in batches:
            for _, data, at in text_slices(batch.column(0)):
                sets = list(word_sets(data, at, width))
                counts += np.bincount((np.concatenate(sets) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), minlength=len(counts))
        if counts.any():
            rows = counts.reshape(-1, COUNTS_PER_ROW)
            yield pa.record_batch([pa.array(range(len(rows)), pa.int32()), pa.array([x.tobytes() for x in rows], pa.binary())], ["part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts, np.int64)
        if sums:
            yield pa.record_batch([pa.array(list(sums), pa.int32()), pa.array([x.tobytes() for x in sums.values()], pa.binary())], ["part", "counts"])

    schema = "part int, counts binary"
    out = np.zeros((1 << BUCKET_BITS) // COUNTS_PER_ROW * COUNTS_PER_ROW, np.int64).reshape(-1, COUNTS_PER_ROW)
    for row in texts.select("text").mapInArrow(count, schema).repartition("part").mapInArrow(add, schema).collect():
        out[row.part] = np.frombuffer(row.counts, np.int64)
    return out.reshape(-1)


def _needed(size, percent: int):
    """Least number of elements that a set shares with any set similar to it."""
    return -(-size * percent // 100)


def _spare(size):
    """How many elements beyond the first a large set is listed under, and must share."""
    return size // 20


def _sketches(texts: DataFrame, width: int, percent: int, rarity: Broadcast) -> DataFrame:
    """Per document: set size, a 128-bit fingerprint of the set, and its rarest elements, rarest first."""
    low = np.uint64((1 << (64 - BUCKET_BITS)) - 1)
    shift = np.uint64(64 - BUCKET_BITS)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sums, marks, rare = [], [], [], []
            for _, data, at in text_slices(batch.column(1)):
                for own in word_sets(data, at, width):
                    order = np.argsort((rarity.value[own >> shift].astype(np.uint64) << shift) | (own & low))
                    sizes.append(len(own))
                    sums.append(int(own.sum().view(np.int64)) if len(own) else 0)
                    marks.append(int(np.bitwise_xor.reduce(own * (own >> np.uint64(7) | np.uint64(1))).view(np.int64)) if len(own) else 0)
                    rare.append(own[order[: len(own) - _needed(len(own), percent) + max(2, 1 + _spare(len(own)))]].view(np.int64))
            ends = np.concatenate([[0], np.cumsum([len(x) for x in rare])]).astype(np.int32)
            yield pa.record_batch([
                batch.column(0), pa.array(sizes, pa.int64()), pa.array(sums, pa.int64()), pa.array(marks, pa.int64()),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(rare) if rare else np.zeros(0, np.int64)))],
                ["id", "n", "f1", "f2", "rare"])

    return texts.mapInArrow(sketch, "id long, n long, f1 long, f2 long, rare array<long>")


def _boundary(sets: DataFrame, percent: int) -> int:
    """Largest set size for which joining on pairs costs less than scanning inverted lists.

    A set of that size makes C(p + 1, 2) pairs, or p entries in lists.  An entry costs its
    share of the shuffle, and where others share its list, a comparison, which moves a
    whole set.  How many do is measured on every 16th element, over all sets.
    """
    p = F.col("n") - _needed_column(percent) + 1
    entries = (sets.select(F.explode(F.slice("rare", F.lit(1), p.cast("int"))).alias("e")).where("e % 16 = 0")
               .groupBy("e").count().agg(F.sum(F.expr("if(count > 1, count, 0)")), F.sum("count")).first())
    scan = 1 + COMPARISON * (entries[0] or 0) / (entries[1] or 1)
    size = 1
    while size + 2 - _needed(size + 1, percent) + 1 <= 2 * scan:
        size += 1
    return size


def _needed_column(percent: int) -> F.Column:
    return F.expr(f"(n * {percent} + 99) div 100")


def _lists(sets: DataFrame, percent: int, boundary: int) -> DataFrame:
    """(key, id, n, rest): pairs of rare elements of small sets, single ones of sets that may meet a large set.

    ``rest`` is how many elements a set can share at most when these are the first it shares.
    """
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            at = batch.column(2).offsets.to_numpy()
            rare = batch.column(2).values.to_numpy().view(np.uint64)
            out, rest, lengths = [], [], []
            for n, a, b in zip(sizes.tolist(), at[:-1].tolist(), at[1:].tolist()):
                own, made, left = rare[a:b], [], []
                if n <= boundary:
                    few = own[: n - _needed(n, percent) + 2]
                    i, j = np.triu_indices(len(few), 1)
                    lo, hi = np.minimum(few[i], few[j]), np.maximum(few[i], few[j])
                    made.append((lo * np.uint64(0x9E3779B97F4A7C15) ^ hi) * np.uint64(0xD6E8FEB86659FD93))
                    left.append(n + 1 - j)
                if 100 * n > boundary * percent:
                    made.append(own[: n - _needed(n, percent) + 1 + _spare(n)])
                    left.append(n - np.arange(len(made[-1])))
                out += made
                rest += left
                lengths.append(sum(map(len, made)))
            if out:
                yield pa.record_batch([pa.array(np.concatenate(out).view(np.int64)), pa.array(np.repeat(ids, lengths)), pa.array(np.repeat(sizes, lengths)), pa.array(np.concatenate(rest).astype(np.int64))], ["key", "id", "n", "rest"])

    return sets.select("id", "n", "rare").mapInArrow(keys, "key long, id long, n long, rest long")


def _full_sets(texts: DataFrame, width: int) -> DataFrame:
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, at in text_slices(batch.column(1)):
                own = list(word_sets(data, at, width))
                ends = np.concatenate([[0], np.cumsum([len(x) for x in own])]).astype(np.int32)
                yield pa.record_batch([batch.column(0).slice(row, len(own)), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(own).view(np.int64)))], ["id", "own"])

    return texts.mapInArrow(sets, "id long, own array<long>")


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those pairs (a, b) whose sets are similar, by exact counts."""
    shared = F.size(F.array_intersect("x", "y"))
    return (pairs.join(sets.select(F.col("id").alias("b"), F.col("own").alias("y")), "b")
            .join(sets.select(F.col("id").alias("a"), F.col("own").alias("x")), "a")
            .where(100 * shared >= percent * (F.size("x") + F.size("y") - shared)).select("a", "b"))


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, n_shingles, component_id) for every row of ``docs``.

    A document's set holds its distinct runs of ``width`` words; with fewer words it
    holds the whole sequence.  Documents are linked when 100 * |shared| >= percent *
    |union|; ``component_id`` is the smallest id that links reach.  Null, empty and
    blank texts have an empty set and are linked with nothing.  Ids must be whole
    numbers; other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    groups = stored_alone(docs.sparkSession, lambda: _groups(texts, width, percent), "similar-groups")
    return groups.select(F.col("id").alias(id_col), "n_shingles", "component_id")


def _groups(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """(id, n_shingles, component_id) for every text."""
    rarity = texts.sparkSession.sparkContext.broadcast(np.minimum(_bucket_counts(texts, width), (1 << BUCKET_BITS) - 1).astype(np.uint32))
    found = stored(_sketches(texts, width, percent, rarity), "set-sketches")
    rarity.destroy()
    equal = stored(found.where("n > 0").groupBy("n", "f1", "f2").agg(F.min("id").alias("rep")), "equal-sets")
    # a different set can only be similar from this size on
    least = next(n for n in range(1, 101) if 100 * n >= percent * (n + 1)) if percent < 100 else None
    labels = None
    if least is not None:
        sets = found.where(f"n >= {least}").join(equal.select(F.col("rep").alias("id")), "id", "left_semi")
        boundary = _boundary(sets, percent)
        lists = _lists(sets, percent, boundary)
        # aggregates are stored before their joins, which lets Spark split hot keys
        shared = stored(lists.groupBy("key").agg(F.min("id").alias("lo"), F.max("id").alias("hi")).where("lo < hi").select("key"), "keys-of-several")
        lists = stored(lists.join(shared, "key"), "shared-keys")
        # a partner has at least the needed size, and shares one element more than it was listed under to spare
        enough = stored(lists.groupBy("id", "n").count().where((F.col("n") <= boundary) | (F.col("count") > F.expr(f"(n * {percent} + 99) div 100 div 20")))
                  .select("id", (F.col("count") / F.col("n")).alias("common")), "sets-with-partners")
        labels = _join_lists(stored(lists.join(enough, "id"), "inverted-lists"), texts, width, percent)
    groups = equal.withColumn("component", F.col("rep"))
    if labels is not None:
        groups = equal.join(labels.withColumnRenamed("id", "rep"), "rep", "left").withColumn("component", F.coalesce("component", "rep"))
    return (found.select("id", "n", "f1", "f2").join(groups.select("n", "f1", "f2", "component"), ["n", "f1", "f2"], "left")
            .select("id", F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")))


def _join_lists(lists: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame | None:
    """(id, component) of the sets that have links.

    The first round compares the members of a list with the one that has most elements in
    common with others: the original of its copies.  Lists whose members all belong
    together are done.  Every later round takes twice as many pivots.  When no more
    comparisons are left than lists have entries, or pivots link hardly anything more, all pairs
    are made whose sizes and positions in the list still allow a link.
    """
    members = lists.select("id").distinct()
    rows = lists.count()
    if not rows:
        return None
    sets = stored(_full_sets(texts.join(members, "id", "left_semi"), width), "full-sets")
    alike = f"component <> c and 100 * least(n, m) >= {percent} * greatest(n, m) and {100 + percent} * least(rest, s) >= {percent} * (n + m)"
    open_lists, links, labels, pivots, linked, first = lists.withColumn("component", F.col("id")), None, None, 1, None, 0
    while True:
        sizes = open_lists.groupBy("key", "component").count()
        left = (sizes.groupBy("key").agg(F.sum("count").alias("all"), F.sum(F.col("count") * F.col("count")).alias("same"))
                .agg(F.sum(F.expr("(all * all - same) / 2"))).first()[0])
        if not left:
            break
        last = left <= rows or (linked is not None and 100 * linked <= first)
        now = open_lists.select("key", F.col("id").alias("b"), "n", "rest", "component")
        if last:
            pivot = open_lists.select("key", F.col("id").alias("a"), F.col("n").alias("m"), F.col("rest").alias("s"), F.col("component").alias("c"))
            alike_ = alike + " and a < b"
        else:
            pick = F.struct("common", F.xxhash64("id")) if pivots == 1 else F.struct(F.xxhash64("id", F.lit(pivots)).alias("common"), F.lit(0).alias("other"))
            pivot = (open_lists.groupBy("key", F.pmod(F.xxhash64("id"), F.lit(pivots))).agg(F.max(F.struct(pick, "id", "n", "rest", "component")).alias("p"))
                     .selectExpr("key", "p.id a", "p.n m", "p.rest s", "p.component c"))
            alike_ = alike
        pairs = now.join(pivot, "key").where(alike_).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        found = stored(_links(pairs, sets, percent), "similar-pairs")
        linked = 0 if last else found.count()
        first = first or linked
        links = found if links is None else links.union(found)
        labels = stored(connected_components(links), "components")
        if last:
            break
        labelled = lists.join(labels, "id", "left").withColumn("component", F.coalesce("component", "id"))
        mixed = stored(labelled.groupBy("key").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo < hi").select("key"), "keys-of-several")
        open_lists = stored(labelled.join(mixed, "key"), "open-lists")
        pivots *= 2
    return labels
