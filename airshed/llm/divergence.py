"""How the sources of each language differ in their wording.

Terms are counted by single-pass in-memory indexing (Heinz and Zobel, 2003): a task
reads documents once and gathers postings (source, occurrences) of each term until its
block is full, then spills them as a run in term order.  The runs are dealt to shards
by a hash of the term; Spark's sorter merges a shard's runs over a heap, and one pass
over the merged postings adds up every term's frequencies.

Two sources are compared over all kept terms without looking at most of them: what a
pair differs by on a term that neither uses is the same each time, so only the terms
that one of them uses stream by and correct that sum.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.llm.tables import stored
from airshed.llm.words import text_slices, words_of

#: Postings that fill a block, each of 24 bytes; a term's text counts as some more.
BLOCK_POSTINGS = 1 << 21
#: Numbers that a step of the comparison holds at once.
CELLS = 1 << 20
POSTINGS = "lang string, term string, groups array<int>, counts array<long>, docs long"
#: A-Z as a-z; bytes of other letters stay, all else separates terms.
_TERM_BYTES = np.array([b + 32 if 65 <= b < 91 else b if 97 <= b < 123 or b > 127 else 32 for b in range(256)], np.uint8)


class Block:
    """The postings of the documents read since the last run was spilled."""

    def __init__(self, langs: list[str]):
        self.langs = langs  # of each group
        self.clear()

    def clear(self) -> None:
        self.numbers: dict[int, int] = {}
        self.terms: list[bytes] = []
        self.keys: list[np.ndarray] = []
        self.counts: list[np.ndarray] = []
        self.docs: list[np.ndarray] = []
        self.size = 0

    def add(self, data: np.ndarray, at: np.ndarray, groups: np.ndarray) -> None:
        """Post the terms of texts that begin at ``at``, each of one group."""
        data = _TERM_BYTES[data]
        hashes, begin, first = words_of(data, at)
        if not len(hashes):
            return
        own, place, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        number = np.array([self.numbers.setdefault(h, len(self.numbers)) for h in own.tolist()], np.int64)
        text, ends = data.tobytes(), at[np.searchsorted(at, begin[place], "right")].tolist()
        known = len(self.terms)
        new = sorted((n, k) for k, n in enumerate(number.tolist()) if n >= known)
        for _, k in new:
            a = int(begin[place[k]])
            b = text.find(b" ", a, ends[k])
            self.terms.append(text[a: b if b >= 0 else ends[k]])
            self.size += 1 + len(self.terms[-1]) // 24
        doc = np.repeat(np.arange(len(at) - 1), np.diff(first))
        each, n = np.unique(doc << 32 | number[inverse], return_counts=True)
        # now sum over the documents of a group
        keys, back = np.unique(groups[each >> 32] << 32 | each & 0xFFFFFFFF, return_inverse=True)
        self.keys.append(keys)
        self.counts.append(np.bincount(back, n).astype(np.int64))
        self.docs.append(np.bincount(back).astype(np.int64))
        self.size += len(keys)

    def run(self) -> Iterator[pa.RecordBatch]:
        """All postings in the order of their terms; the block is empty afterwards."""
        if self.keys:
            keys, back = np.unique(np.concatenate(self.keys), return_inverse=True)
            counts, docs = (np.bincount(back, np.concatenate(x)).astype(np.int64) for x in (self.counts, self.docs))
            rank = np.empty(len(self.terms), np.int64)
            in_order = sorted(range(len(self.terms)), key=self.terms.__getitem__)
            rank[in_order] = np.arange(len(rank))
            names = sorted(set(self.langs))
            lang = np.array([names.index(x) for x in self.langs])[keys >> 32]
            row = lang * len(rank) + rank[keys & 0xFFFFFFFF]
            order = np.argsort(row, kind="stable")
            first = np.flatnonzero(np.diff(row[order], prepend=-1))
            edges = np.append(first, len(order))
            for a in range(0, len(first), 10_000):
                b = min(len(first), a + 10_000)
                at, own = order[edges[a]: edges[b]], row[order[edges[a:b]]]
                offsets = pa.array((edges[a: b + 1] - edges[a]).astype(np.int32))
                yield pa.record_batch([
                    pa.array([names[x] for x in own // len(rank)], pa.string()), pa.array([self.terms[in_order[x]] for x in own % len(rank)], pa.binary()).cast(pa.string()),
                    pa.ListArray.from_arrays(offsets, pa.array((keys[at] >> 32).astype(np.int32))), pa.ListArray.from_arrays(offsets, pa.array(counts[at])),
                    pa.array(np.add.reduceat(docs[at], edges[a:b] - edges[a]))], ["lang", "term", "groups", "counts", "docs"])
        self.clear()


def _flat(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each posting in (lang, term, groups, counts, ...): its row, group and count."""
    size = batch.column(2).value_lengths().to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(len(batch)), size), batch.column(2).flatten().to_numpy(), batch.column(3).flatten().to_numpy()


def _merged(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Add up the postings of equal terms, which follow each other; keep terms of ``least`` documents or more."""
    rest = None
    for batch in batches:
        if rest is not None:
            batch = pa.concat_batches([rest, batch.cast(rest.schema)])
        names = [batch.column(k).dictionary_encode().indices.to_numpy() for k in (0, 1)]
        begins = np.append(True, (names[0][1:] != names[0][:-1]) | (names[1][1:] != names[1][:-1]))
        # the last term may go on in the next batch
        first = np.flatnonzero(begins)
        yield from _summed(batch.slice(0, first[-1]), first[:-1], least)
        rest = next(_summed(batch.slice(first[-1]), np.zeros(1, np.int64), 0))
    if rest is not None:
        yield from _summed(rest, np.zeros(1, np.int64), least)


def _summed(batch: pa.RecordBatch, first: np.ndarray, least: int) -> Iterator[pa.RecordBatch]:
    if not len(first):
        return
    row, group, count = _flat(batch)
    keys, back = np.unique((np.searchsorted(first, row, "right") - 1) << 32 | group, return_inverse=True)
    total = np.zeros(len(keys), np.int64)
    np.add.at(total, back, count)
    docs = np.add.reduceat(batch.column(4).to_numpy(), first)
    offsets = pa.array(np.searchsorted(keys >> 32, np.arange(len(first) + 1)).astype(np.int32))
    names = batch.take(pa.array(first))
    out = pa.record_batch([names.column(0), names.column(1), pa.ListArray.from_arrays(offsets, pa.array((keys & 0xFFFFFFFF).astype(np.int32))),
                           pa.ListArray.from_arrays(offsets, pa.array(total)), pa.array(docs)], ["lang", "term", "groups", "counts", "docs"])
    yield out.filter(pa.array(docs >= least))


def portions(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(10**9 * count / total) for 0 <= count <= total < 9 * 10**15, by long division."""
    out, rest = np.zeros(np.broadcast(count, total).shape, np.int64), count
    whole, rest = np.divmod(rest, total)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total)
        out = out * 1000 + digits
    return 1 + whole * 10**9 + out


class Shares:
    """What part of its language's kept terms each group and each language uses a term for."""

    def __init__(self, langs: list[str], totals: list[int], terms: dict[str, int]):
        """``langs`` and ``totals``: language and kept occurrences of each group; ``terms``: kept terms of each language."""
        self.size = np.array([n + 5 * terms.get(x, 0) for x, n in zip(langs, totals)], np.int64)
        self.members = {x: np.array([g for g, y in enumerate(langs) if y == x]) for x in set(langs)}
        self.whole = {x: sum(totals[g] for g in m) + 5 * terms.get(x, 0) for x, m in self.members.items()}
        #: the portion of a term that the group never uses
        self.unused = portions(np.full(len(self.size), 5), np.maximum(self.size, 5))

    def corrections(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """(a, b, twice): twice what the terms that a or b uses add to the pair's difference on unused ones."""
        held: dict[int, np.ndarray] = {}
        for batch in batches:
            langs = batch.column(0).dictionary_encode()
            row, group, count = _flat(batch)
            code = langs.indices.to_numpy()[row]
            for k, lang in enumerate(langs.dictionary.to_pylist()):
                members = self.members[lang]
                unused, mine = self.unused[members], code == k
                rows, own, n = row[mine], np.searchsorted(members, group[mine]), count[mine]
                share = portions(n + 5, self.size[members][own])
                # a term's postings stay together; a step holds one row of ``members`` cells for each posting
                begins = np.flatnonzero(np.diff(rows, prepend=-1))
                a = 0
                while a < len(rows):
                    b = int(np.append(begins, len(rows))[max(np.searchsorted(begins, a, "right"), np.searchsorted(begins, a + CELLS // len(members), "right") - 1)])
                    for i, sums in self._step(rows[a:b], own[a:b], share[a:b], unused):
                        held[members[i]] = held.get(members[i], 0) + sums
                    a = b
                if sum(map(len, held.values())) > 4 * CELLS:
                    yield from self._pairs(held)
        yield from self._pairs(held)

    @staticmethod
    def _step(rows: np.ndarray, own: np.ndarray, share: np.ndarray, unused: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        term = np.unique(rows, return_inverse=True)[1]
        table, used = np.tile(unused, (term[-1] + 1, 1)), np.zeros((term[-1] + 1, len(unused)), bool)
        table[term, own], used[term, own] = share, True
        more = np.abs(share[:, None] - table[term]) - np.abs(unused[own][:, None] - unused[None, :])
        # a pair that both use the term meets from either side
        more *= np.where(used[term], 1, 2)
        order = np.argsort(own, kind="stable")
        each, first = np.unique(own[order], return_index=True)
        yield from zip(each.tolist(), np.add.reduceat(more[order], first, axis=0))

    def _pairs(self, held: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        of = {int(g): m for m in self.members.values() for g in m}
        for g, sums in held.items():
            other = of[int(g)]
            yield pa.record_batch([pa.array(np.minimum(other, g).astype(np.int32)), pa.array(np.maximum(other, g).astype(np.int32)), pa.array(sums)], ["a", "b", "twice"])
        held.clear()

    def favourites(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """(number, item, value): the terms that a group uses for a larger portion than its language does."""
        whole_size = {g: self.whole[x] for x, m in self.members.items() for g in m.tolist()}
        whole_size = np.array([whole_size[g] for g in range(len(self.size))], np.int64)
        for batch in batches:
            row, group, count = _flat(batch)
            total = np.zeros(len(batch), np.int64)
            np.add.at(total, row, count)
            value = portions(count + 5, self.size[group]) - portions(total[row] + 5, whole_size[group])
            over = np.flatnonzero((value > 0) & (count > 0))
            yield pa.record_batch([pa.array(group[over]), batch.column(1).take(pa.array(row[over])), pa.array(value[over])], ["number", "item", "value"])


def source_divergence(docs: DataFrame, least_docs: int = 30, top: int = 50, text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """(lang, source, part, item, value long, rank int): how each source differs from the others of its language.

    Terms are longest runs of letters, A-Z as a-z, every character beyond ASCII being a
    letter.  A language keeps the terms of at least ``least_docs`` of its documents; V is
    their number and N the occurrences of all of them in a source, or in the language.  A
    term with ``count`` occurrences there has the portion 1 + floor(10**9 * (count + 5) / (N + 5 V)).

    * part ``pair``: item is another source of the language, value the sum of the portions'
      absolute differences over all kept terms;
    * part ``term``: item is a term that the source uses for a larger portion than its
      language does, value the difference; the ``top`` largest.

    Ranks count from 1 by falling value, ties in the order of item.  Null texts, languages
    and sources count as ''.  All arithmetic is exact.  An empty table gives no rows; other
    columns are ignored.  The result holds every pair of a language's sources, so the list
    of sources, about the root of that, may be known to every task.
    """
    spark = docs.sparkSession
    rows = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((text_col, "text"), (lang_col, "lang"), (source_col, "source"))])
    groups = [(r.lang, r.source) for r in rows.select("lang", "source").distinct().orderBy("lang", "source").collect()]
    number, langs = {g: k for k, g in enumerate(groups)}, [lang for lang, _ in groups]

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = Block(langs)
        for batch in batches:
            own = np.array([number[g] for g in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())], np.int64)
            for row, data, at in text_slices(batch.column(0)):
                block.add(data, at, own[row: row + len(at) - 1])
                if block.size >= BLOCK_POSTINGS:
                    yield from block.run()
        yield from block.run()

    shards = rows.mapInArrow(runs, POSTINGS).repartition("lang", "term").sortWithinPartitions("lang", "term")
    kept = stored(shards.mapInArrow(lambda batches: _merged(batches, least_docs), POSTINGS), "term-frequencies")
    used = {r.number: int(r.n) for r in kept.select(F.explode(F.arrays_zip("groups", "counts")).alias("x")).groupBy(F.col("x.groups").alias("number")).agg(F.sum("x.counts").alias("n")).collect()}
    terms = {r.lang: r["count"] for r in kept.groupBy("lang").count().collect()}
    shares = Shares(langs, [used.get(k, 0) for k in range(len(groups))], terms)

    about = spark.createDataFrame([(k, lang, source, int(shares.unused[k]), terms.get(lang, 0)) for k, (lang, source) in enumerate(groups)],
                                  "number int, lang string, source string, unused long, terms long")
    corrections = kept.mapInArrow(shares.corrections, "a int, b int, twice long").groupBy("a", "b").agg(F.sum("twice").alias("twice"))
    one, other = about, about.select(F.col("number").alias("other"), "lang", F.col("source").alias("item"), F.col("unused").alias("other_unused"))
    pairs = (one.join(other, "lang").where("number <> other")
             .withColumns({"a": F.least("number", "other"), "b": F.greatest("number", "other")}).join(corrections, ["a", "b"], "left")
             .select("number", "lang", "source", F.lit("pair").alias("part"), "item",
                     (F.col("terms") * F.abs(F.col("unused") - F.col("other_unused")) + F.expr("coalesce(twice, 0) div 2")).alias("value")))
    favourites = (kept.mapInArrow(shares.favourites, "number int, item string, value long").join(F.broadcast(about), "number")
                  .select("number", "lang", "source", F.lit("term").alias("part"), "item", "value"))
    order = Window.partitionBy("number").orderBy(F.desc("value"), "item")
    ranked = [x.withColumn("rank", F.row_number().over(order)) for x in (pairs, favourites)]
    return ranked[0].union(ranked[1].where(F.col("rank") <= top)).drop("number")
