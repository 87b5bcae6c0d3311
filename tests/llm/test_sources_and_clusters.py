"""Centroid clusters, source wording and source mixing on small made-up rows, against plain versions."""

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest

from airshed.llm import clusters, divergence, mixing

DOCS = "doc_id long, text string, lang string, source string, slot long, row string"


def plain_clusters(rows, k, rounds, scale, seed):
    """Every vector measured against every centroid."""
    centroids = [v for _, v in sorted((sha256(f"{seed}{i}".encode()).hexdigest(), v) for i, v in rows if i is not None)[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        held = defaultdict(list)
        for _, v in rows:
            held[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(x) for x in zip(*held[n])] if n in held else c for n, c in enumerate(centroids)]
    return [(i, *nearest(v)[::-1], centroids[nearest(v)[1]]) for i, v in rows]


@pytest.mark.parametrize("seed,k,spread", [(0, 5, 3.0), (1, 12, 0.02), (2, 1, 1.0), (3, 40, 1.0)])
def test_clusters_equal_all_distances(spark, seed, k, spread):
    r = np.random.default_rng(seed)
    x = np.round(r.normal(size=(300, 6)) * spread, 2)
    x[:40], x[50] = x[40:80], x[51]  # copies, so that centroids tie
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(7, x[7].tolist()), (None, x[9].tolist())]
    odd = [(900, None), (901, [1.0] * 5), (902, [float("nan")] * 6), (903, [None] + [0.0] * 5), (904, [float("inf")] * 6), (905, [])]
    table = spark.createDataFrame([(i, v, 0, 0) for i, v in rows + odd], "vec_id long, embedding array<double>, id int, cluster int")
    got = clusters.centroid_clusters(table, clusters=k, rounds=4, dimensions=6, scale=8).collect()
    want = plain_clusters([(i, np.floor(8 * np.array(v)).astype(int).tolist()) for i, v in rows], k, 4, 8, "3:")
    key = lambda t: (t[0] is None, t[0] or 0, t[1:])
    assert sorted([(g.vec_id, g.cluster, g.distance, g.centroid) for g in got], key=key) == sorted(want, key=key)
    assert {g.inertia for g in got} == {sum(w[2] for w in want)}
    assert all(g.cluster_inertia == sum(w[2] for w in want if w[1] == g.cluster) for g in got)


def test_the_walk_stops_before_all_centroids_are_measured():
    r = np.random.default_rng(0)
    centroids = r.integers(-1000, 1000, size=(200, 3))
    vectors = centroids[r.integers(0, 200, 500)] + r.integers(-3, 4, size=(500, 3))
    lists = clusters.SortedCentroids(centroids)
    apart = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
    best, distance = lists.nearest(vectors)
    assert (best == apart.argmin(axis=1)).all() and (distance == apart.min(axis=1)).all()


def test_components_beyond_64_bit_distances_are_refused(spark):
    table = spark.createDataFrame([(1, [1e12, 0.0])], "vec_id long, embedding array<double>")
    with pytest.raises(Exception, match="would not fit 64 bits"):
        clusters.centroid_clusters(table, dimensions=2)


def plain_divergence(rows, least, top):
    """Every term of every pair of sources looked at."""
    count, docs, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source in rows:
        lang, source = lang or "", source or ""
        terms = ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        groups[lang].add(source)
        for key in ((lang, source), (lang, None)):
            count[key].update(terms)
        docs[lang].update(set(terms))
    out = set()
    for lang, sources in groups.items():
        kept = [t for t, n in docs[lang].items() if n >= least]

        def portion(source):
            own = count[lang, source]
            total = sum(own[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (own[t] + 5) // total for t in kept}

        p = {s: portion(s) for s in [*sources, None]}
        for s in sources:
            pairs = [(-sum(abs(p[s][t] - p[o][t]) for t in kept), o.encode(), o) for o in sources if o != s]
            terms = [(p[None][t] - p[s][t], t.encode(), t) for t in kept if count[lang, s][t] and p[s][t] > p[None][t]]
            for part, found, most in (("pair", pairs, None), ("term", terms, top)):
                out |= {(lang, s, part, item, -value, rank) for rank, (value, _, item) in enumerate(sorted(found)[:most], 1)}
    return out


@pytest.mark.parametrize("block,cells", [(1 << 21, 1 << 20), (50, 8)])
def test_source_wording_equals_every_term_of_every_pair(spark, monkeypatch, block, cells):
    monkeypatch.setattr(divergence, "BLOCK_POSTINGS", block)
    monkeypatch.setattr(divergence, "CELLS", cells)
    r = random.Random(0)
    vocabulary = ["the", "The", "über", "Ünd", "it's", "naïve", "日本", "x1y", "co-op", "a", "ｚ", "\U0001f600"] + ["".join(r.choices("abcde", k=3)) for _ in range(60)]
    rows = [(i, " ".join(r.choices(vocabulary, weights=range(1, len(vocabulary) + 1), k=r.randint(0, 40))), r.choice(["en", "de", None]), r.choice(["a", "b", "c", "é", "z", None])) for i in range(400)]
    rows += [(900, None, "en", "silent"), (901, "", "xx", "a"), (902, "12 !", "xx", "b"), (903, "the " * 20_000, "en", "a"), (904, "x" * 30_000, "en", "a"), (905, "the", "en", "only"), (905, "the", "en", "only")]
    docs = spark.createDataFrame([(*x, 0, "") for x in rows], DOCS).repartition(5)
    got = [tuple(x) for x in divergence.source_divergence(docs, least_docs=12, top=7).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_divergence(rows, 12, 7)


def test_portions_stay_exact_beyond_64_bits():
    count, total = np.array([9 * 10**14 + 7, 5, 3]), np.array([10**15 + 3, 8 * 10**15, 3])
    assert divergence.portions(count, total).tolist() == [1 + 10**9 * int(a) // int(b) for a, b in zip(count, total)]


def sources_of(spark, sizes, copies=1):
    """Documents with so many made-up words each, by source."""
    rows = [(s, n) for s, own in sizes.items() for n in own] * copies
    return spark.createDataFrame([(i, None if n is None else " ".join(["w"] * n), "xx", s, 0, "") for i, (s, n) in enumerate(rows)], DOCS)


def test_mix_takes_its_targets(spark):
    r = random.Random(1)
    sizes = {"b": [r.randint(0, 300) for _ in range(400)], "a": [r.randint(1, 90) for _ in range(60)], "ﬀ": [5000, 1, None, 0, 0], "\U0001f600": [3], None: [r.randint(1, 50) for _ in range(100)], "é": [None]}
    docs = sources_of(spark, sizes)
    mix = mixing.mixed_sources(docs, block_words=64).cache()
    own = {s: sum(n or 0 for n in x) for s, x in sizes.items()}
    # by code point, null last; weights 5, 2, 1 and so on; found by halving the level at which targets meet their share
    weight = dict(zip(["a", "b", "é", "ﬀ", "\U0001f600", None], [5, 2, 1, 5, 2, 1]))
    low, high = 0.0, 1e9
    for _ in range(200):
        level = (low + high) / 2
        low, high = (level, high) if sum(min(level * weight[s], 2 * own[s]) for s in own) < 1.5 * sum(own.values()) else (low, level)
    target = {s: min(level * weight[s], 2 * own[s]) for s in own}

    taken = mixing.words_taken(mix).join(docs.select("doc_id", "source"), "doc_id").collect()
    assert len(taken) == sum(map(len, sizes.values()))
    for s in own:
        rows = [t for t in taken if t.source == s]
        assert all(t.target == pytest.approx(target[s]) and t.source_size == own[s] and 0 <= t.taken <= 2 * t.size for t in rows)
        assert abs(sum(t.taken for t in rows) - target[s]) <= 1
        # a document is used again only once all others of its source are
        assert target[s] > own[s] or all(t.taken <= t.size for t in rows)

    pieces = mix.where("slot is not null").collect()
    assert all(p.begin >= 0 and p.words > 0 and p.begin + p.words <= p.size for p in pieces)
    held = Counter()
    for p in pieces:
        held[p.slot, p.source] += p.words
    slots = max(p.slot for p in pieces) + 1
    # slots hold about equally many words, and any half of the mix has about half of every source
    assert {s for s, _ in held} == set(range(slots)) and max(held.values()) <= 64 + 1
    for s in own:
        half = sum(n for (slot, x), n in held.items() if x == s and slot < slots // 2)
        assert abs(half - target[s] / 2) <= 64 * 3
    again = mixing.mixed_sources(docs.repartition(3), block_words=64)
    assert sorted(map(str, again.collect())) == sorted(map(str, mix.collect()))


def test_mix_counts_repeated_rows_and_odd_texts(spark):
    rows = [(1, "a b c", None), (1, "a b c", None), (2, None, None), (2, None, None), (None, "a\x0bb\xa0c \t", "s"), (None, "", "s")]
    docs = spark.createDataFrame([(i, t, "xx", s, 0, "") for i, t, s in rows], DOCS)
    got = sorted((r.doc_id or 0, r.size, r.source_size) for r in mixing.words_taken(mixing.mixed_sources(docs)).collect())
    assert got == [(0, 0, 2), (0, 2, 2), (1, 3, 6), (1, 3, 6), (2, 0, 6), (2, 0, 6)]


def test_empty_tables_and_tables_without_words(spark):
    none = spark.createDataFrame([], DOCS)
    assert divergence.source_divergence(none).count() == mixing.mixed_sources(none).count() == 0
    assert clusters.centroid_clusters(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
    assert [r.taken for r in mixing.words_taken(mixing.mixed_sources(spark.createDataFrame([(1, "", "", "s", 0, "")], DOCS))).collect()] == [0]
