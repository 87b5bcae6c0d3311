"""Corpus operators on small invented texts, against brute force, exact round trips and held-out accuracy."""

import os
import random
import re
import textwrap

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from airshed.llm import bpe, jaccard_join, languages, licences, packing, passages, quality, threshold_search, toxicity, tree_search
from airshed.llm.tables import class_sample
from airshed.plans.workspace import shared_dir

DOCS = "doc_id long, text string, lang string, id string"
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def words(n, seed, alphabet="abcdefghij"):
    r = random.Random(seed)
    return ["".join(r.choices(alphabet, k=r.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Invented texts: copies, near copies, a shared passage, null, empty, blank, repeated and long ones."""
    base, shared = words(200, 1), words(60, 2)
    near = base.copy()
    near[100] = "other"
    return [(1, " ".join(base)), (2, " ".join(near)), (3, " ".join(base).upper()), (4, None), (5, ""), (6, " \n\t"), (7, "a b"), (8, "a  b"),
            (9, " ".join(words(80, 3) + shared + words(80, 4))), (10, " ".join(words(70, 5) + shared)), (11, " ".join(words(30_000, 6))), (12, "x" * 5000), (13, "é ß <|endoftext|> 12'S")]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "xx", "clash") for i, t in texts], DOCS)


def sets_of(text, width):
    own = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(own[i:i + width]) for i in range(len(own) - width + 1)} or ({tuple(own)} if own else set())


@pytest.mark.parametrize("width,percent", [(4, 85), (5, 80)])
def test_similar_groups_equal_brute_force(docs, texts, width, percent):
    sets = {i: sets_of(t, width) for i, t in texts}
    component = {i: i for i in sets}
    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= percent * len(sets[a] | sets[b]):
                old, new = component[b], component[a]
                component = {k: min(old, new) if v in (old, new) else v for k, v in component.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_groups(docs, width, percent).collect()}
    assert got == {i: (len(s), component[i]) for i, s in sets.items()}


def test_repeated_passages_are_found_and_cut(docs):
    found = passages.repeated_passages(docs)
    assert {(r.doc_id, r.source_id) for r in found.collect()} == {(2, 1), (3, 1), (10, 9)}
    row = found.where("doc_id = 10").first()
    assert (row.begin_word, row.end_word, row.source_begin_word) == (70, 130, 80)
    left = {r.doc_id: r.text for r in passages.without_passages(docs, found).collect()}
    assert left[10].split() == words(70, 5) and left[3] == "" and left[4] is None and len(left) == 13


def test_only_matching_text_is_a_passage(spark):
    header, footer = words(60, 21), words(60, 22)
    bodies = {i: words(60, 30 + i) for i in (1, 2)}
    docs = spark.createDataFrame([(i, " ".join(header + own + footer)) for i, own in bodies.items()], "doc_id long, text string")
    found = passages.repeated_passages(docs)
    assert sorted((r.doc_id, r.begin_word, r.end_word, r.source_begin_word) for r in found.collect()) == [(2, 0, 60, 0), (2, 120, 180, 120)]
    left = {r.doc_id: r.text for r in passages.without_passages(docs, found).collect()}
    assert left[2].split() == bodies[2] and left[1].split() == header + bodies[1] + footer


def test_passages_with_changed_added_and_missing_words_are_found(spark):
    rows = []
    for i in range(100):
        shared = words(60, 1000 + i)
        edited = shared.copy()
        for at in range(55, 0, -10):
            edited[at: at + 1] = [["changed"], [], [edited[at], "added"]][i % 3]
        rows += [(i, " ".join(words(50, 2000 + i) + shared + words(50, 3000 + i))), (100 + i, " ".join(words(50, 4000 + i) + edited + words(50, 5000 + i)))]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(r.source_id == r.doc_id - 100 and abs(r.begin_word - 50) <= 1 for r in found) and len(found) >= 95


def test_a_passage_quoted_piece_by_piece_before_is_found(spark):
    shared = words(96, 50)
    # earlier documents quote 14 words each; later ones hold the whole passage
    rows = [(i, " ".join(words(40, 100 + i) + shared[at: at + 14] + words(40, 200 + i))) for i, at in enumerate(range(0, 96, 12))]
    rows += [(50 + i, " ".join(words(30, 300 + i) + shared + words(30, 400 + i))) for i in range(3)]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.begin_word, r.end_word) for r in found) == [(51, 30, 126), (52, 30, 126)] and all(50 <= r.source_id < r.doc_id for r in found)


@pytest.mark.parametrize("holders", [1024, 2])
def test_passages_equal_brute_force(spark, monkeypatch, holders):
    monkeypatch.setattr(passages, "HOLDERS", holders)
    r, made = random.Random(9), {}
    blocks = [words(r.choice([45, 60, 90]), 600 + i) for i in range(12)]
    for i in range(60):
        made[i] = [w for k in range(3) for w in (*words(25, 1000 + 3 * i + k), *(r.choice(blocks) if r.random() < 0.5 else []))]
    found = {}
    for x in passages.repeated_passages(spark.createDataFrame([(i, " ".join(t)) for i, t in made.items()], "doc_id long, text string")).collect():
        found.setdefault(x.doc_id, set()).update(range(x.begin_word, x.end_word))
    for i, text in made.items():
        # every run of 40 words that an earlier document holds
        earlier = {tuple(t[k: k + 40]) for j, t in made.items() if j < i for k in range(len(t) - 39)}
        want = {k + d for k in range(len(text) - 39) if tuple(text[k: k + 40]) in earlier for d in range(40)}
        assert want == found.get(i, set())


def test_earlier_holders_are_looked_up_without_joining_all_of_them(spark, monkeypatch):
    plans = []

    def noted(df, name):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return df

    monkeypatch.setattr(passages, "stored", noted)
    shared = spark.createDataFrame([(7, i, 10 * i + again, 1, 8) for i in (1, 2, 5, 9) for again in (0, 3)], "seed long, id long, pos int, other long, holders long")
    found = passages._earlier_holders(shared, spark.createDataFrame([(5, 51, 60), (9, 0, 99), (1, 0, 99)], "id long, begin int, end int"))
    noted(found, "result")
    assert sorted(map(tuple, found.select("id", "other", "pos", "first_pos").collect())) == [(5, 2, 53, 20), (9, 5, 90, 50), (9, 5, 93, 50)]
    assert sum(plan.count("Join ") for plan in plans) == 1


@pytest.mark.parametrize("operator", [jaccard_join.similar_groups, passages.repeated_passages])
def test_only_the_result_stays_in_the_shared_folder(spark, docs, operator):
    def tables():
        path = spark._jvm.org.apache.hadoop.fs.Path(f"{shared_dir(spark)}/airshed")
        files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        return {f.getPath().getName() for f in files.listStatus(path)} if files.exists(path) else set()

    before = tables()
    assert operator(docs).count()
    assert len(tables() - before) == 1 and before <= tables()


def test_tokens_equal_the_tokenizers_library(docs, texts):
    from hashlib import sha256

    from tokenizers import Tokenizer

    own = Tokenizer.from_file(TOKENIZER)
    got = {r.doc_id: r for r in bpe.encoding_digests(docs, TOKENIZER).collect()}
    for i, t in texts:
        ids = own.encode(t or "", add_special_tokens=False).ids
        assert (got[i].n_tokens, got[i].ids_sha256) == (len(ids), sha256(" ".join(map(str, ids)).encode()).hexdigest())
        assert got[i].decoded_sha256 == sha256(own.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_packed_sequences_hold_every_token_once(docs):
    placed = packing.pack_documents(docs, TOKENIZER, capacity=512)
    rows = sorted(placed.collect(), key=lambda r: (r.sequence_id, r.offset))
    ends = {}
    for r in rows:
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 512 and sorted(ends) == list(range(len(ends)))
    total = {r.doc_id: r.doc_tokens for r in rows}
    assert sum(r.length for r in rows) == sum(total.values()) and total[4] == total[5] == 1
    assert len(ends) <= sum(total.values()) / 512 * 1.05 + 1
    sequences = {r.sequence_id: r.ids for r in packing.packed_sequences(docs, placed, TOKENIZER).collect()}
    assert {k: len(v) for k, v in sequences.items()} == ends


def test_pieces_hold_the_ids_of_the_tokenizers_library(docs, texts):
    from zlib import crc32

    from tokenizers import Tokenizer

    own = Tokenizer.from_file(TOKENIZER)
    ids = {i: [*own.encode(t or "", add_special_tokens=False).ids, 2] for i, t in texts}
    covered = {i: [] for i in ids}
    for r in packing.pack_documents(docs, TOKENIZER, capacity=512).collect():
        part = ids[r.doc_id][r.start: r.start + r.length]
        assert r.ids_crc32 == crc32(np.array(part, "<u4").tobytes()) and r.doc_tokens == len(ids[r.doc_id])
        covered[r.doc_id] += range(r.start, r.start + r.length)
    assert all(sorted(covered[i]) == list(range(len(x))) for i, x in ids.items())


@pytest.mark.parametrize("count", [0, 8, 60])
def test_short_texts_leave_little_padding(spark, count):
    docs = spark.createDataFrame([(i, " ".join(["the"] * count)) for i in range(20_000)], "doc_id long, text string").repartition(4)
    total, sequences = packing.pack_documents(docs, TOKENIZER).agg(F.sum("length"), F.count_distinct("sequence_id")).first()
    assert total >= 20_000 * (count + 1) and sequences * 4096 < total * 1.02 + 2 * 4096


def test_vector_searches_equal_brute_force(spark):
    r = np.random.default_rng(0)
    x = np.round(r.normal(size=(400, 12)), 3)
    x[7] = x[8]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(500, None), (501, [float("nan")] * 12), (502, [None] * 12)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    exact = threshold_search.exact_neighbours(table, "id % 20 = 0", k=5).collect()
    near = tree_search.near_neighbours(table, "id % 20 = 0", k=5).collect()
    whole, hits = np.floor(64 * x), 0
    for q in range(0, 400, 20):
        best = sorted((-int(whole[i] @ whole[q]), i) for i in range(400) if i != q)[:5]
        assert [(-h.score, h.vec_id) for h in sorted(exact, key=lambda h: h.rank) if h.query_id == q] == best
        true = {i for _, i in sorted((-(x[i] @ x[q]), i) for i in range(400) if i != q)[:5]}
        hits += len(true & {h.vec_id for h in near if h.query_id == q})
    assert hits >= 0.9 * 100


def test_licence_rules_follow_sentence_order(spark):
    rows = [(1, "Text.\nReleased under the MIT License.\nMore text."), (2, "Licensed under the Apache License, Version 2.0. You may not use this file except in compliance with the License."),
            (3, "You may not use this file except in compliance with the License."), (4, None), (5, "Any words on a licence.")]
    found = licences.stated_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.licence, r.sentences) for r in found) == [(1, "MIT", 1), (2, "Apache-2.0", 2)]


def test_every_licence_rule_matches_its_wrapped_notice(spark):
    apache = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and
limitations under the License."""
    notices = [("Apache-2.0", apache)]
    for licence, wanted in licences.RULES:
        for k in range(max(len(licences.SENTENCES[name]) for name in wanted)):
            said = [licences.SENTENCES[name][k % len(licences.SENTENCES[name])] for name in wanted]
            notices += [(licence, "\n".join(textwrap.fill(s, width, break_on_hyphens=False, break_long_words=False) for s in said)) for width in (40, 61, 72, 79)]
    docs = spark.createDataFrame([(i, f"Some words.\n\n{text}\n\nMore words.") for i, (_, text) in enumerate(notices)], "doc_id long, text string")
    found = sorted((r.doc_id, r.licence) for r in licences.stated_licences(docs).collect())
    assert found == [(i, licence) for i, (licence, _) in enumerate(notices)]


def test_licence_in_the_head_of_a_source_file(spark):
    rows = [(1, "// SPDX-License-Identifier: GPL-2.0-only\nint main() {}"), (2, "# SPDX-License-Identifier: MIT\n\nimport os"), (3, "SPDX-License-Identifier: Unheard-of-1.0\nx = 1")]
    found = licences.stated_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.licence) for r in found) == [(1, "GPL-2.0-only"), (2, "MIT")]


def test_languages_are_told_apart(spark):
    rows = [(i, " ".join(words(40, i, a)), code, "") for i in range(160) for code, a in [[("en", "aehtwo"), ("de", "aehtcz"), ("es", "osaljd"), ("fr", "osaluq")][i % 4]]]
    docs = spark.createDataFrame(rows + [(900, None, "en", ""), (901, "12 !", "en", "")], DOCS)
    model = languages.fit_languages(docs.where("doc_id < 100"))
    got = {r.doc_id: r.lang_pred for r in languages.identify_languages(docs, model).collect()}
    assert np.mean([got[i] == code for i, _, code, _ in rows if i >= 100]) > 0.95 and got[900] == got[901] == "und"


def test_quality_and_toxicity_on_held_out_texts(spark):
    # "zorgle" and "quibbet" are made up for the test and stand for toxic words
    rows = [(i, " ".join(words(60, i) + (["zorgle", "quibbet"] if i % 2 else []) + (["!!! $$$"] * 5 if i % 3 == 0 else [])), "", "") for i in range(400)]
    docs = spark.createDataFrame(rows + [(900, None, "", ""), (901, "", "", "")], DOCS)
    labels = spark.createDataFrame([(i, int(i % 3 > 0), i % 2) for i in range(300)] + [(900, None, None)], "doc_id long, quality int, toxic int")
    good = {r.doc_id: r.score for r in quality.score_quality(docs, quality.fit_quality(docs, labels)).collect()}
    bad = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect()}
    assert np.mean([(good[i] >= 0.5) == (i % 3 > 0) for i in range(300, 400)]) > 0.95
    assert np.mean([(bad[i] >= 0.3) == bool(i % 2) for i in range(300, 400)]) > 0.95
    assert all(0 <= x <= 1 for x in (*good.values(), *bad.values())) and len(good) == len(bad) == 402


def test_samples_of_very_large_classes_are_not_empty(spark):
    rows = spark.range(30_000_000).withColumn("label", F.lit("en"))
    assert 5 <= class_sample(rows, "label", 20).count() <= 40


def test_scores_are_true_chances_when_classes_are_sampled(spark):
    # "zorgle" is made up for the test; a tenth of the texts have label 1, and 60 % of those hold it
    marked = [i % 50 in (0, 10, 20) for i in range(6000)]
    labels = spark.createDataFrame([(i, int(i % 10 == 0), int(i % 10 == 0)) for i in range(6000)], "doc_id long, quality int, toxic int")
    short = spark.createDataFrame([*((i, "zorgle" if m else "plain") for i, m in enumerate(marked)), (9000, "")], "doc_id long, text string")
    good = {r.doc_id: r.score for r in quality.score_quality(short, quality.fit_quality(short, labels, sample=550)).collect()}
    assert abs(good[9000] - 0.1) < 0.03 and abs(good[1] - 0.04 / 0.94) < 0.04
    docs = spark.createDataFrame([(i, " ".join(words(20, i) + ["zorgle"] * m)) for i, m in enumerate(marked)], "doc_id long, text string")
    bad = [r.score for r in toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels, sample=550)).collect()]
    assert abs(np.mean(bad) - 0.1) < 0.05


def test_toxic_wording_of_a_rare_language_is_learned(spark):
    # "zorgle" and "quibbet" are made up for the test and stand for toxic words; one toxic text in 40 is in the rare language
    rare = [i % 80 == 1 for i in range(3200)]
    rows = [(i, " ".join(words(20, i, "klmnoprstu" if r else "abcdefghij") + [["zorgle"] if r else ["quibbet"], []][i % 2 == 0])) for i, r in enumerate(rare)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(2800)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect()}
    assert all(scores[i] >= 0.3 for i in range(2800, 3200) if rare[i]) and np.mean([scores[i] < 0.3 for i in range(2800, 3200, 2)]) > 0.95


def test_pipeline_keeps_rows_without_an_id_and_one_of_repeated_rows(spark):
    own = {k: " ".join(words(60, 70 + k)) for k in range(5)}
    rows = [(None, own[0]), (None, own[1]), (5, own[2]), (5, own[2]), (6, own[3]), (6, own[4]), (7, own[2])]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    single = corpus_pipeline.without_repeats(spark, corpus_pipeline.one_of_each_group(spark, docs, ""), "")
    assert sorted((r.doc_id or 0, r.text) for r in single.collect()) == sorted([(0, own[0]), (0, own[1]), (5, own[2]), (6, own[3]), (6, own[4])])
    sequences = corpus_pipeline.packed(spark, docs, "").collect()
    placed = packing.pack_documents(docs.withColumn("doc_id", F.monotonically_increasing_id()), TOKENIZER).agg(F.sum("length")).first()[0]
    assert sum(len(r.ids) for r in sequences) == placed and sorted(i or 0 for r in sequences for i in r.documents) == [0, 0, 5, 5, 6, 6, 7]


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for out in (jaccard_join.similar_groups(none), passages.repeated_passages(none), bpe.encoding_digests(none, TOKENIZER), packing.pack_documents(none, TOKENIZER),
                licences.stated_licences(none), languages.identify_languages(none, languages.fit_languages(none)),
                quality.score_quality(none, quality.fit_quality(none, labels)), toxicity.score_toxicity(none, toxicity.fit_toxicity(none, labels))):
        assert out.count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert threshold_search.exact_neighbours(vectors, "id > 0").count() == tree_search.near_neighbours(vectors, "id > 0").count() == 0
