"""The text operators against brute force, on small rows made up for the tests."""

import itertools
import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from guildlens.llm import (
    contamination, katz, language, lines, mixing, neighbours, quality, queries, similar, tokens, toxicity,
)
from guildlens.llm.sampling import labelled_texts

SCHEMA = "doc_id long, text string, source string, score double, key string, lines int"


def prose(rnd, n, letters="abcdefgh"):
    return " ".join("".join(rnd.choices(letters, k=rnd.randint(2, 5))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: copies, near copies, odd white space, empty, null and long texts."""
    rnd = random.Random(4)
    base = [prose(rnd, rnd.randint(1, 120)) for _ in range(40)]
    near = [" ".join(w if i % 40 else "changed" for i, w in enumerate(base[k].split())) for k in range(12)]
    return base + base[:5] + near + ["", None, " \t\n", "One", "one\x0btwo three", "Été <|endoftext|> ok", prose(rnd, 5000)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", 0.5, "k", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def words(text):
    return (text or "").encode().lower().split()


def katz_by_hand(train, least, most):
    """Probability of a word after another, by the recursive definition."""
    one, two = Counter(), Counter()
    for text in train:
        seq = [*words(text), "END"]
        one.update(seq)
        two.update(zip(seq, seq[1:]))
    d1, d2 = (katz.discounts(Counter(c.values()), most) for c in (one, two))
    kept = lambda n, d: n * (d[n - 1] if n <= most else 1)
    mass = sum(kept(n, d1) for n in one.values())
    left = max(sum(one.values()) - mass, 0.5)
    after = defaultdict(dict)
    for (v, w), n in two.items():
        if n >= least:
            after[v][w] = kept(n, d2)

    def p(w, v=None):
        if v is None or v not in after:
            return (kept(one[w], d1) if w in one else left) / (mass + left)
        own = after[v]
        rest = max(one[v] - sum(own.values()), 0.5)
        whole = sum(own.values()) + rest
        if w in own:
            return own[w] / whole
        return rest / whole * p(w) / (1 - sum(p(x) for x in own))

    return p, one


def test_language_model_equals_the_recursion_and_sums_to_one(spark, docs, texts):
    model = katz.train(docs, least=2)
    p, one = katz_by_hand(texts, 2, 5)
    for v in [None, *list(one)[:5]]:
        assert sum(p(w, v) for w in [*one, "never seen"]) == pytest.approx(1)
    asked = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, "abc never Seen"])], "doc_id long, text string")
    got = {r.doc_id: r for r in katz.score(asked, model, frequent=20).collect()}
    for i, t in enumerate([*texts, "abc never Seen"]):
        seq = [*words(t), "END"]
        want = sum(math.log10(p(w, v)) for v, w in zip([None, *seq], seq))
        assert got[i].score == pytest.approx(want, rel=1e-6) and got[i].n_tokens == len(seq)


def test_language_model_of_three_words_does_not_depend_on_what_is_frequent(spark, docs):
    model = katz.train(docs, order=3, frequent=30)
    vocabulary = sorted({w.decode() for r in docs.collect() for w in words(r.text)})
    start = docs.filter("doc_id = 3").first().text.split()[:2]
    asked = [" ".join(start), *(" ".join([*start, w]) for w in [*vocabulary, "never", "seen"])]
    table = spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string")
    whole = {r.doc_id: r.score for r in katz.score(table, model, frequent=20).collect()}
    other = {r.doc_id: r.score for r in katz.score(table, katz.train(docs, order=3)).collect()}
    assert whole == pytest.approx(other, rel=1e-6) and len(whole) == len(asked)


def test_word_pairs_are_kept_in_few_rows(spark, docs, texts):
    model = katz.train(docs, frequent=20)
    distinct = {p for t in texts for p in zip([*words(t), "END"], [*words(t), "END"][1:])}
    assert model.table.count() < len(distinct) / 10
    got = {r.doc_id: r.score for r in katz.score(docs, model).collect()}
    p, _ = katz_by_hand(texts, 1, 5)
    for i, t in enumerate(texts):
        seq = [*words(t), "END"]
        assert got[i] == pytest.approx(sum(math.log10(p(w, v)) for v, w in zip([None, *seq], seq)), rel=1e-6)


def test_document_scores_use_word_pairs_seen_once(spark, docs, texts, tmp_path):
    docs.select("doc_id", "text").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in queries.language_model_scores(spark, str(tmp_path)).collect()}
    p, _ = katz_by_hand([t for i, t in enumerate(texts) if not got[i].held_out], 1, 5)
    for i, t in enumerate(texts):
        seq = [*words(t), "END"]
        assert got[i].score == pytest.approx(sum(math.log10(p(w, v)) for v, w in zip([None, *seq], seq)), rel=1e-6)


def test_neighbours_find_nearly_all_and_rank_ties_by_id(spark):
    x = np.random.default_rng(1).normal(size=(600, 16))
    x[1:5] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(700, None), (701, [0.0] * 16), (702, [None] * 16), (703, [float("nan")] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = defaultdict(list)
    for r in neighbours.nearest(table, table.filter("vec_id % 20 = 0"), 10, block_rows=200).orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.vec_id)
    x = x.astype(np.float32).astype(float)
    hits = 0
    for q, found in got.items():
        score = x @ x[q]
        score[q] = -np.inf
        hits += len(set(np.argsort(-score)[:10]) & set(found))
    assert len(got) == 30 and hits >= 0.9 * 300
    assert [i for i in got[0] if i < 5] == [1, 2, 3, 4]
    assert neighbours.nearest(table.limit(0), table.limit(0)).count() == 0


def test_alignments_done_together_equal_plain_edit_distances():
    rng = np.random.default_rng(5)

    def fewest(item, part):  # of all stretches of the part; the band holds them all
        row = [0] * (len(part) + 1)
        for x in item:
            new = [row[0] + 1]
            for j, y in enumerate(part):
                new.append(min(row[j] + (x != y), row[j + 1] + 1, new[j] + 1))
            row = new
        return min(row)

    items, parts = [], []
    for size in (9, 30, 30, 31, 200, 8, 90):
        item = rng.integers(97, 101, size).astype(np.uint8)
        edited = np.delete(item, size // 2)
        edited[size // 4] = 122
        items.append(item)
        parts.append(np.concatenate([rng.integers(97, 101, 4), edited, rng.integers(97, 101, 5)]).astype(np.uint8))
    want = [fewest(i, p) for i, p in zip(items, parts, strict=True)]
    assert max(want) == 2
    for cells in (1, 100, 1 << 20):
        assert contamination.align(items, parts, cells).tolist() == want
    assert contamination.align([], []).tolist() == []


def test_places_in_many_bit_sets_equal_plain_counts():
    rng = np.random.default_rng(3)
    for rows in (1, 2, 3, 7, 64, 128):
        bits = rng.random((rows, 192)) < rng.random(192)
        sets = np.packbits(bits, axis=1, bitorder="little").view(np.uint64)
        for least in {1, rows // 2 + 1, rows}:
            got = np.unpackbits(neighbours.in_many(sets, least).view(np.uint8), bitorder="little")
            assert (got == (bits.sum(0) >= least)).all()


def test_neighbours_among_copies_and_in_small_tables(spark):
    x = np.random.default_rng(2).normal(size=(300, 8))
    x[100:] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest(table, table.filter("vec_id in (0, 200)"), 5, block_rows=64).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id) for r in got] == [(0, i) for i in range(100, 105)] + [(200, i) for i in (0, 100, 101, 102, 103)]
    few = table.filter("vec_id < 4")
    assert neighbours.nearest(few, few, 5).groupBy("query_id").count().filter("count = 3").count() == 4


def test_similar_documents_equal_brute_force(docs, texts):
    sets = []
    for t in texts:
        w = words(t)
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            lo, hi = sorted((group[a], group[b]))
            group = [lo if g == hi else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar.components(docs).collect()}
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_token_counts_equal_the_library(docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    got = {r.doc_id: r.n for r in docs.select("doc_id", tokens.token_count(docs, path).alias("n")).collect()}
    assert got == {i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}


def test_mix_meets_targets_and_repeats(docs, texts):
    rows = mixing.mix(docs).collect()
    assert sorted(rows) == sorted(mixing.mix(docs.repartition(5)).collect())
    assert {r.doc_id: r.size for r in rows} == {i: len(words(t)) for i, t in enumerate(texts)}
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= max(r.size for r in own)
    assert mixing.mix(docs.limit(0)).count() == 0


def test_repeated_passage_goes_everywhere_but_once(spark):
    rnd = random.Random(2)
    line = lambda: prose(rnd, 9).capitalize() + ". "
    passage = "".join(line() for _ in range(12))
    made_up = [line() * 1 + line() + (passage if i % 2 else "") + line() + "\n" + line() for i in range(20)]
    rows = [(i, t, None, None, "k", 5) for i, t in enumerate([*made_up, None, "", made_up[0]])]
    got = {r.doc_id: r for r in lines.remove_repeated(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert sum(passage in (r.text or "") for r in got.values()) == 1 and passage in got[1].text
    for i in range(0, 20, 2):
        assert got[i].text == made_up[i] and got[i].removed_lines == 0
    assert got[20].text is None and got[21].text == "" and got[22].text == "" and got[3].lines == 5


def test_short_repeated_passages_are_all_found(spark):
    rnd = random.Random(5)
    line = lambda n: prose(rnd, n).capitalize() + ". "
    rows, left = [], Counter()
    for size in range(1, 7):  # passages of just over 50 words in so many lines
        for _ in range(20):
            passage = "".join(line(50 // size + 1) for _ in range(size))
            rows += [(len(rows) + k, size, line(9) + line(7), passage, line(8) + line(9)) for k in range(2)]
    table = spark.createDataFrame([(i, a + p + b) for i, _, a, p, b in rows], "doc_id long, text string")
    got = {r.doc_id: r.text for r in lines.remove_repeated(table).collect()}
    for i, size, before, passage, after in rows:
        left[size] += i % 2 and got[i] != before + after
        assert i % 2 or got[i] == before + passage + after
    assert not +left


def test_repeated_passage_of_very_short_lines_is_found(spark):
    rnd = random.Random(7)
    passage = "".join(prose(rnd, 2) + "\n" for _ in range(26))
    made_up = [(prose(rnd, 9) + ".\n", prose(rnd, 9) + ".") for _ in range(2)]
    table = spark.createDataFrame([(i, a + passage + b) for i, (a, b) in enumerate(made_up)], "doc_id long, text string")
    got = {r.doc_id: r.text for r in lines.remove_repeated(table).collect()}
    assert got == {0: passage.join(made_up[0]), 1: "".join(made_up[1])}


def test_lines_are_not_hashed_again_to_compare_passages(docs):
    plan = lines.repeated(docs)._jdf.queryExecution().optimizedPlan().toString()
    assert "lambdafunction(xxhash64(" not in plan


def test_runs_are_hashed_in_compiled_code(docs):
    plan = lines.runs(docs)._jdf.queryExecution().optimizedPlan().toString()
    assert "posexplode(sizes" in plan and "xxhash64(slice" in plan.split("Generate")[0]


def test_lines_that_are_equal_by_chance_near_a_repeat_stay(spark):
    rnd = random.Random(8)
    line = lambda n: prose(rnd, n).capitalize() + ". "
    shared = [line(9) + line(9) for _ in range(2)]
    # One text of its own between two shared passages, in which only "Yes." and blank lines are alike.
    made_up = ["".join([line(9), shared[0], line(8), "Yes. ", line(7), "\n\n", line(8), shared[1], line(9)]) for _ in range(2)]
    table = spark.createDataFrame(list(enumerate(made_up)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in lines.remove_repeated(table).collect()}
    assert got == {0: made_up[0], 1: made_up[1].replace(shared[0], "").replace(shared[1], "")}


def test_benchmark_passages_survive_case_and_small_edits(spark):
    rnd = random.Random(3)
    items = [prose(rnd, 40, "abcdefghijklmnop") for _ in range(5)]
    edited = items[1].upper()[:60] + "zz" + items[1][61:]
    found = [prose(rnd, 60) + " " + items[0] + " " + prose(rnd, 9), edited, prose(rnd, 300), None, "", items[2][:60]]
    table = spark.createDataFrame(list(enumerate(found)), "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(items), (9, None), (10, "short")], "item_id long, text string")
    hits = table.select("doc_id", F.explode(contamination.passages(table, benchmark)).alias("h")).collect()
    assert {(r.doc_id, r.h.item_id) for r in hits} == {(0, 0), (1, 1)}
    assert table.filter(F.size(contamination.passages(table, benchmark.limit(0))) == 0).count() == len(found)


def test_benchmark_passages_survive_edits_of_nine_percent(spark):
    rnd = random.Random(9)
    items = [prose(rnd, 60, "abcdefghijklmnop") for _ in range(10)]
    found = []  # deliberately damaged copies, made up for the test
    for item in items:
        wrong = set(rnd.sample(range(len(item)), int(0.09 * len(item))))
        found.append(prose(rnd, 20) + " " + "".join("z" if k in wrong else c for k, c in enumerate(item)) + " " + prose(rnd, 20))
    table = spark.createDataFrame(list(enumerate(found)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    hits = table.select("doc_id", F.explode(contamination.passages(table, benchmark)).alias("h")).collect()
    assert {(r.doc_id, r.h.item_id) for r in hits} == {(i, i) for i in range(len(items))}


def test_classifiers_on_held_out_texts(spark, docs):
    rnd = random.Random(6)
    made_up = []  # insults are invented stems with changing ends
    for i in range(400):
        w = prose(rnd, 60).split()
        if i % 3 == 0:
            w[5:7] = ["zorkle" + prose(rnd, 1), "quimp" + prose(rnd, 1)]
        made_up.append(" ".join(w))
    model = toxicity.train(made_up[:300], [int(i % 3 == 0) for i in range(300)])
    test = spark.createDataFrame(list(enumerate(made_up[300:], 300)), "doc_id long, text string")
    got = {r.doc_id: r.s for r in test.select("doc_id", toxicity.score(test, model).alias("s")).collect()}
    assert np.mean([(s >= 0.5) == (i % 3 == 0) for i, s in got.items()]) > 0.95
    noisy = [t if i % 2 else t.replace(" ", "### ") for i, t in enumerate(made_up)]
    good = quality.train(quality.measures_of(noisy[:300]), [i % 2 for i in range(300)])
    p = quality.probability(good, quality.measures_of(noisy[300:]))
    assert all((p >= 0.5) == (np.arange(300, 400) % 2 == 1))
    for column in (toxicity.score(docs, model), quality.score(docs, good)):
        assert docs.select(column.alias("s")).filter("s between 0 and 1").count() == docs.count()


def test_language_of_held_out_texts_and_of_texts_without_letters(spark):
    rnd = random.Random(8)
    rows = [(i, prose(rnd, 30, "abcde" if i % 2 else "vwxyz"), "aa" if i % 2 else "zz") for i in range(200)]
    table = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 !", None), (902, "", "zz")], "doc_id long, text string, lang string")
    learned = table.filter("doc_id < 100 and lang is not null")
    model = language.train(*labelled_texts(learned, learned, "lang", 30, each=True), *language.document_counts(learned))
    got = {r.doc_id: r.lang_pred for r in language.identify(table, model).collect()}
    assert all(got[i] == name for i, _, name in rows[100:])
    assert got[900] == got[901] == got[902] == "und"
