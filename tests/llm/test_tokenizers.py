"""Encoding, alignment and rearrangement of texts against the tokenizer libraries and plain Python."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
import sentencepiece
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from guildlens.llm import alignment, middle, prefix_bpe, queries
from guildlens.llm.tokens import PIECES

FOLDER = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: odd white space, many scripts, marks, empty, null, repeated and long ones."""
    rnd = random.Random(12)
    letters = ["abcdefgh'st", "éèàßжщиλμ", "日本語漢字", "0123456789", "!?.,-<>", "\n\t   \x1c\r", "🙂👍🏽é"]
    word = lambda: "".join(rnd.choices(rnd.choice(letters), k=rnd.randint(1, 9)))
    found = [rnd.choice([" ", "  ", "\n"]).join(word() for _ in range(rnd.randint(1, 60))) for _ in range(150)]
    return [*found, None, "", " ", "   x", "\n", "a\n", "a\nb", "it's we'll", " <|endoftext|> x", "▁ odd", "a <P> mark\nb\n",
            "<s> </s> <unk>", "x" * 3000, " " * 500 + "y", "\n\n a \n  b\n", found[0], found[0], "word " * 250_000 + "end"]


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("texts"))
    spark.createDataFrame([(i, t, "k") for i, t in enumerate(texts)], "doc_id long, text string, tokens string").repartition(
        3).write.parquet(f"{path}/documents.parquet")
    return path


def sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def test_ids_equal_the_library_and_decode_to_the_text(spark, texts, folder):
    ranks = prefix_bpe.read_ranks(f"{FOLDER}/byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})
    got = {r.doc_id: tuple(r)[1:] for r in queries.tokenizer_round_trip(spark, folder).collect()}
    for i, text in enumerate(texts):
        ids = library.encode_ordinary(text or "")
        assert got[i] == (len(ids), sha(",".join(map(str, ids))), sha(text or "")), text and text[:50]


def test_decoding_nulls_and_unknown_ids(spark):
    ranks = spark.sparkContext.broadcast({b"a": 0, b"bc": 2})
    rows = spark.createDataFrame([(0, [0, 2, 2]), (1, None), (2, []), (3, [0, 1]), (4, [2, None]), (5, [9])], "i int, ids array<int>")
    got = {r.i: r.d for r in rows.coalesce(1).select("i", prefix_bpe.decode(F.col("ids"), ranks).alias("d")).collect()}
    assert got == {0: b"abcbc", 1: None, 2: b"", 3: None, 4: None, 5: None}


def test_appends_and_edits_equal_encoding_anew():
    ranks = prefix_bpe.read_ranks(f"{FOLDER}/byte_bpe_50k.tiktoken")
    vocabulary, rnd = prefix_bpe.Vocabulary(ranks), random.Random(3)
    tokens = list(ranks)
    some = lambda n: b"".join(rnd.choices(tokens, k=n)) if rnd.random() < 0.5 else bytes(rnd.choices(b"abenst", k=n))
    for _ in range(40):
        grown = prefix_bpe.Prefixes(vocabulary)
        for _ in range(5):
            grown.append(some(rnd.randint(0, 9)))
        assert grown.last == prefix_bpe.Prefixes(vocabulary, grown.data).last
        start = rnd.randint(0, len(grown.data))
        grown.replace(start, min(len(grown.data), start + rnd.randint(0, 9)), some(rnd.randint(0, 4)))
        assert grown.last == prefix_bpe.Prefixes(vocabulary, grown.data).last
    long = prefix_bpe.Prefixes(vocabulary, b"".join(rnd.choices(tokens, k=3000)))
    assert long.replace(5000, 5003, b"new") < 1000
    assert long.ids() == prefix_bpe.Prefixes(vocabulary, long.data).ids()


def test_a_word_that_returns_is_not_split_again():
    words = prefix_bpe.WordIds(prefix_bpe.Vocabulary(prefix_bpe.read_ranks(f"{FOLDER}/byte_bpe_50k.tiktoken")), PIECES)
    asked, find = [], words.find
    words.find = lambda word: asked.append(word) or find(word)
    for _ in range(2):
        ids = words.of_texts(pa.array(["made up, made  up, made up,", "", " up, made"], pa.large_string()))
    assert sorted(asked) == [" made", " made  up,", " up,", "made"]
    assert [len(x) > 0 for x in ids.to_pylist()] == [True, False, True]


def test_longest_tokens_first_lead_to_the_same_tokens():
    vocabulary, rnd = prefix_bpe.Vocabulary(prefix_bpe.read_ranks(f"{FOLDER}/byte_bpe_50k.tiktoken")), random.Random(4)
    tokens = list(vocabulary.ranks)
    for n in range(2000):
        data = b"".join(rnd.choices(tokens, k=n % 7)) if n % 2 else bytes(rnd.choices(b"abenst", k=n % 40))
        assert vocabulary.split(data) == list(prefix_bpe.Prefixes(vocabulary, data).ids())


def rearranged(text, h, rate=100, suffix_first=50):
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    prefix, mid, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= rate:
        return len(lines), "plain", None, None, text
    if h[3] % 100 < suffix_first:
        return len(lines), "spm", len(prefix), len(mid), f"<S>{suffix}<P>{prefix}<M>{mid}"
    return len(lines), "psm", len(prefix), len(mid), f"<P>{prefix}<S>{suffix}<M>{mid}"


def test_rearranged_texts_equal_plain_slicing_and_are_restored(spark, texts, folder):
    got = {r.doc_id: r for r in queries.fill_in_middle(spark, folder).collect()}
    forms = Counter()
    for i, text in enumerate(texts):
        digest = sha(f"7:{i}")
        n, form, prefix, mid, output = rearranged(text or "", [int(digest[k:k + 8], 16) for k in (0, 8, 16, 24)])
        assert tuple(got[i]) == (i, n, form, prefix, mid, sha(output), sha(text or "")), text and text[:50]
        forms[form] += 1
    assert min(forms.values()) >= 3 and len(forms) == 3


def test_part_of_the_texts_is_rearranged_and_wrong_outputs_are_null(spark, texts, folder):
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    numbers = middle.draws(F.col("doc_id"), seed=1)
    rows = documents.select("doc_id", "text", *(x.alias(f"h{k}") for k, x in enumerate(numbers)),
                            middle.rearrange(F.col("text"), numbers, 60, 20).alias("m")).collect()
    for r in rows:
        n, form, prefix, mid, output = rearranged(r.text or "", [r.h0, r.h1, r.h2, r.h3], 60, 20)
        assert tuple(r.m) == (form, n, prefix, mid, output)
    bad = spark.createDataFrame([("no marks", "spm"), ("<P>a<S>b<M>c", "spm"), ("x<P>a<S>b<M>c", "psm"), (None, "psm"), ("<P>a<S>b<M>c", None),
                                 ("<P>a<S>b<M>c", "psm")], "o string, f string").coalesce(1)
    assert [r.t for r in bad.select(middle.restore(F.col("o"), F.col("f")).alias("t")).collect()] == [None, None, None, None, "<P>a<S>b<M>c", "acb"]


def test_alignment_equals_a_walk_over_both_token_lists(spark, texts, folder):
    left = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    left.encode_special_tokens = True
    right = sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")
    letters = alignment._byte_letters()
    want, links, counts = {}, {}, Counter()
    for i, text in enumerate(texts):
        a = left.encode(" " + text, add_special_tokens=False).ids if text else []
        b = right.encode(text) if text else []
        a_bytes = [bytes(letters[c] for c in left.id_to_token(x)) for x in a]
        b_bytes = [bytes([int(right.id_to_piece(x)[3:5], 16)]) if right.is_byte(x) else right.id_to_piece(x).replace("▁", " ").encode() for x in b]
        if text and not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            a, b = [], []
        groups, own, ends = [], [], [0, 0]
        starts, at = [0, 0], [0, 0]
        while at[0] < len(a) and at[1] < len(b):
            side = 0 if ends[0] <= ends[1] else 1
            ends[side] += len((a_bytes, b_bytes)[side][at[side]])
            at[side] += 1
            while ends[0] != ends[1]:
                side = 0 if ends[0] < ends[1] else 1
                ends[side] += len((a_bytes, b_bytes)[side][at[side]])
                at[side] += 1
            groups.append(",".join(map(str, a[starts[0]:at[0]])) + "|" + ",".join(map(str, b[starts[1]:at[1]])))
            own.append((a[at[0] - 1], b[at[1] - 1]))
            starts = list(at)
        want[i], links[i] = (len(a), len(b), len(groups), sha(";".join(groups)) if groups else ""), own
        counts.update(own)
    most = defaultdict(int)
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    got = {r.doc_id: r for r in queries.tokenizer_alignment(spark, folder).collect()}
    assert len(got) == len(texts)
    for i, own in links.items():
        r = got[i]
        assert (r.n_a, r.n_b, r.n_groups, r.groups_sha256) == want[i], texts[i] and texts[i][:50]
        assert (r.n_links, r.n_best, r.count_sum) == (
            len(own), sum(counts[p] == most[p[1]] for p in own), sum(counts[p] for p in own))


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for query in (queries.tokenizer_round_trip, queries.fill_in_middle, queries.tokenizer_alignment):
        assert query(spark, str(tmp_path)).count() == 0
