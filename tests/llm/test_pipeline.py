"""Each stage of the corpus pipeline on made-up documents with planted cases and odd rows."""

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, copy string"


def prose(rnd, n):
    line = lambda: " ".join("".join(rnd.choices("abcdefghilmnorstu", k=rnd.randint(2, 7))) for _ in range(9)).capitalize() + ". "
    return "".join(line() for _ in range(n)).strip()


@pytest.fixture(scope="module")
def made_up(spark, tmp_path_factory):
    """Texts by id; every third up to 300 holds invented insults."""
    rnd, folder = random.Random(21), str(tmp_path_factory.mktemp("corpus"))
    texts = {i: prose(rnd, 8) for i in range(330)}
    for i in range(0, 300, 3):
        texts[i] = texts[i].replace(" ", " zorkle" + rnd.choice("abc") + " quimpen ", 6)
    passage, item = prose(rnd, 6), prose(rnd, 4)
    texts[301] += " " + passage + " " + prose(rnd, 2)
    texts[302] += " " + passage + " " + prose(rnd, 2)
    texts[304] = texts[303]
    texts[305] = texts[305].replace(". ", " ")  # one long line, so that the changed copy has no line in common
    words = texts[305].split()
    texts[306] = " ".join([*words[:-1], "changed"])
    texts[307] += " " + item + " " + prose(rnd, 1)
    texts |= {400: None, 401: "", 402: "Yes."}
    rows = [(i, t, None, None if i % 5 == 0 else f"s{i % 2}", len(t or ""), "x", "y") for i, t in texts.items()]
    rows.append(rows[-1])  # a repeated row
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(300)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, texts, passage


def test_each_stage_takes_what_it_should_and_leaves_the_rest(spark, made_up):
    folder, texts, passage = made_up
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in pipeline.STAGES:
        docs = stage(spark, docs, folder).cache()
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
        assert set(docs.columns) == set(SCHEMA.replace(",", "").split()[::2])
    clean = {i for i in texts if i >= 300 or i % 3}
    assert clean == set(kept["toxicity"])
    lines = kept["line dedup"]
    assert passage in lines[301] and passage not in lines[302] and lines[302] != ""
    assert {i for i in clean if i not in lines} <= {304, 402}  # nothing but repeats
    assert lines[400] is None and lines[401] == ""
    similar = kept["near duplicates"]
    assert {303, 305} <= set(similar) and not {304, 306} & set(similar)
    assert set(similar) - set(kept["benchmark decontamination"]) == {307}
    assert set(kept["source mix"]) <= set(kept["benchmark decontamination"])
    assert not {400, 401} & set(kept["source mix"])


def test_empty_tables_pass_through(spark, made_up):
    folder, _, _ = made_up
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in pipeline.STAGES[1:]:
        assert stage(spark, docs, folder).count() == 0
