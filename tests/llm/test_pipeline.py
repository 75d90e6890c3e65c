"""Each stage removes what it is for, keeps the rest, and survives odd rows."""

import random

import pytest

import corpus_pipeline as pipeline
from tests.helpers import sf_dir


@pytest.fixture(scope="module")
def folder():
    return sf_dir("sf0.001")


@pytest.fixture(scope="module")
def documents_table(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def planted(spark, documents_table, texts):
    """The documents and, with ids from 10**9 on, ``texts``."""
    rows = [(10 ** 9 + i, text, "en", "made-up", len(text)) for i, text in enumerate(texts)]
    return documents_table.unionByName(spark.createDataFrame(rows, documents_table.schema))


def left_of(rows):
    return {r.doc_id - 10 ** 9: r.text for r in rows if r.doc_id >= 10 ** 9}


def fresh_words(n, seed):
    rng = random.Random(seed)
    return [f"w{rng.randrange(10 ** 7)}" for _ in range(n)]


def test_junk_goes_and_prose_stays(spark, folder):
    docs = spark.read.parquet(f"{sf_dir('sf0.01')}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir('sf0.01')}/labels.parquet").select("doc_id", "quality")
    judged = {r.doc_id: r.quality for r in docs.join(labels, "doc_id").select("doc_id", "quality").collect()}
    kept = {r.doc_id for r in pipeline.keep_good_quality(spark, docs, folder).select("doc_id").collect()}
    good, bad = ({i for i, label in judged.items() if label == value} for value in (1, 0))
    assert bad and len(good & kept) > 0.95 * len(good) and len(bad & kept) < 0.15 * len(bad)


def test_one_of_each_group_stays(spark, folder, documents_table):
    words = fresh_words(400, 1)
    near = " ".join([*words[:200], "changed", *words[201:]])
    docs = planted(spark, documents_table, [" ".join(words), near, " ".join(words), " ".join(fresh_words(400, 2))])
    assert set(left_of(pipeline.keep_one_of_each_group(spark, docs, folder).collect())) == {0, 3}


def test_repeated_passages_are_cut(spark, folder, documents_table):
    notice, own = " ".join(fresh_words(40, 3)), " ".join(fresh_words(30, 4))
    docs = planted(spark, documents_table, [f"first {notice}", f"{notice} second", own])
    rows = pipeline.cut_repeated_passages(spark, docs, folder).collect()
    assert left_of(rows) == {0: "first", 1: "second", 2: own} and len(rows) == docs.count()
    assert all(r.n_chars == len(r.text) for r in rows if r.doc_id >= 10 ** 9)


def test_leaked_items_go(spark, folder, documents_table):
    item = spark.read.parquet(f"{folder}/benchmark.parquet").where("length(text) > 60").orderBy("item_id").first().text
    own = " ".join(fresh_words(50, 5))
    docs = planted(spark, documents_table, [f"{own} {item} {own}", own])
    assert set(left_of(pipeline.drop_benchmark_leaks(spark, docs, folder).collect())) == {1}


@pytest.mark.parametrize("name,stage", pipeline.STAGES, ids=[name for name, _ in pipeline.STAGES])
def test_odd_rows_and_empty_tables(spark, folder, documents_table, name, stage):
    rows = [(1, None, None, None, None), (None, "A text without an id.", "en", None, 1), (None, None, None, None, None), (2, "", "", "", 0)]
    odd = stage(spark, spark.createDataFrame(rows, documents_table.schema), folder)
    assert odd.count() <= len(rows)
    nothing = stage(spark, documents_table.limit(0), folder)
    assert nothing.count() == 0
    if stage is not pipeline.encode:
        assert odd.columns == nothing.columns == documents_table.columns
