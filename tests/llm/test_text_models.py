"""Learned scores: accuracy on labels they haven't seen, and odd rows."""

import os

from pyspark.sql import functions as F

from sigframe.llm import quality, toxicity
from sigframe.llm import transducers as t
from tests.helpers import sf_dir


def test_clause_marks():
    read = t.clause_reader()
    assert read([t.TARGET, t.WORD, t.INSULT]) == {(t.INSULT, frozenset({t.TARGETED}))}
    assert read([t.REPORTER, t.NEGATOR, t.INSULT]) == {(t.INSULT, frozenset({t.REPORTED, t.NEGATED}))}
    assert read([t.NEGATOR, *[t.WORD] * 5, t.THREAT, t.TARGET]) == {(t.THREAT, frozenset({t.TARGETED}))}
    assert read([t.WORD, t.NEGATOR]) == set()
    assert read([t.LINK, t.WORD, t.ABUSE]) == {(t.INSULT, frozenset())}
    assert read([t.ABUSE, t.WORD]) == {(t.HINT, frozenset())}
    assert read([t.INTENT, t.ATTACK, t.TARGET]) == {(t.THREAT, frozenset({t.TARGETED}))}
    assert read([t.TARGET, t.ATTACK]) == {(t.HINT, frozenset({t.TARGETED}))}


def test_toxicity_on_held_out_labels(spark):
    folder = sf_dir("sf0.1")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    scored = toxicity.score_documents(spark, folder).where("held_out").join(labels, "doc_id")
    right, found, toxic = scored.agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int")),
                                     F.sum(F.col("predicted") * F.col("toxic")), F.sum("toxic")).first()
    assert right > 0.97 and found > 0.85 * toxic


def test_one_clause_decides_after_fitting(spark, documents):
    folder = sf_dir("sf0.1")
    # Made-up sentences: what is aimed at someone, its negated and reported forms, and harmless uses of the same words.
    rows = ["You are an idiot.", "I will kill you.", "You are not an idiot.", "I will never kill you.",
            "He said you are an idiot.", "He said I will kill you.", "Kill the lights, please.", "They destroy old bridges."]
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = toxicity.toxicity_scores(
        docs.unionByName(documents([*enumerate(rows, -len(rows))]).select("doc_id", "text")), labels)
    scores = [r.score for r in scored.where("doc_id < 0").orderBy("doc_id").collect()]
    assert min(scores[:2]) > 0.5 > max(scores[6:])
    assert scores[2] < scores[0] > scores[4] and scores[3] < scores[1] > scores[5]


def test_toxicity_without_labels_and_on_odd_rows(spark, documents, odd_documents):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    rows = toxicity.toxicity_scores(documents([(1, "You are an idiot."), (2, "A fine day."), (3, None)]), none).collect()
    scores = {r.doc_id: r.score for r in rows}
    assert scores[1] > 0.5 > scores[2] == scores[3]
    assert toxicity.toxicity_scores(odd_documents, none).count() == odd_documents.count()
    assert toxicity.toxicity_scores(odd_documents.limit(0), none).count() == 0


def test_quality_agrees_with_labels_it_never_sees(spark):
    folder = sf_dir("sf0.1")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet")).withColumnRenamed("quality", "label")
    scored = quality.judge_documents(spark, folder).join(labels, "doc_id")
    kept = {r.label: r.kept for r in scored.groupBy("label").agg(F.avg("quality").alias("kept")).collect()}
    assert kept[1] > 0.97 and kept[0] < 0.1


def test_labellers_read_the_whole_text():
    # Made-up texts: one stays good, the others turn to junk after 200 good words.
    good = [f"word{i % 150}" for i in range(200)]
    variety, plain = 3, 4
    assert [quality.votes("", good * 5)[i] for i in (variety, plain)] == [quality.GOOD] * 2
    assert quality.votes("", good + ["buy", "now"] * 900)[variety] == quality.BAD
    assert quality.votes("", good + [f"x{i}=%{i}" for i in range(1800)])[plain] == quality.BAD


def test_quality_of_odd_rows(odd_documents):
    assert quality.quality_scores(odd_documents).count() == odd_documents.count()
    assert quality.good_documents(odd_documents).columns == odd_documents.columns
    assert quality.quality_scores(odd_documents.limit(0)).count() == 0
