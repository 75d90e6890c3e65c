"""Texts of very many words, which every operator reads to their end."""

import random

import pytest

from sigframe.llm import quality, simhash, toxicity
from sigframe.llm.passages import shared_passages
from sigframe.llm.substrings import remove_repeated_windows

WORDS = 200_000


@pytest.fixture(scope="module")
def words():
    rng = random.Random(8)
    return [f"w{rng.randrange(10 ** 7)}" for _ in range(WORDS)]


def test_a_passage_near_the_end_is_found(documents, words):
    at = WORDS - 100
    docs = documents([(1, " ".join(words)), (2, " ".join(["before", *words[at:at + 60], "after"]))])
    assert sorted(map(tuple, shared_passages(docs).collect())) == [(1, at, 60), (2, 1, 60)]
    cut = {r.doc_id: r for r in remove_repeated_windows(docs, 35).collect()}
    assert cut[1].n_removed == cut[2].n_removed == 60 and cut[2].text == "before after"
    assert cut[1].text == " ".join(words[:at] + words[at + 60:])


def test_one_word_repeated_throughout(documents):
    docs = documents([(1, "for " * WORDS), (2, "now " + "for " * 70)])
    assert sorted(map(tuple, shared_passages(docs).collect())) == [(1, 0, WORDS), (2, 1, 70)]
    assert {r.doc_id: r.text for r in remove_repeated_windows(docs, 35).collect()} == {1: "", 2: "now"}


def test_near_copies_of_a_long_text_are_one_group(documents, words):
    changed = [*words[:WORDS // 2], "changed", *words[WORDS // 2 + 1:]]
    docs = documents([(4, " ".join(words)), (7, " ".join(changed)), (9, " ".join(words[:WORDS // 4]))])
    assert {r.doc_id: r.component_id for r in simhash.near_duplicate_groups(docs).collect()} == {4: 4, 7: 4, 9: 9}


def test_scores_depend_on_the_end_of_a_text(spark, documents):
    # Made-up texts: harmless words, followed by insults in one of them.
    calm = "The river was calm that day. " * 2_000
    docs = documents([(1, calm), (2, calm + "You are an idiot. " * 2_000)])
    none = spark.createDataFrame([], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.toxicity_scores(docs, none).collect()}
    assert scores[1] < 0.5 < scores[2]
    assert all(0 <= r.score <= 1 for r in quality.quality_scores(docs).collect())
