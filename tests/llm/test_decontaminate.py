from sigframe.llm import decontaminate
from sigframe.llm.decontaminate import ItemIndex, find_leaks, without_leaks

QUESTION = "Which river runs through the old town of the northern province where the glass makers live?"
ITEMS = [(1, QUESTION + " The Amber river."), (2, "Name the metal that melts in a warm hand.\nGallium"), (3, None), (4, "..."),
         (5, "word " * 200 + "end")]


def test_leaks_need_question_and_answer(spark, documents):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    filler = "some other words that mean nothing at all " * 40
    docs = documents([
        (1, filler + QUESTION.upper() + " the amber, river! " + filler), (2, filler + QUESTION + filler), (3, filler),
        (4, "Name the metal that melts in a warm hand? gallium"), (5, None), (6, ""), (7, filler + ITEMS[4][1])])
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, items).collect()} == {(1, 1), (4, 2), (7, 5)}
    kept = without_leaks(docs, items)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {2, 3, 5, 6}


def test_one_changed_word_hides_no_leak():
    short = "Name the metal that melts in a warm hand. It is gallium."
    index = ItemIndex([(1, QUESTION + " The Amber river."), (2, short)], 0.6, 0.8)
    filler = "some other words that mean nothing at all " * 5
    for item, text in ((1, QUESTION + " The Amber river."), (2, short)):
        words = text.split()
        for i in range(len(words)):
            changed = " ".join([*words[:i], "changed", *words[i + 1:]])
            assert list(index.search([filler + changed + " " + filler])[0]) == [item], changed
    # Questions without their answer, one of them followed by words that the answer also has.
    assert index.search([filler + QUESTION + " the " + filler, filler + short[:41] + " It " + filler]) == [{}, {}]


def test_changed_questions_need_a_short_answer():
    index = ItemIndex([(2, ITEMS[1][1])], 0.6, 0.8)
    asked = "Name the metal that melts in a cold hand. "
    assert [list(found) for found in index.search([asked + "Answer: gallium", asked + "Iron"])] == [[2], []]


def test_scores_do_not_depend_on_parts(spark, documents, monkeypatch):
    rows = [(i, f"Which of the {i} towns is the largest one by the river{i % 3}? It is town{i} " + "again " * i) for i in range(8)]
    items = spark.createDataFrame(rows, "item_id long, text string")
    docs = documents([(i, text.replace("largest", "oldest")) for i, text in rows])
    whole = {(r.doc_id, r.item_id): round(r.score, 9) for r in find_leaks(docs, items).collect()}
    monkeypatch.setattr(decontaminate, "PART_ITEMS", 3)
    assert len(whole) >= 8
    assert {(r.doc_id, r.item_id): round(r.score, 9) for r in find_leaks(docs, items).collect()} == whole


def test_empty_tables_and_odd_rows(spark, odd_documents):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert find_leaks(odd_documents, items).count() == 0
    assert find_leaks(odd_documents.limit(0), items).count() == 0
    assert without_leaks(odd_documents, items.limit(0)).count() == odd_documents.count()
