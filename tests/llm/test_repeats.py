"""Repeated passages against a comparison of all windows."""

import random
from collections import Counter, defaultdict

import pytest

from sigframe.llm.passages import shared_passages
from sigframe.llm.substrings import remove_repeated_windows


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    fresh = lambda n: [f"w{rng.randrange(10 ** 6)}" for _ in range(n)]
    notice, line = fresh(60), fresh(35)
    rows = [fresh(rng.randrange(0, 300)) for _ in range(60)]
    for row in rows[:25]:
        at = rng.randrange(len(row) + 1)
        row[at:at] = notice[rng.randrange(5):60 - rng.randrange(5)]
    for row in rows[20:40]:
        row += line
    rows += [rows[3], rows[3], ["for"] * 90, line * 3, rows[50][:70] + ["changed"] + rows[50][71:]]
    return [" ".join(row) for row in rows]


def windows(text, size):
    words = text.split()
    return [tuple(words[i:i + size]) for i in range(len(words) - size + 1)]


def test_removal_equals_comparing_all_windows(documents, texts):
    counts = Counter(w for text in texts for w in windows(text, 35))
    wanted = {}
    for i, text in enumerate(texts):
        words = text.split()
        covered = {at + k for at, w in enumerate(windows(text, 35)) if counts[w] > 1 for k in range(35)}
        wanted[i] = (" ".join(w for k, w in enumerate(words) if k not in covered), len(words), len(covered))
    found = remove_repeated_windows(documents(enumerate(texts)), 35)
    assert found.columns == ["doc_id", "text", "key", "n_words", "n_removed"]
    assert {r.doc_id: (r.text, r.n_words, r.n_removed) for r in found.collect()} == wanted


@pytest.mark.parametrize("most_together", [10_000, 8, 0])
def test_shared_passages_equal_comparing_all_windows(documents, texts, most_together):
    holders = defaultdict(set)
    for i, text in enumerate(texts):
        for w in windows(text, 50):
            holders[w].add(i)
    wanted = Counter()
    for i, text in enumerate(texts):
        spans = []
        for at, w in enumerate(windows(text, 50)):
            if len(holders[w]) > 1:
                if spans and at <= spans[-1][1]:
                    spans[-1][1] = at + 50
                else:
                    spans.append([at, at + 50])
        wanted.update((i, a, b - a) for a, b in spans)
    assert Counter(map(tuple, shared_passages(documents(enumerate(texts)), 50, most_together).collect())) == wanted


def test_odd_documents(odd_documents):
    rows = remove_repeated_windows(odd_documents, 35).collect()
    assert sorted((r.doc_id or -1, r.text or "") for r in rows) == sorted(
        (r.doc_id or -1, r.text or "") for r in odd_documents.collect())
    assert shared_passages(odd_documents).count() == 0
    assert remove_repeated_windows(odd_documents.limit(0), 35).count() == 0
