import hashlib
import random

from sigframe.llm.periodic import collapse_runs, find_runs, report_runs


def runs_by_definition(words, min_words=6, min_repeats=4):
    """Tries every period at every place."""
    n, found = len(words), {}
    for period in range(1, n // min_repeats + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(min_words, min_repeats * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted(((s, length, p) for (s, length), p in found.items()), key=lambda run: (run[0], run[2]))


def test_runs_equal_their_definition():
    rng = random.Random(5)
    texts = []
    for _ in range(400):
        text = []
        while len(text) < rng.randrange(60):
            piece = [rng.choice([b"a", b"b", b"c"]) for _ in range(rng.randrange(1, 6))]
            text += piece * rng.choice([1, 1, 2, 4, 5, 9])
        texts.append(text)
    texts += [[b"a"] * 500, [b"a"] * 5, [b"a"] * 6, [], [b"x", b"y"] * 200 + [b"x"], ([b"a"] * 7 + [b"b"]) * 6]
    for repeats in (2, 4):
        assert find_runs(texts, 6, repeats) == [runs_by_definition(t, 6, repeats) for t in texts]


def test_long_text_with_long_period():
    rng = random.Random(1)
    head, cycle = ([str(rng.random()).encode() for _ in range(n)] for n in (3_000, 7_000))
    assert find_runs([head + cycle * 5 + cycle[:10]], 6, 4) == [[(3_000, 35_010, 7_000)]]


def test_each_run_is_cut_to_one_period(documents):
    rows = documents([(1, "so  it is it is it is\nit is over"), (2, "no no no no no no"), (3, "plain")])
    found = {r.doc_id: r for r in collapse_runs(rows).collect()}
    assert [tuple(r) for r in found[1].runs] == [(1, 8, 2)]
    assert [found[i].collapsed for i in (1, 2, 3)] == ["so it is over", "no", "plain"]


def test_report(documents):
    text = "a a a a a a b c b c b c b c b c b c b c b c"
    row = report_runs(documents([(1, text)])).first()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (2, 6, 16, 2, 8000)
    assert row.runs_sha256 == hashlib.sha256(b"0,6,1\n6,16,2\n").hexdigest()
    assert row.collapsed_sha256 == hashlib.sha256(b"a b c").hexdigest()


def test_odd_documents(odd_documents):
    rows = report_runs(odd_documents).collect()
    assert len(rows) == odd_documents.count() and not any(r.n_runs for r in rows)
    assert {r.collapsed_sha256 for r in rows if r.doc_id in (0, 1, 2)} == {hashlib.sha256(b"").hexdigest()}
    assert all(r.start is None and r.exponent_milli is None for r in rows)
    assert report_runs(odd_documents.limit(0)).count() == 0
