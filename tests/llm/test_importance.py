import hashlib
import math
import re
import zlib
from collections import Counter

from sigframe.llm.importance import draw_like_target


def features(text, max_words):
    words = [w for w in re.split(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()) if w]
    return words, [b" ".join(words[i:i + n]) for n in range(1, max_words + 1) for i in range(len(words) - n + 1)]


def draw_by_definition(docs, target, percent, min_words, max_words, buckets, seed):
    def count(texts):
        return Counter(zlib.crc32(f) % buckets for text in texts for f in features(text, max_words)[1])

    source, wanted = count(t for _, t in docs), count(target)
    s, t = sum(source.values()), sum(wanted.values())
    rows, candidates = {}, []
    for doc_id, text in docs:
        words, found = features(text, max_words)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * (s + buckets) / ((source[b] + 1) * (t + buckets))))
                 for b in (zlib.crc32(f) % buckets for f in found)]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))
        rows[doc_id] = [len(found), weight, score, None]
        if len(words) >= min_words:
            candidates.append((-score, doc_id))
    for rank, (_, doc_id) in enumerate(sorted(candidates)[:percent * len(candidates) // 100], 1):
        rows[doc_id][3] = rank
    return {doc_id: tuple(row) for doc_id, row in rows.items()}


def test_equals_the_definition(spark, documents):
    pool = "the Court found that water-levels rise über 40 metres in spring; ÉTÉ été x_y".split()
    docs = [(i, " ".join(pool[(i * k) % len(pool)] for k in range(1, i % 31))) for i in range(400)]
    docs += [(900, None), (901, ""), (902, "--"), (903, "word " * 60_000)]
    target = ["Water-levels rise in spring", None, "the spring"]
    items = spark.createDataFrame([(t,) for t in target], "text string")
    for max_words, buckets in ((1, 10_000), (3, 50)):
        found = draw_like_target(documents(docs), items, 30, 8, max_words, buckets, seed=7).collect()
        assert len(found) == len(docs)
        assert {r.doc_id: tuple(r)[1:] for r in found} == draw_by_definition(
            docs, target, 30, 8, max_words, buckets, 7)


def test_documents_like_the_target_are_drawn(spark, documents):
    docs = documents([(i, ("glacier moraine ice " if i % 10 == 0 else "market price coin ") * 10) for i in range(500)])
    target = spark.createDataFrame([("ice and moraine of a glacier",)] * 2_000, "text string")
    drawn = [r.doc_id for r in draw_like_target(docs, target).where("rank IS NOT NULL").collect()]
    assert len(drawn) == 50 and sum(i % 10 == 0 for i in drawn) > 40


def test_odd_documents(spark, odd_documents):
    nothing = spark.createDataFrame([], "text string")
    rows = draw_like_target(odd_documents, nothing, percent=100, min_words=1).collect()
    assert len(rows) == odd_documents.count()
    assert sorted(r.rank for r in rows if r.n_features) == list(range(1, 1 + sum(r.n_features > 0 for r in rows)))
    assert draw_like_target(odd_documents.limit(0), nothing).count() == 0
