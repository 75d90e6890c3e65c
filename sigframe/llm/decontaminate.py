"""Benchmark items that leaked into training texts, by BM25 with block maxima.

The items are the indexed documents and every passage of every text is a
query.  A score is the share of an item's own BM25 score that the passage's
words reach, so one threshold serves short and long items.

The items are cut into blocks, and the index keeps each word's largest weight
per block.  A passage whose words' largest weights don't add up to the
threshold in a block can't reach it with any item of the block, and the block
is skipped.  Only the posting lists of the remaining blocks are read.  This is
the skipping rule of block-max WAND, applied to all passages of a batch at once.

Retrieved items are verified: the passage must hold most five-word shingles
of the item, and the words of its question and of its answer, which is the
item's last sentence, in order.  One changed word breaks five shingles, which
can be most of a short item, so an item with a single changed word counts as
held whatever its shingles say.  A one-word answer must be there as it is.
Question and answer may also stand apart, each with most of its own shingles.

Large benchmarks are indexed in parts of bounded size, each of which all texts
are held against.  Word frequencies and the mean length are those of the whole
benchmark, so scores don't depend on the parts.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigframe.llm.storage import stored

K1, B = 1.2, 0.75
BLOCK_ITEMS = 8
PART_ITEMS = 1_000
MIN_CHUNK = 64
SHINGLE = 5
WORD = re.compile(r"\w+")
SENTENCE_END = re.compile(r"(?<=[.!?])\s+|\n+")


def shingles(words: list[str]) -> set[tuple[str, ...]]:
    """All runs of five words; shorter sequences are one run."""
    size = min(SHINGLE, len(words))
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if words else set()


def question_and_answer(text: str) -> tuple[list[str], list[str]]:
    """The words of an item's last sentence, and those before it; one sentence is all question."""
    sentences = [words for words in (WORD.findall(s.lower()) for s in SENTENCE_END.split(text)) if words]
    if len(sentences) < 2:
        return (sentences or [[]])[0], []
    return [word for s in sentences[:-1] for word in s], sentences[-1]


def edits_by_end(part: np.ndarray, passage: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Fewest words changed, added or lost between ``part`` and a stretch of the passage, by the stretch's end.

    ``start`` holds what it costs to begin at each position.
    """
    costs, at = start, np.arange(len(passage) + 1)
    for word in part:
        lost = costs + 1
        lost[1:] = np.minimum(lost[1:], costs[:-1] + (passage != word))
        costs = np.minimum.accumulate(lost - at) + at
    return costs


class ItemIndex:
    """An inverted index of benchmark items with the largest weight of each word and block.

    ``benchmark`` has the number of items, their mean length and how many hold
    each word, if ``items`` are only a part of them.
    """

    def __init__(self, items: list[tuple[int, str]], min_score: float, min_overlap: float,
                 benchmark: tuple[int, float, dict[str, int]] | None = None):
        self.min_score, self.min_overlap = min_score, min_overlap
        self.items = [(item_id, *question_and_answer(text)) for item_id, text in items]
        words = [question + answer for _, question, answer in self.items]
        self.chunk = max([MIN_CHUNK, *map(len, words)])
        self.terms = {word: i for i, word in enumerate(sorted({word for ws in words for word in ws}))}
        total, mean_length, frequency = benchmark or (
            len(words), sum(map(len, words)) / max(len(words), 1), Counter(word for ws in words for word in set(ws)))
        self.blocks = -(-len(words) // BLOCK_ITEMS)
        self.highest = np.zeros((len(self.terms), self.blocks), np.float32)
        postings = []
        for item, ws in enumerate(words):
            length = K1 * (1 - B + B * len(ws) / mean_length)
            weights = {word: math.log(1 + (total - frequency[word] + 0.5) / (frequency[word] + 0.5)) * n * (K1 + 1)
                       / (n + length) for word, n in Counter(ws).items()}
            own = sum(weights.values())
            for word, weight in weights.items():
                term, block = self.terms[word], item // BLOCK_ITEMS
                postings.append((block * len(self.terms) + term, item, weight / own))
                self.highest[term, block] = max(self.highest[term, block], weight / own)
        postings.sort()
        self.lists = np.array([p[0] for p in postings], np.int64)
        self.posted = np.array([p[1] for p in postings], np.int64)
        self.weights = np.array([p[2] for p in postings])

    def _scores(self, terms: np.ndarray, block: int) -> np.ndarray:
        """Scores of a block's items for a passage with these terms."""
        keys = block * len(self.terms) + terms
        begin = np.searchsorted(self.lists, keys)
        lengths = np.searchsorted(self.lists, keys + 1) - begin
        at = np.arange(lengths.sum()) + np.repeat(begin - np.cumsum(lengths) + lengths, lengths)
        return np.bincount(self.posted[at] - block * BLOCK_ITEMS, self.weights[at], BLOCK_ITEMS)

    def search(self, texts: list[str | None]) -> list[dict[int, tuple[float, float, float]]]:
        """For each text, the leaked items with their best score and overlaps of question and answer."""
        found: list[dict] = [{} for _ in texts]
        words = [WORD.findall((text or "").lower()) for text in texts]
        # A text's chunks are as long as the longest item; two in a row are a passage.
        sizes = [len(ws) // self.chunk + 2 for ws in words]
        first = np.cumsum([0, *sizes])
        width, parts = len(self.terms), []
        for ws, begin in zip(words, first):
            terms = np.fromiter(map(self.terms.get, ws, repeat(-1)), np.int64, len(ws))
            chunks = begin + np.arange(len(ws)) // self.chunk
            parts.append((chunks * width + terms)[terms >= 0])
        pairs = np.unique(np.concatenate(parts)) if parts else np.zeros(0, np.int64)
        if not len(pairs):
            return found
        chunk, term = np.divmod(pairs, width)
        filled, starts = np.unique(chunk, return_index=True)
        bounds = np.zeros((first[-1] + 1, self.blocks), np.float32)
        bounds[filled] = np.add.reduceat(self.highest[term], starts, axis=0)
        passages, blocks = np.nonzero(bounds[:-1] + bounds[1:] >= self.min_score * (1 - 1e-5))
        for passage, block in zip(passages.tolist(), blocks.tolist()):
            text = int(np.searchsorted(first, passage, side="right")) - 1
            if passage + 1 == first[text + 1]:
                continue
            lo, hi = np.searchsorted(chunk, [passage, passage + 2])
            terms = np.unique(term[lo:hi])
            if self.highest[terms, block].sum() < self.min_score * (1 - 1e-5):
                continue
            scores = self._scores(terms, block)
            for item in np.flatnonzero(scores >= self.min_score * (1 - 1e-9)) + block * BLOCK_ITEMS:
                item_id, question, answer = self.items[item]
                begin = (passage - first[text]) * self.chunk
                held = words[text][begin:begin + 2 * self.chunk]
                overlaps = self._held(question, answer, held)
                if overlaps:
                    best = (float(scores[item - block * BLOCK_ITEMS]), *overlaps)
                    found[text][item_id] = max(best, found[text].get(item_id, best))
        return found

    def _held(self, question: list[str], answer: list[str], passage: list[str]) -> tuple[float, float] | None:
        """The shares of question and answer that the passage holds, or None if it doesn't hold the item."""
        apart = self._overlap(question, passage), self._overlap(answer, passage)
        if min(apart) >= self.min_overlap:
            return apart
        item = question + answer
        most = self._overlap(item, passage) >= self.min_overlap
        one_may_change = len(item) - 1 >= self.min_overlap * len(item)
        if not most and not (one_may_change and len(set(item).difference(passage)) <= 1):
            return None
        there, asked, answered = (np.array([self.terms.get(word, -1) for word in ws], np.int64)
                                  for ws in (passage, question, answer))
        costs = edits_by_end(asked, there, np.zeros(len(there) + 1, np.int64))
        edits = [int(costs.min()), 0]
        if apart[1] < 1:
            edits[1] = int(edits_by_end(answered, there, costs).min()) - edits[0]
        for part, changed, least in zip((question, answer), edits, (1, len(answer) > 1)):
            if changed > max((1 - self.min_overlap) * len(part), least):
                return None
        if not most and sum(edits) > 1:
            return None
        return tuple(max(share, 1 - changed / max(len(part), 1))
                     for share, changed, part in zip(apart, edits, (question, answer)))

    @staticmethod
    def _overlap(part: list[str], passage: list[str]) -> float:
        wanted = shingles(part)
        size = min(SHINGLE, len(part))
        there = {tuple(passage[i:i + size]) for i in range(len(passage) - size + 1)}
        return len(wanted & there) / len(wanted) if wanted else 1.0


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each item's different words with their number of times."""
    for batch in batches:
        for part, text in zip(batch.column("part").to_pylist(), batch.column("text").to_pylist()):
            counts = Counter(WORD.findall(text.lower()))
            yield pa.RecordBatch.from_arrays(
                [pa.array([part] * len(counts), pa.int64()), pa.array(list(counts), pa.string()),
                 pa.array(list(counts.values()), pa.int64())], names=["part", "word", "times"])


def item_indexes(items: DataFrame, min_score: float, min_overlap: float) -> Iterator[ItemIndex]:
    """Indexes of all items with words, each over about ``PART_ITEMS`` of them."""
    usable = items.where(F.col("text").rlike(r"\w")).select("item_id", "text")
    total = usable.count()
    parts = max(1, math.ceil(total / PART_ITEMS))
    dealt = usable.withColumn("part", F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)))
    if parts > 1:
        counted = (dealt.mapInArrow(_item_words, "part long, word string, times long")
                   .groupBy("part", "word").agg(F.count("*").alias("items"), F.sum("times").alias("times")))
        words = counted.groupBy("word").agg(F.sum("items").alias("items"), F.sum("times").alias("times"))
        frequencies = stored(counted.select("part", "word").join(words, "word"), "item-words")
        mean_length = words.agg(F.sum("times")).first()[0] / total
    for part in range(parts):
        rows = dealt.where(F.col("part") == part).collect()
        if rows:
            benchmark = None if parts == 1 else (
                total, mean_length, {row.word: row["items"] for row in frequencies.where(F.col("part") == part).collect()})
            yield ItemIndex([(row.item_id, row.text) for row in rows], min_score, min_overlap, benchmark)


def _leaks(index):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                found = index.value.search(part.column("text").to_pylist())
                rows = [(doc, item, *best) for doc, items in zip(part.column("doc_id").to_pylist(), found)
                        for item, best in items.items()]
                columns = list(zip(*rows)) or [[]] * 5
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                     *(pa.array(c, pa.float64()) for c in columns[2:])],
                    names=["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

    return run


def _clean(index):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                yield part.filter(pa.array([not items for items in index.value.search(part.column("text").to_pylist())]))

    return run


def find_leaks(docs: DataFrame, items: DataFrame, min_score: float = 0.6, min_overlap: float = 0.8) -> DataFrame:
    """The items (item_id, text) that each row of ``docs`` (doc_id, text) holds.

    Returns doc_id, item_id, the passage's score and the shares of the
    question and the answer it holds, by shingles or by words in order,
    whichever is larger.  Case and punctuation don't
    count.  Null and empty texts hold nothing, and items without words are
    never held.
    """
    spark, texts = docs.sparkSession, docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"
    found = spark.createDataFrame([], schema)
    for index in item_indexes(items, min_score, min_overlap):
        found = found.unionByName(texts.mapInArrow(_leaks(spark.sparkContext.broadcast(index)), schema))
    return found


def without_leaks(docs: DataFrame, items: DataFrame, min_score: float = 0.6, min_overlap: float = 0.8) -> DataFrame:
    """The rows of ``docs``, with all their columns, that hold none of the items."""
    for index in item_indexes(items, min_score, min_overlap):
        docs = docs.mapInArrow(_clean(docs.sparkSession.sparkContext.broadcast(index)), docs.schema)
    return docs


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in any document."""
    return find_leaks(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
