"""Text quality without labels: heuristic labellers, their accuracies by EM, and a hashed linear scorer.

Six simple labellers vote good or bad on a text, or abstain.  None is always
right, and they overlap.  Expectation-maximisation over the votes of all
documents estimates how often each is right for good and for bad texts, and
from that how likely each pattern of votes means a good text.  These
probabilities are the labels of a linear scorer over hashed word shapes, which
also judges texts on which the labellers abstain or disagree.
"""

from __future__ import annotations

import operator
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BAD, GOOD, ABSTAIN = 0, 1, 2
SYMBOLS = regex.compile(r"[#$%&*|<>{}\[\]\\^~=@_!]")
PLAIN_WORD = regex.compile(r"[\"'(\[¿¡]*[\p{L}\p{M}\p{N}'’-]+[.,;:!?)\]\"']*")
SHAPES = [(regex.compile(r"\p{Lu}+"), "A"), (regex.compile(r"[\p{Ll}\p{Lo}\p{M}]+"), "a"), (regex.compile(r"\p{N}+"), "0"),
          (regex.compile(r"(.)\1+"), r"\1+")]
BUCKETS = 1 << 14
REPEATED = BUCKETS
HELD_WORDS = 300_000


def _vote(value: float, good: float, bad: float) -> int:
    """Good up to one limit, bad from the other, else an abstention."""
    if good < bad:
        return GOOD if value <= good else BAD if value >= bad else ABSTAIN
    return GOOD if value >= good else BAD if value <= bad else ABSTAIN


def votes(text: str, words: list[str]) -> list[int]:
    """What each labeller says; rates of short texts say little, so those get abstentions.

    All rates are those of the whole text.  The share of different words falls
    with length, so it is taken in blocks of 200 words, weighted by their length.
    """
    letters = max(sum(map(len, words)), 1)
    repeated = sum(map(operator.eq, words, words[1:])) / max(len(words) - 1, 1)
    different = sum(len(set(words[i:i + 200])) for i in range(0, len(words), 200))
    plain = sum(n for word, n in Counter(words).items() if PLAIN_WORD.fullmatch(word))
    return [
        _vote(len(SYMBOLS.findall(text)) / letters, 0.005, 0.03),
        _vote(sum(map(str.isupper, text)) / letters, 0.1, 0.4) if letters >= 30 else ABSTAIN,
        _vote(repeated, 0.05, 0.3) if len(words) >= 10 else ABSTAIN,
        _vote(different / len(words), 0.45, 0.3) if len(words) >= 50 else ABSTAIN,
        _vote(plain / len(words), 0.95, 0.7) if words else ABSTAIN,
        _vote(letters / max(len(words), 1), 12, 25) if len(words) >= 3 else ABSTAIN,
    ]


LABELLERS = 6


class ShapeBuckets(dict):
    """The hash bucket of each word's shape: its runs of capitals, small letters, digits and signs."""

    def __missing__(self, word: str) -> int:
        if len(self) > HELD_WORDS:
            self.clear()
        shape = word
        for pattern, sign in SHAPES:
            shape = pattern.sub(sign, shape)
        bucket = self[word] = xxhash.xxh32_intdigest(shape) % BUCKETS
        return bucket


def features(words: list[str], buckets: ShapeBuckets) -> dict[int, float]:
    """Square root of each bucket's share of the words, and of the words that repeat the one before."""
    counts = Counter(map(buckets.__getitem__, words))
    counts[REPEATED] = sum(map(operator.eq, words, words[1:]))
    return {bucket: (n / len(words)) ** 0.5 for bucket, n in counts.items() if n}


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vote patterns of all texts, counted, and the features of the chosen ones."""
    patterns, buckets = Counter(), ShapeBuckets()
    schema = pa.schema([("pattern", pa.int32()), ("n", pa.int64()), ("buckets", pa.list_(pa.int32())),
                        ("shares", pa.list_(pa.float32()))])
    for batch in batches:
        rows = []
        for text, chosen in zip(batch.column("text"), batch.column("chosen").to_pylist()):
            words = (text.as_py() or "").split()
            pattern = sum(vote * 3 ** i for i, vote in enumerate(votes(text.as_py() or "", words)))
            patterns[pattern] += 1
            if chosen and words:
                found = features(words, buckets)
                rows.append({"pattern": pattern, "n": 0, "buckets": list(found), "shares": list(found.values())})
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=schema)
    yield pa.RecordBatch.from_pylist([{"pattern": p, "n": n} for p, n in patterns.items()], schema=schema)


def estimate_labels(cast: np.ndarray, counts: np.ndarray, steps: int = 100) -> np.ndarray:
    """Probability of a good text for each pattern of votes, by expectation-maximisation.

    Starts from the majority of votes.  A labeller's accuracy is estimated
    for good and bad texts apart, from texts on which it votes.
    """
    good = (1 + (cast == GOOD).sum(axis=1)) / (2 + (cast != ABSTAIN).sum(axis=1))
    for _ in range(steps):
        share, odds = (good @ counts + 1) / (counts.sum() + 2), 0.0
        for vote in (GOOD, BAD):
            said = cast == vote
            given_good = ((good * counts) @ said + 1) / ((good * counts) @ (cast != ABSTAIN) + 2)
            given_bad = (((1 - good) * counts) @ said + 1) / (((1 - good) * counts) @ (cast != ABSTAIN) + 2)
            odds = odds + said @ np.log(given_good / given_bad)
        good = 1 / (1 + np.exp(-np.clip(odds + np.log(share / (1 - share)), -30, 30)))
    return good


def fit_scorer(rows: list[tuple[list[int], list[float]]], labels: np.ndarray, steps: int = 300) -> np.ndarray:
    """Weights of the hashed features, the bias last, by logistic regression on uncertain labels."""
    weights = np.zeros(BUCKETS + 2)
    if not rows:
        return weights
    row = np.repeat(np.arange(len(rows)), [len(b) + 1 for b, _ in rows])
    column = np.concatenate([[*b, BUCKETS + 1] for b, _ in rows]).astype(int)
    value = np.concatenate([[*s, 1.0] for _, s in rows])
    scale = np.full(len(weights), 1e-8)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.bincount(row, value * weights[column], len(rows))))
        slope = np.bincount(column, value * (labels - p)[row], len(weights)) / len(rows) - 1e-5 * weights
        scale += slope * slope
        weights += 0.5 * slope / np.sqrt(scale)
    return weights


def train_scorer(docs: DataFrame, fit_rows: int = 10_000) -> np.ndarray:
    """Weights learned from ``docs`` (doc_id, text).

    The votes of all documents are counted; the scorer is fitted to about
    ``fit_rows`` of them, chosen by a hash of doc_id.
    """
    share = fit_rows / max(docs.count(), 1)
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000
    found = docs.select("text", chosen.alias("chosen")).mapInArrow(
        _examples, "pattern int, n long, buckets array<int>, shares array<float>")
    totals = found.groupBy("pattern").agg(F.sum("n").alias("n"), F.collect_list(
        F.when(F.col("buckets").isNotNull(), F.struct("buckets", "shares"))).alias("rows")).collect()
    cast = np.array([[row.pattern // 3 ** i % 3 for i in range(LABELLERS)] for row in totals]).reshape(-1, LABELLERS)
    good = estimate_labels(cast, np.array([row.n for row in totals], float))
    rows = [(x.buckets, x.shares) for row in totals for x in row.rows]
    return fit_scorer(rows, np.repeat(good, [len(row.rows) for row in totals]))


def text_scores(texts: list[str | None], weights: np.ndarray, buckets: ShapeBuckets) -> np.ndarray:
    """How likely each text is good; texts without words score zero."""
    found = np.zeros(len(texts))
    for i, text in enumerate(texts):
        words = (text or "").split()
        if words:
            held = features(words, buckets)
            total = weights[list(held)] @ np.fromiter(held.values(), float, len(held)) + weights[-1]
            found[i] = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
    return found


def _score(weights: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets = ShapeBuckets()
        for batch in batches:
            scores = text_scores(batch.column("text").to_pylist(), weights, buckets)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], names=["doc_id", "score"])

    return run


def _keep(weights: np.ndarray, least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets = ShapeBuckets()
        for batch in batches:
            yield batch.filter(pa.array(text_scores(batch.column("text").to_pylist(), weights, buckets) >= least))

    return run


def quality_scores(docs: DataFrame, fit_rows: int = 10_000) -> DataFrame:
    """doc_id and score (0 to 1, higher is better) of every row of ``docs`` (doc_id, text).

    Null and empty texts score zero; repeated rows are scored alike.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(_score(train_scorer(texts, fit_rows)), "doc_id long, score double")


def good_documents(docs: DataFrame, least: float = 0.5, fit_rows: int = 10_000) -> DataFrame:
    """The rows of ``docs``, with all their columns, that score at least ``least``."""
    return docs.mapInArrow(_keep(train_scorer(docs, fit_rows), least), docs.schema)


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents; ``quality`` is 1 for those worth keeping."""
    scores = quality_scores(spark.read.parquet(f"{folder}/documents.parquet"))
    return scores.withColumn("quality", (F.col("score") >= 0.5).cast("int"))
