"""Toxicity of whole texts by a weighted grammar of insulting and threatening clauses.

Word lists give the grammar its negators, reporting verbs, targets, linking
verbs, intentions, and English words for abuse and attacks.  Insults of other
languages are learned from labelled texts as word stems, since they come in
many endings.  Transducers (:mod:`sigframe.llm.transducers`) read each clause
that holds such a word: they tell insults and threats from other uses of their
words and mark them as negated, reported or aimed at someone.  A text's score
is the logistic function of the weights of its matched clauses.  The weights
are fitted to the labels, starting from the prior weights below, within bounds:
one insult or threat aimed at someone makes a text toxic, and a negated or
reported one weighs less.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sigframe.llm import transducers as t
from sigframe.llm.storage import stored

NEGATORS = "not no never isn't aren't wasn't don't nicht kein keine nie pas jamais nunca ni".split()
REPORTERS = "said says say told called quoted wrote claimed sagte dit dijo".split()
TARGETS = "you your you're he she they them him her du ihr sie tu vous toi usted ustedes".split()
LINKS = "am is are was were i'm he's she's they're such total fucking bist ist es son sont".split()
INTENTS = "will shall gonna going must should i'll we'll he'll they'll let's want wants werde wirst vais voy".split()
INSULTS = "idiot moron stupid loser scum trash worthless pathetic disgusting clown imbecile filth".split()
THREATS = "kill murder strangle stab shoot destroy".split()
KINDS = ({w: t.NEGATOR for w in NEGATORS} | {w: t.REPORTER for w in REPORTERS} | {w: t.TARGET for w in TARGETS}
         | {w: t.LINK for w in LINKS} | {w: t.INTENT for w in INTENTS})

CLAUSE = regex.compile(r"[.!?;:\n]+")
WORD = regex.compile(r"[\p{L}\p{M}']+")
FEATURES = [(kind, marks) for kind in t.SCORED for marks in t.MARK_SETS]
PRIOR = {t.INSULT: 5.0, t.HINT: 1.0, t.THREAT: 4.0, t.TARGETED: 0.5, t.NEGATED: -1.0, t.REPORTED: -0.5}
PRIOR_BIAS, PRIOR_STRENGTH = -3.0, 0.3
#: Kinds of words that a clause can be scored for; what labels teach about a word goes before the word lists.
TELLING = (*t.SCORED, t.ABUSE, t.ATTACK)
#: Least sum of weights for a text with one aimed insult or threat, and how much less a negated or reported one weighs.
CLEARLY_TOXIC, DISCOUNT = 0.1, 0.5
STEM_LENGTHS = range(4, 9)
SEVERAL = 3


def _stems(words: set[str]) -> set[str]:
    """The stems of a text's words, and with a star those that come in several endings."""
    endings = Counter(word[:n] for word in words for n in STEM_LENGTHS if len(word) >= n)
    return {*endings, *(stem + "*" for stem, n in endings.items() if n >= SEVERAL)}


def _count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    toxic, clean = Counter(), Counter()
    for batch in batches:
        for text, label in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
            (toxic if label else clean).update(_stems(set(WORD.findall((text or "").lower()))))
    stems = list(toxic)
    yield pa.RecordBatch.from_arrays(
        [pa.array(stems, pa.string()), pa.array([toxic[s] for s in stems], pa.float64())], names=["stem", "toxic"])
    stems = list(clean)
    yield pa.RecordBatch.from_arrays(
        [pa.array(stems, pa.string()), pa.array([-clean[s] for s in stems], pa.float64())], names=["stem", "toxic"])


def learn_stems(labelled: DataFrame) -> dict[str, str]:
    """Stems found in toxic texts and hardly in others, each as an insult or a hint.

    A stem with a star counts only in texts that have it with several endings:
    inflected insults pile up in a text, while a harmless word may share the stem.
    A stem is an insult if at most one in twenty of its texts is clean and
    chance would bring that about less than once in a thousand such tables,
    and a hint if one in five is and chance would bring it about less than ten
    times in one.  So few stems pass that the driver can hold them.
    """
    counts = labelled.mapInArrow(_count_stems, "stem string, toxic double").groupBy("stem").agg(
        F.sum(F.greatest("toxic", F.lit(0.0))).alias("toxic"), F.sum(-F.least("toxic", F.lit(0.0))).alias("clean"))
    rows, positive = labelled.agg(F.count("*"), F.sum("toxic")).first()
    share = ((positive or 0) + 1) / (rows + 2)
    chance = F.col("toxic") * math.log(1 / share) - F.col("clean") * math.log(20)
    tried = math.log(max(counts.where("toxic + clean >= 3").count(), 1))
    found = (counts.where((F.col("toxic") >= 3) & (F.col("clean") * 4 <= F.col("toxic")))
             .select("stem", chance.alias("surprise"), (F.col("clean") * 20 <= F.col("toxic")).alias("pure"))
             .where(F.col("surprise") > tried - math.log(10)).collect())
    grades: dict[str, str] = {}
    for row in found:
        grades[row.stem] = t.INSULT if row.pure and row.surprise > tried + math.log(1000) else t.HINT
    return grades


class Grammar:
    """Counts the kinds of matched clauses of a text."""

    def __init__(self, stems: dict[str, str]):
        self.read, self.index = t.clause_reader(), {f: i for i, f in enumerate(FEATURES)}
        self.stems = stems | {w: t.ABUSE for w in INSULTS} | {w: t.ATTACK for w in THREATS}
        self.finder = ahocorasick.Automaton()
        for stem in self.stems:
            self.finder.add_word(stem.rstrip("*"), stem)
        self.finder.make_automaton()

    def _kinds(self, words: set[str]) -> dict[str, str]:
        """The kind of each word of a text that is more than a plain word."""
        several, kinds = _stems(words), {}
        for word in words:
            stems = [word, *(word[:n] for n in STEM_LENGTHS if len(word) >= n)]
            found = {self.stems.get(s) for s in stems} | {self.stems.get(s + "*") for s in stems if s + "*" in several}
            kind = KINDS.get(word) or next((k for k in TELLING if k in found), None)
            if kind:
                kinds[word] = kind
        return kinds

    def features(self, text: str | None) -> np.ndarray:
        """log(1 + matched clauses) for each scored kind and set of marks."""
        found, text = np.zeros(len(FEATURES)), (text or "").lower()
        ends = [end for end, _ in self.finder.iter(text)]
        if not ends:
            return found
        kinds = self._kinds(set(WORD.findall(text)))
        if not set(TELLING) & set(kinds.values()):
            return found
        begin = at = 0
        for stop in [m.end() for m in CLAUSE.finditer(text)] + [len(text)]:
            if at < len(ends) and ends[at] < stop:
                for symbol in self.read([kinds.get(word, t.WORD) for word in WORD.findall(text[begin:stop])]):
                    found[self.index[symbol]] += 1
                while at < len(ends) and ends[at] < stop:
                    at += 1
            begin = stop
        return np.log1p(found)


def bounded(weights: np.ndarray) -> np.ndarray:
    """The weights moved as little as needed for a single aimed insult or threat to decide."""
    weights, at = weights.copy(), {feature: i for i, feature in enumerate(FEATURES)}
    least = (CLEARLY_TOXIC - weights[-1]) / math.log(2)
    for kind in (t.INSULT, t.THREAT):
        aimed = at[kind, frozenset({t.TARGETED})]
        weights[aimed] = max(weights[aimed], least)
        for marks in t.MARK_SETS:
            if marks & {t.NEGATED, t.REPORTED}:
                plain = weights[at[kind, marks - {t.NEGATED, t.REPORTED}]]
                weights[at[kind, marks]] = min(weights[at[kind, marks]], plain - DISCOUNT)
    return weights


def fit_weights(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression by bounded Newton steps around the prior weights; the last weight is the bias."""
    prior = np.array([PRIOR[kind] + sum(PRIOR[m] for m in marks) for kind, marks in FEATURES] + [PRIOR_BIAS])
    x, weights = np.hstack([features, np.ones((len(features), 1))]), prior.copy()
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (labels - p) - PRIOR_STRENGTH * (weights - prior)
        bend = (x * (p * (1 - p))[:, None]).T @ x + PRIOR_STRENGTH * np.eye(len(weights))
        step = np.linalg.solve(bend, slope)
        weights = bounded(weights + step * min(1.0, 4.0 / (np.abs(step).max() + 1e-12)))
    return weights


def _featurise(stems: dict[str, str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grammar = Grammar(stems)
        for batch in batches:
            rows = [grammar.features(text).tolist() for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(rows, pa.list_(pa.float64()))],
                                             names=["toxic", "features"])

    return run


def _score(stems: dict[str, str], weights: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grammar = Grammar(stems)
        for batch in batches:
            sums = [grammar.features(text) @ weights[:-1] + weights[-1] for text in batch.column("text").to_pylist()]
            scores = 1 / (1 + np.exp(-np.clip(np.array(sums, float), -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    return run


def toxicity_scores(docs: DataFrame, labels: DataFrame, fit_rows: int = 20_000) -> DataFrame:
    """doc_id and score (0 to 1) of every row of ``docs`` (doc_id, text).

    ``labels`` (doc_id, toxic 0/1) teaches stems and weights from about
    ``fit_rows`` labelled rows, chosen by a hash of doc_id.  Repeated rows of
    ``docs`` get a score each.
    Without any labels the word lists and prior weights decide.  Null and
    empty texts have no matched clause and get the lowest score.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    share = fit_rows / max(known.count(), 1)
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    labelled = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic"), "labelled")
    stems = learn_stems(labelled)
    found = labelled.mapInArrow(_featurise(stems), "toxic int, features array<double>").toPandas()
    features = np.array(found["features"].tolist(), float).reshape(-1, len(FEATURES))
    weights = fit_weights(features, found["toxic"].to_numpy(float))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(_score(stems, weights), "doc_id long, score double")


def is_held_out(doc_id) -> Column:
    """True for the fifth of the documents whose labels teach nothing, so that they can test the scores."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, learned from the labels of four fifths of them."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~is_held_out(F.col("doc_id")))
    scores = toxicity_scores(spark.read.parquet(f"{folder}/documents.parquet"), labels)
    return scores.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
