"""Periodic runs in documents: stretches in which the same words come round again and again.

A run of period q is a maximal pair: the words from its start on and those
from q words later agree for the run's length less q, differ after that, and
have different words on their left.  Maximal pairs are read off the suffixes
of a text, sorted with the length of the prefix that neighbours share.  The
intervals of suffixes sharing a prefix form a tree, built from the longest
prefixes up.  Each interval keeps its suffixes in text order, each in the
class of the word on its left.  Where two intervals join, suffixes from
different ones share exactly the joint prefix, so neighbours in text order of
different classes are maximal pairs.  Those close enough together for the
length of their prefix are runs; nothing has to be extended.

Texts are independent of each other, so nothing is shuffled.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Texts are sorted together up to this many words, which bounds a task's memory.
SORTED_WORDS = 400_000
RUNS = "array<struct<start:long,length:long,period:long>>"


class WordNumbers(dict):
    """Numbers words in the order in which they are first seen."""

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number


def prefix_ranks(words: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    """Ranks of all suffixes by their first 1, 2, 4, ... words, until all differ.

    ``ends`` holds, for each word, the end of its text.  Suffixes share a rank
    exactly if they belong to one text and agree in that many words.
    """
    keys = ends.astype(np.int64) * (int(words.max()) + 1) + words
    order = np.argsort(keys, kind="stable")
    rank = np.empty(len(words), np.int32)
    known, width = [], 1
    fresh = np.flatnonzero(np.diff(keys[order], prepend=-1))
    rank[order] = np.repeat(fresh, np.diff(fresh, append=len(order)))
    while True:
        known.append(rank)
        alike = np.bincount(rank, minlength=len(rank))[rank] > 1
        open_ = np.flatnonzero(alike)
        if not len(open_):
            return known
        after = open_ + width
        inside = after < ends[open_]
        follows = np.where(inside, rank[np.where(inside, after, 0)] + 1, 0)
        keys = rank[open_].astype(np.int64) << 32 | follows
        order = np.argsort(keys, kind="stable")
        keys, group = keys[order], rank[open_[order]]
        at = np.arange(len(keys))
        first_of_group = np.maximum.accumulate(np.where(np.diff(group, prepend=-1) != 0, at, 0))
        first_alike = np.maximum.accumulate(np.where(np.diff(keys, prepend=-1) != 0, at, 0))
        rank = rank.copy()
        rank[open_[order]] = group + first_alike - first_of_group
        width *= 2


def shared_prefixes(ranks: list[np.ndarray], ends: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Number of words that the suffixes ``left`` and ``right`` have in common."""
    length = np.zeros(len(left), np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        a, b = left + length, right + length
        inside = (a < ends[left]) & (b < ends[right])
        same = inside & (ranks[level][np.where(inside, a, 0)] == ranks[level][np.where(inside, b, 0)])
        length[same] += 1 << level
    return length


def maximal_pairs(suffixes: list[int], shared: list[int], classes: np.ndarray, repeats: int) -> Iterator[tuple]:
    """Maximal pairs (start, later start, words shared) at most 1/``repeats`` of the shared words apart.

    ``suffixes`` are in sorted order, ``shared`` has the words that each
    shares with the one before it, and ``classes`` the word left of each.
    """
    def is_run(start: int, later: int, length: int) -> bool:
        return (later - start) * repeats <= length and classes[start] != classes[later]

    def joined(one: list[int], other: list[int], length: int) -> Iterator[tuple]:
        few, many = (one, other) if len(one) < len(other) else (other, one)
        for before, start, after in zip([-1, *few], few, [*few[1:], few[-1] + length + 1]):
            at = bisect_left(many, start)
            if at and before < many[at - 1] and is_run(many[at - 1], start, length):
                yield many[at - 1], start, length
            if at < len(many) and many[at] < after and is_run(start, many[at], length):
                yield start, many[at], length
        if len(few) == 1:
            many.insert(bisect_left(many, few[0]), few[0])
        else:
            many.extend(few)
            many.sort()
        stack[-1][1] = many

    stack: list[list] = [[0, []]]
    pending = [suffixes[0]]
    for suffix, length in zip([*suffixes[1:], None], [*shared, 0]):
        # Close the intervals whose prefix is longer than what the next suffix shares.
        while stack[-1][0] > length:
            depth = stack[-1][0]
            yield from joined(stack[-1][1], pending, depth)
            pending = stack.pop()[1]
        if suffix is None:
            return
        if stack[-1][0] < length:
            stack.append([length, pending])
        else:
            yield from joined(stack[-1][1], pending, length)
        pending = [suffix]


def find_runs(texts: list[list[bytes]], min_words: int, min_repeats: int) -> list[list[tuple[int, int, int]]]:
    """The runs (start, length, period) of each text, by start, then period."""
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    if not sizes.sum():
        return found
    numbers = WordNumbers()
    words = np.fromiter((numbers[w] for text in texts for w in text), np.int64, int(sizes.sum()))
    borders = np.cumsum(sizes)
    ends = np.repeat(borders, sizes)
    ranks = prefix_ranks(words, ends)
    # Only suffixes that share two words with another can share more.
    alike = np.flatnonzero(np.bincount(ranks[min(1, len(ranks) - 1)], minlength=len(words))[
        ranks[min(1, len(ranks) - 1)]] > 1)
    if not len(alike):
        return found
    order = alike[np.argsort(ranks[-1][alike], kind="stable")]
    shared = np.concatenate([[0], shared_prefixes(ranks, ends, order[:-1], order[1:])])
    shared[shared < min_repeats - 1] = 0
    classes = np.concatenate([[-1], words[:-1]])
    classes[borders[:-1][borders[:-1] < len(words)]] = -1
    cuts = np.append(np.flatnonzero(shared == 0), len(order))
    # An interval can only hold a run if some of its suffixes lie close enough together.
    group = np.repeat(np.arange(len(cuts) - 1), np.diff(cuts))
    by_place = np.lexsort((order, group))
    gaps = np.diff(order[by_place], prepend=0)
    gaps[cuts[:-1]] = len(words) + 1
    close = np.minimum.reduceat(gaps, cuts[:-1]) * (min_repeats - 1) <= np.maximum.reduceat(shared, cuts[:-1])
    for low, high in zip(cuts[:-1][close].tolist(), cuts[1:][close].tolist()):
        text = int(np.searchsorted(borders, order[low], side="right"))
        offset = int(borders[text] - sizes[text])
        for a, b, length in maximal_pairs(order[low:high].tolist(), shared[low + 1:high].tolist(),
                                          classes, min_repeats - 1):
            if length + b - a >= min_words:
                found[text].append((a - offset, length + b - a, b - a))
    for runs in found:
        runs.sort(key=lambda run: (run[0], run[2]))
    return found


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by spaces, each run cut down to its first period."""
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(kept)]
    return b" ".join(words)


def _collapse(min_words: int, min_repeats: int):
    run_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def result(ids: list, texts: list[list[bytes]]) -> pa.RecordBatch:
        runs = find_runs(texts, min_words, min_repeats)
        rows = [[dict(zip(("start", "length", "period"), run)) for run in found] for found in runs]
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(rows, run_type),
             pa.array(map(without_repeats, texts, runs), pa.binary()).cast(pa.string())],
            names=["doc_id", "runs", "collapsed"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, held = [], [], 0
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                ids.append(doc_id.as_py())
                texts.append((text.as_py() or b"").split())
                held += len(texts[-1])
                if held >= SORTED_WORDS:
                    yield result(ids, texts)
                    ids, texts, held = [], [], 0
            if ids:
                yield result(ids, texts)

    return run


def collapse_runs(docs: DataFrame, min_words: int = 6, min_repeats: int = 4) -> DataFrame:
    """The periodic runs of each text of ``docs`` (doc_id, text), and the text with each run cut to one period.

    Words are separated by ASCII white space and compared as they are.  A run
    has a smallest period, at least ``min_words`` words and ``min_repeats``
    times its period, and no neighbouring word continues it.  Returns doc_id,
    ``runs`` (start, length, period; by start, then period) and ``collapsed``,
    the words left joined by single spaces.  One row per row of ``docs``,
    repeated ones included; null and empty texts have no runs and collapse to
    an empty text.
    """
    if min_repeats < 2:
        raise ValueError("a run repeats its period at least twice")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(_collapse(min_words, min_repeats), f"doc_id long, runs {RUNS}, collapsed string")


def strongest_run(runs: str | Column) -> Column:
    """The run that repeats its period most often; of equal ones the first, then the shortest period."""
    column = F.col(runs) if isinstance(runs, str) else runs

    def better(best: Column, run: Column) -> Column:
        # Lengths over periods, compared as whole numbers: length x other period.
        return F.when(best.isNull() | (run.length * best.period > best.length * run.period), run).otherwise(best)

    return F.aggregate(column, F.lit(None).cast("struct<start:long,length:long,period:long>"), better)


def report_runs(docs: DataFrame) -> DataFrame:
    """One row per document: how many runs it has, the strongest one, and digests of all runs and the text left.

    ``runs_sha256`` covers the lines ``start,length,period`` of all runs,
    ``collapsed_sha256`` the collapsed text.  Without a run, the columns of
    the strongest run are null.
    """
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return collapse_runs(docs).withColumn("best", strongest_run("runs")).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(F.expr("(1000 * best.length) div best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
