"""Long passages that different documents share, by a sparse suffix array.

A full suffix array has an entry for every word of the corpus.  Here only the
suffixes at minimisers are kept: of every ``words - GRAM + 1`` consecutive
positions, the one whose first ``GRAM`` words have the smallest fingerprint.
A passage of ``words`` words selects the same position wherever it stands, so
no shared passage is lost.

1. Suffixes whose first ``GRAM`` words occur in one text only have no
   neighbour that matters, and go no further.
2. The others are brought together by those words, each with the words around
   it.  They are sorted, and neighbours are compared word by word: to the
   right in the order of what follows, to the left in the order of what comes
   before.  Two suffixes share a passage if they agree far enough on both sides.
3. Matches in one text that overlap merge into the longest shared passage.

Words that very many suffixes start with would fill a task.  Their passages
are told apart by all of their words at once, as two fingerprints, and of equal
ones in a batch of texts only one is sent on.  Copies of a text take part once
and get the same passages.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigframe.llm.storage import stored
from sigframe.llm.wordprints import Fingerprints, WordCodes, minimisers, text_key

GRAM = 20


def _suffixes(words: int):
    """The first words of each text's kept suffixes, as a fingerprint, and how many suffixes start with them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, prints = WordCodes(), Fingerprints()
        for batch in batches:
            keys, found, times = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for key, text in zip(batch.column("key").to_pylist(), batch.column("text")):
                grams = prints.runs(codes.of((text.as_py() or b"").split()), GRAM)
                distinct, counts = np.unique(grams[np.unique(minimisers(grams, words - GRAM + 1))], return_counts=True)
                found.append(distinct)
                times.append(counts)
                keys.append(np.full(len(distinct), key, np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(keys)), pa.array(np.concatenate(found).view(np.int64)),
                 pa.array(np.concatenate(times).astype(np.int32))], names=["key", "gram", "times"])

    return run


#: A suffix, or a whole passage, on its way to those that start alike.  ``starts`` are the places of the
#: passages it stands for.  A suffix has its surrounding words, ``left`` of them before it; a whole passage
#: has a second fingerprint instead.  ``known`` ones have an equal in another text of their batch.
SENT_SCHEMA = "meeting long, key long, starts array<int>, left int, around binary, second long, known boolean"
SENT = pa.schema([("meeting", pa.int64()), ("key", pa.int64()), ("starts", pa.list_(pa.int32())), ("left", pa.int32()),
                  ("around", pa.binary()), ("second", pa.int64()), ("known", pa.bool_())])


def _send(words: int):
    """Each text's suffixes that have a neighbour in another text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, other_codes, prints = WordCodes(), WordCodes(seed=1), Fingerprints()
        for batch in batches:
            rows, whole = [], {}
            columns = (batch.column(c) for c in ("text", "grams", "common"))
            for key, text, grams, common in zip(batch.column("key").to_pylist(), *columns):
                found = text.as_py().split()
                sequence = codes.of(found)
                grams, common = (x.values.to_numpy().view(np.uint64) for x in (grams, common))
                firsts = prints.runs(sequence, GRAM)
                chosen = minimisers(firsts, words - GRAM + 1)
                # Consecutive passages select the same suffix until a smaller one comes in sight.
                begin = np.flatnonzero(np.diff(chosen, prepend=-1))
                end = np.append(begin[1:], len(chosen))
                for a, b in zip(*(x[np.isin(firsts[chosen[begin]], grams)].tolist() for x in (begin, end))):
                    at = int(chosen[a])
                    rows.append((int(firsts[at].view(np.int64)), key, range(a, b), at - a, b" ".join(found[a:b - 1 + words]),
                                 None, False))
                if len(common):
                    at = np.flatnonzero(np.isin(firsts[chosen], common))
                    pairs = (prints.runs(x, words)[at].view(np.int64).tolist() for x in (sequence, other_codes.of(found)))
                    for start, *passage in zip(at.tolist(), *pairs):
                        whole.setdefault(tuple(passage), {}).setdefault(key, []).append(start)
            for (first, second), texts in whole.items():
                for n, (key, starts) in enumerate(texts.items()):
                    # The others' match is settled, so they may go to any task.
                    rows.append((first if n == 0 else key, key, starts, None, None, second, len(texts) > 1))
            yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), SENT)],
                                             schema=SENT) if rows else SENT.empty_table().to_batches()[0]

    return run


def _agreement(rows: np.ndarray) -> np.ndarray:
    """For every depth and row, the number of the group of rows that agree in so many first columns.

    Rows that agree stand together in sorted order, so a group ends where
    two neighbours have less in common.
    """
    order = np.argsort(np.ascontiguousarray(rows.astype(">u4")).view(f"V{4 * rows.shape[1]}").ravel(), kind="stable")
    same = rows[order[1:]] == rows[order[:-1]]
    common = np.where(same.all(axis=1), rows.shape[1], same.argmin(axis=1))
    groups = np.zeros((rows.shape[1] + 1, len(rows)), np.int64)
    groups[:, order[1:]] = np.cumsum(common < np.arange(rows.shape[1] + 1)[:, None], axis=1)
    return groups


def _in_several_texts(group: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each row's group has rows of more than one key."""
    _, which = np.unique(group, return_inverse=True)
    low, high = np.full(len(group), np.iinfo(np.int64).max), np.full(len(group), np.iinfo(np.int64).min)
    np.minimum.at(low, which, keys)
    np.maximum.at(high, which, keys)
    return (low < high)[which]


def _shared_around(part: pa.Table, words: int) -> np.ndarray:
    """Whether each passage around the suffixes in ``part`` stands in several texts, compared word by word."""
    numbers = defaultdict(count(1).__next__)
    around = [text.split() for text in part["around"].to_pylist()]
    flat = np.fromiter((numbers[word] for text in around for word in text), np.int64)
    end = np.cumsum([len(text) for text in around])
    begin, left = np.append(0, end[:-1]), part["left"].to_numpy()
    middle, step = (begin + left)[:, None], np.arange(words)
    after, before = middle + step, middle - 1 - step[:words - GRAM]
    following = _agreement(np.where(after < end[:, None], flat[np.minimum(after, len(flat) - 1)], 0))
    preceding = _agreement(np.where(before >= begin[:, None], flat[np.maximum(before, 0)], 0))
    passages = pc.list_value_length(part["starts"]).to_numpy()
    row = np.repeat(np.arange(len(around)), passages)
    reach = left[row] - (np.arange(len(row)) - np.repeat(np.cumsum(passages) - passages, passages))
    size = len(around) + 1
    group = (reach * size + following[words - reach, row]) * size + preceding[reach, row]
    return _in_several_texts(group, part["key"].to_numpy()[row])


def _shared_whole(part: pa.Table) -> np.ndarray:
    """Whether each row's whole passage stands in several texts."""
    pairs = np.stack([part["meeting"].to_numpy(), part["second"].to_numpy()], axis=1)
    _, group = np.unique(pairs, axis=0, return_inverse=True)
    shared = part["known"].to_numpy() | _in_several_texts(group.ravel(), part["key"].to_numpy())
    return np.repeat(shared, pc.list_value_length(part["starts"]).to_numpy())


def _compare(words: int):
    """The places of shared passages, from rows in the order of ``meeting``."""
    def matches(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        suffix = pc.is_valid(rows["around"])
        for part, shared in ((rows.filter(suffix), lambda part: _shared_around(part, words)),
                             (rows.filter(pc.invert(suffix)), _shared_whole)):
            if part.num_rows:
                keys = np.repeat(part["key"].to_numpy(), pc.list_value_length(part["starts"]).to_numpy())
                found = shared(part)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[found]), pc.list_flatten(part["starts"]).combine_chunks().filter(pa.array(found))],
                    names=["key", "at"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            if not batch.num_rows:
                continue
            # The last group may go on in the next batch.
            meeting = batch.column("meeting").to_numpy()
            cut = int(np.searchsorted(meeting, meeting[-1]))
            if held and (cut or held[-1].column("meeting")[-1].as_py() != meeting[0]):
                yield from matches(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                held = []
            elif cut:
                yield from matches(pa.Table.from_batches([batch.slice(0, cut)]))
            held.append(batch.slice(cut))
        if held:
            yield from matches(pa.Table.from_batches(held))

    return run


def _merge(words: int):
    """Each longest run of words that overlapping matches cover, as start and length."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, starts, lengths = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for key, matches in zip(batch.column("key").to_pylist(), batch.column("matches")):
                at = np.sort(matches.values.to_numpy())
                first = np.flatnonzero(np.diff(at, prepend=-words - 1) > words)
                keys.append(np.full(len(first), key, np.int64))
                starts.append(at[first])
                lengths.append(at[np.append(first[1:], len(at)) - 1] + words - at[first])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(x).astype(np.int64)) for x in (keys, starts, lengths)],
                names=["key", "start_word", "n_words"])

    return run


def shared_passages(docs: DataFrame, words: int = 50, most_together: int = 10_000) -> DataFrame:
    """The passages of at least ``words`` words that rows of ``docs`` (doc_id, text) share with others.

    Returns doc_id, start_word (from 0) and n_words, a row per document and
    longest shared passage; documents that share nothing have none.  Words
    are what stands between white space, compared exactly.  A repeat inside
    one text doesn't count, and a text with copies is shared as a whole.
    Null, empty and shorter texts share nothing.  Up to ``most_together``
    suffixes with the same first words are sorted together; it doesn't change
    the result.
    """
    rows = docs.select("doc_id", text_key("text").alias("key"), F.xxhash64("doc_id").alias("row_id"),
                       F.col("text").cast("binary").alias("text"))
    suffixes = stored(rows.select("key", "text").mapInArrow(_suffixes(words), "key long, gram long, times int"), "suffixes")
    neighbours = suffixes.groupBy("gram").agg(
        F.min("key").alias("low"), F.max("key").alias("high"), (F.sum("times") > most_together).alias("crowded"))
    live = suffixes.join(neighbours.where("low <> high").select("gram", "crowded"), "gram").groupBy("key").agg(
        F.collect_set(F.when(~F.col("crowded"), F.col("gram"))).alias("grams"),
        F.collect_set(F.when(F.col("crowded"), F.col("gram"))).alias("common"))
    copies = rows.groupBy("key").agg(F.min("row_id").alias("row_id"), F.count("*").alias("copies"))
    chosen = rows.join(live.join(copies, "key"), ["key", "row_id"]).select("key", "text", "grams", "common")
    sent = chosen.mapInArrow(_send(words), SENT_SCHEMA).repartition("meeting").sortWithinPartitions("meeting")
    matches = sent.mapInArrow(_compare(words), "key long, at int").groupBy("key").agg(F.collect_set("at").alias("matches"))
    spans = matches.mapInArrow(_merge(words), "key long, start_word long, n_words long")
    whole = rows.join(copies.where("copies > 1").select("key"), "key").select("doc_id", "key", "text").withColumn(
        "n_words", F.size(F.filter(F.split(F.col("text").cast("string"), r"[\x20\x09-\x0D]+"), lambda w: w != "")).cast("long"))
    whole = whole.where(F.col("n_words") >= words).select("doc_id", F.lit(0).cast("long").alias("start_word"), "n_words")
    single = rows.select("doc_id", "key").join(copies.where("copies = 1").select("key"), "key")
    return whole.unionByName(single.join(spans, "key").select("doc_id", "start_word", "n_words"))


def list_shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """All passages of 50 words or more that documents share."""
    return shared_passages(spark.read.parquet(f"{folder}/documents.parquet"))
