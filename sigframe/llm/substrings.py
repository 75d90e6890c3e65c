"""Removal of word sequences that occur more than once, by prefix-partitioned suffix trees.

A window of ``words`` words is repeated if two suffixes share their first
``words`` words, that is, if they hang below one internal node of that depth
or more in the suffix tree of all texts.  No task can hold that tree, so it is
cut by prefixes:

1. Most suffixes are leaves near the root, whose prefix occurs nowhere else.
   Every window contains a selected prefix (a minimiser); a first, shallow
   tree of those finds the windows that may be repeated and leaves few suffixes.
2. The other suffixes go to the subtree of their prefix.  A prefix is
   ``PREFIX`` words long; the few that very many suffixes share are taken at
   full length instead, which splits their subtrees.
3. A task reads its subtrees one after another as sorted suffixes.  Neighbours
   that agree in all ``words`` words form a deep node, and their windows are
   repeated.  Neighbouring repeated windows merge into maximal repeats.

Copies of a text take part as one text and are repeated as a whole.  Within a
batch of texts equal suffixes are found before the shuffle, and only one of
them is sent on.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigframe.llm.storage import stored
from sigframe.llm.wordprints import Fingerprints, WordCodes, minimisers, text_key

PREFIX = 12
#: A prefix is heavy with over one part in so many of all shared prefixes,
#: so there are never more heavy prefixes than this.
HEAVY_PARTS = 4096


def _suffix_rows(keys: np.ndarray, at: np.ndarray, paths: np.ndarray, subtree: np.ndarray) -> pa.RecordBatch:
    """Suffixes on their way to a subtree.

    ``known`` suffixes have an equal one in the same batch.  One of them is
    sent to the subtree, the others anywhere.
    """
    _, first, which, times = np.unique(paths, return_index=True, return_inverse=True, return_counts=True)
    known = times[which] > 1
    spare = known.copy()
    spare[first] = False
    subtree = np.where(spare, keys.view(np.uint64) + at.astype(np.uint64), subtree)
    return pa.RecordBatch.from_arrays(
        [pa.array(subtree.view(np.int64)), pa.array(paths.view(np.int64)), pa.array(keys), pa.array(at.astype(np.int32)),
         pa.array(known)], names=["subtree", "path", "key", "at", "known"])


SUFFIX_SCHEMA = "subtree long, path long, key long, at int, known boolean"


def _select_prefixes(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, prints = WordCodes(), Fingerprints()
        for batch in batches:
            for start in range(0, batch.num_rows, 4096):
                part, rows = batch.slice(start, 4096), []
                for key, text in zip(part.column("key").to_pylist(), part.column("text")):
                    found = prints.runs(codes.of((text.as_py() or b"").split()), PREFIX)
                    at = np.unique(minimisers(found, words - PREFIX + 1))
                    rows.append((np.full(len(at), key, np.int64), at, found[at]))
                keys, at, prefixes = map(np.concatenate, zip(*rows))
                yield _suffix_rows(keys, at, prefixes, prefixes)

    return run


def _pack_texts(words: int):
    """Compress the texts that are long enough for a window, since each crosses the network once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = batch.filter(pc.greater_equal(pc.binary_length(batch.column("text")), 2 * words - 1))
            packed = [zlib.compress(text.as_buffer(), 1) for text in part.column("text")]
            yield pa.RecordBatch.from_arrays([part.column("key"), part.column("row_id"), pa.array(packed, pa.binary())],
                                             names=["key", "row_id", "packed"])

    return run


def _select_suffixes(words: int, heavy: np.ndarray):
    """The suffixes whose window may be repeated, each with the subtree of its prefix."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, prints = WordCodes(), Fingerprints()
        for batch in batches:
            for start in range(0, batch.num_rows, 4096):
                part, rows = batch.slice(start, 4096), []
                for key, text, shared in zip(part.column("key").to_pylist(), part.column("packed"), part.column("shared")):
                    sequence = codes.of(zlib.decompress(text.as_buffer()).split())
                    prefixes, windows = prints.runs(sequence, PREFIX), prints.runs(sequence, words)
                    # A window whose minimiser occurs only here occurs only here.
                    at = np.flatnonzero(np.isin(minimisers(prefixes, words - PREFIX + 1), shared.values.to_numpy()))
                    rows.append((np.full(len(at), key, np.int64), at, windows[at], prefixes[at]))
                keys, at, windows, prefixes = map(np.concatenate, zip(*rows))
                yield _suffix_rows(keys, at, windows, np.where(np.isin(prefixes, heavy), windows, prefixes))

    return run


def _deep_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The suffixes below deep nodes; each row waits for the next one, its neighbour in the subtree."""
    def columns(batch: pa.RecordBatch) -> list[np.ndarray]:
        return [batch.column(c).to_numpy(zero_copy_only=False) for c in ("subtree", "path", "key", "at", "known")]

    held, joined = None, False
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = columns(batch)
        if held is not None:
            rows = [np.concatenate([a, b]) for a, b in zip(held, rows)]
        subtree, path, keys, at, known = rows
        same = (subtree[1:] == subtree[:-1]) & (path[1:] == path[:-1])
        deep = known | np.concatenate([[joined], same]) | np.concatenate([same, [False]])
        yield pa.RecordBatch.from_arrays([pa.array(x[:-1][deep[:-1]]) for x in (keys, at, path)], names=["key", "at", "path"])
        joined = bool(same[-1]) if len(same) else joined
        held = [column[-1:] for column in rows]
    if held is not None and (joined or held[4][0]):
        yield pa.RecordBatch.from_arrays([pa.array(held[i]) for i in (2, 3, 1)], names=["key", "at", "path"])


def below_deep_nodes(suffixes: DataFrame) -> DataFrame:
    """key, at and path of the suffixes that share their whole path with another."""
    return suffixes.repartition("subtree").sortWithinPartitions("subtree", "path").mapInArrow(
        _deep_nodes, "key long, at int, path long")


def repeated_windows(texts: DataFrame, words: int) -> DataFrame:
    """key, starts and copies of each text that repeats anything.

    ``texts`` has key, row_id and text.  ``starts`` are the positions of
    repeated windows, null if only whole copies of the text exist.
    """
    prefixes = texts.select("key", F.col("text").cast("binary").alias("text")).mapInArrow(
        _select_prefixes(words), SUFFIX_SCHEMA)
    shared = stored(below_deep_nodes(prefixes), "prefixes")
    limit = shared.count() / HEAVY_PARTS
    heavy = [row.path for row in shared.groupBy("path").count().where(F.col("count") > limit).collect()]
    live = shared.groupBy("key").agg(F.collect_set("at").alias("shared"))
    copies = texts.groupBy("key").agg(F.min("row_id").alias("row_id"), F.count("*").alias("copies"))
    packed = texts.select("key", "row_id", F.col("text").cast("binary").alias("text")).where("text IS NOT NULL").mapInArrow(
        _pack_texts(words), "key long, row_id long, packed binary")
    chosen = packed.join(live.join(copies, "key"), ["key", "row_id"]).select("key", "packed", "shared")
    suffixes = chosen.mapInArrow(_select_suffixes(words, np.array(heavy, np.int64).view(np.uint64)), SUFFIX_SCHEMA)
    deep = below_deep_nodes(suffixes)
    starts = deep.groupBy("key").agg(F.collect_set("at").alias("starts"))
    return starts.join(copies.where("copies > 1").select("key", "copies"), "key", "full")


def _remove(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, totals, removed = [], [], []
            for text, starts, copies in zip(batch.column("text").to_pylist(), batch.column("starts"),
                                            batch.column("copies").to_pylist()):
                found = (text or "").encode().split()
                change = np.zeros(len(found) + 1, np.int64)
                if len(found) >= words and (copies or 1) > 1:
                    change[0] = 1
                elif starts.is_valid:
                    at = starts.values.to_numpy()
                    np.add.at(change, at, 1)
                    np.add.at(change, at + words, -1)
                kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
                texts.append(text if len(kept) == len(found) else b" ".join([found[i] for i in kept]).decode())
                totals.append(len(found))
                removed.append(len(found) - len(kept))
            rest = batch.drop_columns(["text", "starts", "copies"])
            yield pa.RecordBatch.from_arrays(
                [*rest.columns, pa.array(texts, pa.string()), pa.array(totals, pa.int64()), pa.array(removed, pa.int64())],
                names=[*rest.schema.names, "text", "n_words", "n_removed"])

    return run


def remove_repeated_windows(docs: DataFrame, words: int = 35) -> DataFrame:
    """``docs`` (doc_id, text and any others) without the words of repeated windows.

    A window is ``words`` consecutive words between white space, exactly as
    written; it is repeated if its words also start anywhere else, in the same
    text or another.  All copies lose the words, since none is the original.
    The remaining words are joined by single spaces; texts that lose nothing
    stay as they are, null and empty ones included.  Adds n_words and
    n_removed, replacing columns of that name.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_words", "n_removed")]
    texts = docs.select(text_key("text").alias("key"), F.xxhash64("doc_id").alias("row_id"), "text")
    repeats = repeated_windows(texts, words)
    rows = docs.select("doc_id", F.struct(*others, F.lit(0).alias("_")).alias("others"), "text", text_key("text").alias("key"))
    joined = rows.join(repeats, "key", "left").select("doc_id", "others", "text", "starts", "copies")
    kinds = dict(zip(("doc_id", "others"), (joined.schema[c].dataType.simpleString() for c in ("doc_id", "others"))))
    schema = ", ".join(f"{c} {kind}" for c, kind in kinds.items()) + ", text string, n_words long, n_removed long"
    cut = joined.mapInArrow(_remove(words), schema)
    return cut.select("doc_id", "text", *(F.col("others")[c].alias(c) for c in others), "n_words", "n_removed")


def digest_kept_words(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many words repeated passages of 35 words took, and a digest of the rest."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    words = F.filter(F.split(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+"), lambda word: word != "")
    return remove_repeated_windows(docs, 35).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.array_join(words, " ").cast("binary"), 256).alias("kept_sha256"))
