"""Draws documents that resemble a target text collection, by importance resampling.

Every run of up to n words is a feature, counted in hashed buckets.  A
bucket's gain is the log ratio of its share in the target to its share in the
documents, and a document's weight is the mean gain over its features.  With
a random term of its own added to each weight, the highest sums are a draw
without replacement in which a document's chance follows its weight.

Texts are taken apart by Arrow kernels on whole columns.  Words become
indices of a dictionary, runs of words pairs of shifted indices, of which
only distinct ones are hashed.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sigframe.llm.storage import stored

#: Everything but digits, letters and characters beyond ASCII separates words; texts are lower-cased before.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Texts are taken apart together up to this many bytes, which bounds a task's memory.
TOGETHER_BYTES = 8 << 20


def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches cut into stretches of rows with a bounded amount of text; a longer text stands alone."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
        filled, start = np.cumsum(sizes, dtype=np.int64), 0
        while start < len(batch):
            limit = TOGETHER_BYTES + (filled[start - 1] if start else 0)
            end = max(start + 1, int(np.searchsorted(filled, limit, side="right")))
            yield batch.slice(start, end - start)
            start = end


def feature_buckets(texts: pa.Array, max_words: int, buckets: int) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """The features of some texts: number of words per text, buckets and texts of all features.

    Buckets come as one array per length of the run; the last result holds,
    for each of these, the text that each feature belongs to.
    """
    split = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), SEPARATORS)
    words, owner = pc.list_flatten(split), pc.list_parent_indices(split)
    # A separator at either end of a text leaves an empty word.
    real = pc.greater(pc.binary_length(words), 0)
    words, owner = pc.filter(words, real).dictionary_encode(), pc.filter(owner, real).to_numpy()
    spelled = [word.as_py().encode() for word in words.dictionary]
    index = words.indices.to_numpy().astype(np.int64)
    codes = np.fromiter(map(zlib.crc32, spelled), np.int64, len(spelled))
    run, found, owners = index, [codes[index] % buckets], [owner]
    for length in range(2, max_words + 1):
        # A longer run is a known run and the word behind it, if that belongs to the same text.
        inside = np.flatnonzero(owner[length - 1:] == owner[:len(owner) - length + 1])
        pairs, run = np.unique(run[inside] * len(spelled) + index[inside + length - 1], return_inverse=True)
        codes = np.fromiter((zlib.crc32(b" " + spelled[pair % len(spelled)], int(codes[pair // len(spelled)]))
                             for pair in pairs.tolist()), np.int64, len(pairs))
        found.append(codes[run] % buckets)
        owners.append(owner[inside])
        # Runs are looked up by place again in the next step.
        placed = np.zeros(len(owner), np.int64)
        placed[inside] = run
        run = placed
    return np.bincount(owner, minlength=len(texts)), found, owners


def feature_counts(texts: DataFrame, max_words: int, buckets: int) -> np.ndarray:
    """How many features of all ``texts`` (text) fall into each bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for piece in pieces(batches):
            for found in feature_buckets(piece.column("text"), max_words, buckets)[1]:
                counts += np.bincount(found, minlength=buckets)
        filled = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(counts[filled])], names=["bucket", "n"])

    # One row per bucket comes back, however large the input.
    rows = texts.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(buckets, np.int64)
    for row in rows.collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in ``target`` to that in ``source``, rounded down.

    Every bucket counts once more than it was seen.
    """
    buckets, in_source, in_target = len(source), int(source.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (in_source + buckets) / ((s + 1) * (in_target + buckets))))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def _weigh(gains: np.ndarray, max_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            n_words, found, owners = feature_buckets(piece.column("text"), max_words, len(gains))
            counts, sums = np.zeros(len(piece), np.int64), np.zeros(len(piece), np.int64)
            for buckets, owner in zip(found, owners):
                if len(owner):
                    # Features lie in the order of their texts, so each text's gains are one segment.
                    starts = np.flatnonzero(np.diff(owner, prepend=-1))
                    sums[owner[starts]] += np.add.reduceat(gains[buckets], starts)
                    counts += np.bincount(owner, minlength=len(piece))
            weight = np.where(counts > 0, sums // np.maximum(counts, 1), 0)
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), pa.array(n_words), pa.array(counts), pa.array(weight)],
                names=["doc_id", "n_words", "n_features", "weight"])

    return run


def random_term(doc_id: str, seed: int) -> Column:
    """A Gumbel-distributed number in thousandths that depends on the document's id and the seed alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + F.lit(0.5)) / F.lit(4294967296.0)
    return F.floor(F.lit(-1000.0) * F.log(-F.log(share)))


def draw_like_target(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, max_words: int = 2,
                     buckets: int = 10_000, seed: int = 0) -> DataFrame:
    """Draw ``percent`` of the documents of at least ``min_words`` words, in favour of those that resemble ``target``.

    ``docs`` has doc_id and text, ``target`` text.  Returns one row per row of
    ``docs``: doc_id, n_features, weight, score (weight and random term) and
    rank, which counts the drawn documents from the highest score on, ties by
    doc_id, and is null for the others.  Null and empty texts have no
    features and weight 0.  Rows that repeat a doc_id are documents of their
    own with one random term; null ids share one and come first among ties.
    Without a target, every bucket counts as equally likely in it.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    gains = bucket_gains(feature_counts(texts, max_words, buckets),
                         feature_counts(target.select(F.col("text").cast("string").alias("text")), max_words, buckets))
    weighed = texts.mapInArrow(_weigh(gains, max_words), "doc_id long, n_words long, n_features long, weight long")
    scored = stored(weighed.withColumn("score", F.col("weight") + random_term("doc_id", seed)), "scores")
    # Scores are whole numbers within the range of gains and random terms, so this table stays small:
    # a document's rank is the number of documents with higher scores plus its place among equal ones.
    by_score = scored.where(F.col("n_words") >= min_words).groupBy("score").agg(F.count("*").alias("n"))
    above = by_score.select("score", "n", (F.sum("n").over(Window.orderBy(F.desc("score"))) - F.col("n")).alias("above"))
    above = stored(above, "score-counts")
    wanted = (above.agg(F.sum("n")).first()[0] or 0) * percent // 100
    reached = above.where(F.col("above") < wanted)
    lowest = reached.agg(F.min("score")).first()[0]
    in_reach = (F.col("n_words") >= min_words) & (F.col("score") >= F.lit(lowest)) if wanted else F.lit(False)
    columns = ["doc_id", "n_features", "weight", "score"]
    place = F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    rank = F.col("above") + place
    ranked = scored.where(in_reach).join(reached.select("score", "above"), "score").select(
        *columns, rank.alias("rank")).withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
    return ranked.unionByName(scored.where(~in_reach).select(*columns, F.lit(None).cast("long").alias("rank")))


def draw_benchmark_like(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn by their likeness to the benchmark in single words."""
    return draw_like_target(spark.read.parquet(f"{folder}/documents.parquet"),
                            spark.read.parquet(f"{folder}/benchmark.parquet"), max_words=1, seed=2024)
