"""Near-duplicate groups by SimHash fingerprints, found through anchor points.

A fingerprint has 64 bits.  For a distance of up to ``max_bits`` it is cut
into parts so that two linked fingerprints differ in at most one bit of some
part.  Each part has a covering code of anchors: the words of a Hamming code,
with any remaining bits free, lie within one bit of every value.  Each
fingerprint is sent to all anchors within two bits (covering radius plus
threshold) of each part.  A linked pair then meets at the anchor nearest to
either of the two, and fingerprints are compared only with others at the same
anchor.

An anchor holding very many fingerprints is cut into blocks, and each pair of
blocks is compared in a group of its own.  A group reports one link per
fingerprint to the smallest of those it hangs together with, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigframe.llm.components import connected_components
from sigframe.llm.storage import stored

BITS = 64
SEED = 42
BLOCK_ROWS = 16_384


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of a text's word shingles: a bit is set if over half of their hashes have it.

    A-Z count as lower case.  A text shorter than a shingle is one shingle;
    one without words has fingerprint zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    count = len(words) - size + 1
    spans = map(slice, starts[:count].tolist(), ends[size - 1:].tolist())
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[s], SEED) for s in spans), ">u8", count)
    votes = np.zeros(BITS, np.int64)
    for at in range(0, count, 1 << 16):
        part = hashes[at:at + (1 << 16)]
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > count).tobytes(), "big", signed=True)


def _fingerprints(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py(), shingle_words) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.int64())],
                                             names=["doc_id", "fingerprint"])

    return run


def anchors_near(values: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All anchors within two bits of each ``width``-bit value.

    Returns the value's index, the anchor, and whether that is the value's
    nearest anchor ("home").  The anchors are the words of the Hamming code
    on the lowest 2^r - 1 bits, with every setting of the other bits.
    """
    coded = (1 << (width + 1).bit_length() - 1) - 1
    one = np.uint64(1)
    syndrome = np.zeros(len(values), np.uint64)
    for bit in range(coded):
        syndrome ^= (values >> np.uint64(bit) & one) * np.uint64(bit + 1)
    off = syndrome > 0
    home = values ^ np.where(off, one << (np.maximum(syndrome, one) - one), np.uint64(0))
    index, everyone = [np.arange(len(values))], np.arange(len(values))
    anchors, is_home = [home], [np.ones(len(values), bool)]
    for bit in range(coded, width):
        index.append(everyone)
        anchors.append(home ^ (one << np.uint64(bit)))
    for first in range(1, coded + 1):
        second = syndrome ^ np.uint64(first)
        who = np.flatnonzero(off & (second > first))
        index.append(who)
        anchors.append(values[who] ^ (one << np.uint64(first - 1)) ^ (one << (second[who] - one)))
    is_home += [np.zeros(len(x), bool) for x in index[1:]]
    return np.concatenate(index), np.concatenate(anchors), np.concatenate(is_home)


def _visits(parts: int):
    edges = np.linspace(0, BITS, parts + 1).astype(int).tolist()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            all_values = batch.column("fingerprint").to_numpy()
            for start in range(0, len(all_values), 4096):
                values = all_values[start:start + 4096]
                for part, (low, high) in enumerate(zip(edges, edges[1:])):
                    width = high - low
                    piece = values.view(np.uint64) >> np.uint64(low) & np.uint64((1 << width) - 1)
                    index, anchors, home = anchors_near(piece, width)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(index), part, np.int32)), pa.array(anchors.view(np.int64)),
                         pa.array(home), pa.array(values[index])],
                        names=["part", "anchor", "home", "fingerprint"])

    return run


def linked_to_smallest(values: np.ndarray, home: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that hold together whatever hangs together in one group.

    Only pairs with a fingerprint at its home anchor are compared: the others
    meet elsewhere.
    """
    bits, label = values.view(np.uint64), np.arange(len(values))
    for start in range(0, len(values), 512):
        rows = np.arange(start, min(start + 512, len(values)))
        rows = rows[home[rows]]
        close = np.bitwise_count(bits[rows, None] ^ bits[None, :]) <= max_bits
        for row in close[close.sum(axis=1) > 1]:
            merged = np.unique(label[row])
            if len(merged) > 1:
                label[np.isin(label, merged)] = merged[0]
    for i in np.flatnonzero(label != np.arange(len(values))):
        yield int(values[label[i]]), int(values[i])


def _compare(max_bits: int):
    key = ["part", "anchor", "left", "right"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held = None, []

        def links() -> pa.RecordBatch:
            values, home = (np.concatenate(x) for x in zip(*held))
            found = list(linked_to_smallest(values, home, max_bits))
            return pa.RecordBatch.from_arrays(
                [pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], names=["a", "b"])

        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in key], axis=1)
            values = batch.column("fingerprint").to_numpy()
            home = batch.column("home").to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero(np.any(keys[1:] != keys[:-1], axis=1)) + 1
            for lo, hi in zip([0, *cuts], [*cuts, len(keys)]):
                if lo == hi:
                    continue
                if current != tuple(keys[lo]):
                    if held:
                        yield links()
                    current, held = tuple(keys[lo]), []
                held.append((values[lo:hi], home[lo:hi]))
        if held:
            yield links()

    return run


def fingerprint_links(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints at most ``max_bits`` apart."""
    distinct = fingerprints.select("fingerprint").distinct()
    visits = distinct.mapInArrow(_visits(max_bits // 2 + 1),
                                 "part int, anchor long, home boolean, fingerprint long")
    meetings = (visits.groupBy("part", "anchor").agg(F.count("*").alias("n"), F.max("home").alias("home"))
                .where("n > 1 AND home")
                .select("part", "anchor", F.ceil(F.col("n") / BLOCK_ROWS).cast("int").alias("blocks")))
    block = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    # Each fingerprint makes some sixty visits, which Spark's size estimate leaves out: it would broadcast them all.
    groups = (visits.join(meetings.hint("merge"), ["part", "anchor"]).withColumn("block", block)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("part", "anchor", F.least("block", "other").alias("left"),
                      F.greatest("block", "other").alias("right"), "home", "fingerprint"))
    keys = ["part", "anchor", "left", "right"]
    return groups.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_compare(max_bits), "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every row of ``docs`` (doc_id, text).

    Fingerprints link at ``max_bits`` or fewer differing bits; component_id is
    the smallest doc_id that links lead to, the row's own included.  Null and
    empty texts share fingerprint zero.  Rows with a null doc_id take part but
    name no component; repeated rows are returned as often as they come.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    prints = stored(texts.mapInArrow(_fingerprints(shingle_words), "doc_id long, fingerprint long"), "fingerprints")
    found = connected_components(fingerprint_links(prints, max_bits))
    named = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")).join(
        found.select(F.col("node").alias("fingerprint"), "component"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    smallest = named.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    members = named.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(members, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def group_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, up to three differing bits."""
    return near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"))
