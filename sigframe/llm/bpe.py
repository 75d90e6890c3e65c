"""Byte-level BPE encoding and decoding of whole documents.

The words of all documents are counted, the most frequent are encoded once
and compiled into a lexicon (:mod:`sigframe.llm.lexicon`), and Spark ships
its file to every machine.  Workers look words up there and merge only those
that it lacks.  The lexicon saves time and never changes a result.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import math
import os
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import repeat
from struct import pack

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigframe.llm.lexicon import Lexicon, compile_lexicon
from sigframe.llm.storage import stored
from sigframe.sources.sinks import new_work_dir

#: How byte-level BPE splits a text into words.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
LONG_WORD = 64
HELD_WORDS = 600_000


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary file.

    Printable Latin-1 characters stand for themselves, all other bytes in
    ascending order for the characters from U+0100 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Merges:
    """The vocabulary and merge rules of a tokenizer file."""

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as f:
            content = json.load(f)
        as_byte, model = byte_characters(), content["model"]
        vocab = model["vocab"]
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.token_bytes = {i: bytes(as_byte[c] for c in token) for token, i in vocab.items()}
        self.token_bytes |= {i: token.encode() for token, i in self.special.items()}
        self.byte_ids = [0] * 256
        for i, token in self.token_bytes.items():
            if len(token) == 1:
                self.byte_ids[token[0]] = i
        rules = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        self.merged = [vocab[left + right] for left, right in rules]
        self.ranks = {(vocab[left], vocab[right]): rank for rank, (left, right) in enumerate(rules)}

    def encode_word(self, word: bytes) -> list[int]:
        """Apply the merge rule of lowest rank, leftmost first, until none applies."""
        ids = [self.byte_ids[b] for b in word]
        if len(ids) > LONG_WORD:
            return self._encode_long(ids)
        rank_of, merged, never = self.ranks.get, self.merged, len(self.merged)
        ranks = list(map(rank_of, zip(ids, ids[1:]), repeat(never)))
        while ranks:
            rank = min(ranks)
            if rank == never:
                break
            at = ranks.index(rank)
            ids[at] = merged[rank]
            del ids[at + 1], ranks[at]
            if at:
                ranks[at - 1] = rank_of((ids[at - 1], ids[at]), never)
            if at < len(ranks):
                ranks[at] = rank_of((ids[at], ids[at + 1]), never)
        return ids

    def _encode_long(self, ids: list[int]) -> list[int]:
        """The same with a heap of candidates, so that time stays near the word's length."""
        end = len(ids)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        heap = []

        def offer(left: int) -> None:
            if left >= 0 and after[left] < end:
                rank = self.ranks.get((ids[left], ids[after[left]]))
                if rank is not None:
                    heapq.heappush(heap, (rank, left, ids[left], ids[after[left]]))

        for i in range(end - 1):
            offer(i)
        while heap:
            rank, left, first, second = heapq.heappop(heap)
            right = after[left]
            if ids[left] != first or right >= end or ids[right] != second:
                continue
            ids[left], ids[right], after[left] = self.merged[rank], -1, after[right]
            if after[left] < end:
                before[after[left]] = left
            offer(before[left])
            offer(left)
        return [i for i in ids if i >= 0]


class Encoder:
    """Encodes texts, keeping the ids of words it has met."""

    def __init__(self, merges: Merges, lexicon: Lexicon):
        self.merges, self.lexicon, self.held = merges, lexicon, {}
        self.special = merges.special and regex.compile(
            "(" + "|".join(map(regex.escape, sorted(merges.special, key=len, reverse=True))) + ")")

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Token ids of each text; null counts as empty, special tokens in a text as themselves."""
        split = []
        for text in texts:
            pieces = self.special.split(text or "") if self.special else [text or ""]
            split.append([word for i, piece in enumerate(pieces)
                          for word in ([piece] if i % 2 else WORDS.findall(piece))])
        if len(self.held) > HELD_WORDS:
            self.held = {}
        held = self.held
        held |= {token: np.array([i], "<u4").tobytes() for token, i in self.merges.special.items()}
        new = list({word for words in split for word in words if word not in held})
        as_bytes = [word.encode() for word in new]
        for word, raw, ids in zip(new, as_bytes, self.lexicon.find(as_bytes)):
            held[word] = ids.astype("<u4").tobytes() if ids is not None else pack(
                f"<{len(merged := self.merges.encode_word(raw))}I", *merged)
        return [np.frombuffer(b"".join(map(held.__getitem__, words)), "<u4") for words in split]


def decode(merges: Merges, ids: np.ndarray) -> str:
    """The text of token ids; bytes that are no valid UTF-8 become U+FFFD."""
    return b"".join(map(merges.token_bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()

    def counted() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())],
                                          names=["word", "n"])

    for batch in batches:
        for text in batch.column("text"):
            counts.update(WORDS.findall(text.as_py() or ""))
            if len(counts) > HELD_WORDS:
                yield counted()
                counts.clear()
    yield counted()


def frequent_words(docs: DataFrame, size: int) -> list[str]:
    """The ``size`` most frequent words found more than once in all texts; ties go to the lower word."""
    counts = stored(docs.select("text").mapInArrow(_count_words, "word string, n long").groupBy("word").agg(
        F.sum("n").alias("n")).where("n > 1"), "word-counts")
    # Counts in steps of a tenth show from which count on there are enough words; few others are sorted.
    step = F.floor(F.log("n") / math.log(1.1))
    least, enough = 0, 0
    for row in counts.groupBy(step.alias("step")).agg(F.count("*").alias("words")).orderBy(F.desc("step")).collect():
        least, enough = row.step, enough + row.words
        if enough >= size:
            break
    frequent = counts.where(step >= least).orderBy(F.desc("n"), "word").limit(size)
    return [row.word for row in frequent.select("word").toLocalIterator()]


def ship_lexicon(docs: DataFrame, merges: Merges, size: int) -> str:
    """Compile the lexicon of ``docs`` into the shared folder and hand its file to all machines.

    Returns the name under which workers find it.
    """
    spark = docs.sparkSession
    words = {word.encode(): merges.encode_word(word.encode()) for word in frequent_words(docs, size)}
    path = new_work_dir(spark, "lexicon")
    content = spark.createDataFrame([(bytearray(compile_lexicon(words)),)], "value binary")
    content.select(F.col("value").cast("string")).coalesce(1).write.option("lineSep", "\0").text(path)
    file = spark.read.format("binaryFile").load(path).select("path").first().path
    spark.sparkContext.addFile(file)
    return os.path.basename(file)


def open_lexicon(name: str) -> Lexicon:
    """Map the shipped automaton into memory."""
    data = np.memmap(SparkFiles.get(name), np.uint8, mode="r")
    return Lexicon(data[:len(data) // 8 * 8])


@lru_cache(maxsize=1)
def _encoder(tokenizer_file: str, lexicon: str) -> Encoder:
    """One encoder per worker, so that later tasks profit from the words of earlier ones."""
    return Encoder(Merges(tokenizer_file), open_lexicon(lexicon))


def _per_text(tokenizer_file: str, lexicon: str, columns: Callable[[Merges, list[np.ndarray]], list[pa.Array]],
              names: list[str]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_file, lexicon)
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                ids = encoder.encode(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns(encoder.merges, ids)], names=["doc_id", *names])

    return run


def encode_documents(docs: DataFrame, tokenizer_file: str, lexicon_words: int = 200_000) -> DataFrame:
    """doc_id, token_ids and n_tokens of every row of ``docs`` (doc_id, text).

    The ids are those of the tokenizer file's own library without added
    special tokens.  A null text counts as empty and has no tokens.  Every
    machine must find ``tokenizer_file`` under that path.
    """
    def columns(_, ids):
        return [pa.array(ids, pa.list_(pa.int32())), pa.array([len(x) for x in ids], pa.int64())]

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    lexicon = ship_lexicon(texts, Merges(tokenizer_file), lexicon_words)
    return texts.mapInArrow(_per_text(tokenizer_file, lexicon, columns, ["token_ids", "n_tokens"]),
                            "doc_id long, token_ids array<int>, n_tokens long")


def decode_documents(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """doc_id and text of every row of ``encoded`` (doc_id, token_ids); null ids give an empty text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges = Merges(tokenizer_file)
        for batch in batches:
            texts = [decode(merges, np.array(ids or [], np.int64)) for ids in batch.column("token_ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], names=["doc_id", "text"])

    return encoded.select("doc_id", "token_ids").mapInArrow(run, "doc_id long, text string")


def encoding_digests(docs: DataFrame, tokenizer_file: str, lexicon_words: int = 200_000) -> DataFrame:
    """Token count and SHA-256 of the ids and of the decoded text, to compare encodings without moving them.

    Ids are hashed as little-endian unsigned 32-bit integers.
    """
    def columns(merges, ids):
        return [pa.array([len(x) for x in ids], pa.int64()),
                pa.array([hashlib.sha256(x.tobytes()).hexdigest() for x in ids]),
                pa.array([hashlib.sha256(decode(merges, x).encode()).hexdigest() for x in ids])]

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    lexicon = ship_lexicon(texts, Merges(tokenizer_file), lexicon_words)
    names = ["n_tokens", "ids_sha256", "decoded_sha256"]
    return texts.mapInArrow(_per_text(tokenizer_file, lexicon, columns, names),
                            "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def digest_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document with the byte-level tokenizer in TOKENIZER_DIR."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return encoding_digests(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_file)
