"""Digests and groups of whole tables against plain Python over the same rows."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from sigframe.llm import bpe, maintext, simhash, substrings
from tests.helpers import sf_dir


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def texts(spark):
    rows = spark.read.parquet(f"{sf_dir('sf0.001')}/documents.parquet").collect()
    return {r.doc_id: (r.text or "").encode() for r in rows}


def test_kept_words(spark, texts):
    words = {i: text.split() for i, text in texts.items()}
    windows = {i: [tuple(w[at:at + 35]) for at in range(len(w) - 34)] for i, w in words.items()}
    counts = Counter(window for found in windows.values() for window in found)
    wanted = {}
    for i, found in words.items():
        gone = {at + k for at, window in enumerate(windows[i]) if counts[window] > 1 for k in range(35)}
        kept = b" ".join(word for at, word in enumerate(found) if at not in gone)
        wanted[i] = (len(found), len(gone), sha256(kept))
    assert any(gone for _, gone, _ in wanted.values())
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256)
            for r in substrings.digest_kept_words(spark, sf_dir("sf0.001")).collect()} == wanted


def test_token_ids(spark, texts):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    library.no_truncation()
    library.no_padding()
    wanted = {}
    for i, text in texts.items():
        ids = library.encode(text.decode(), add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        wanted[i] = (len(ids), sha256(np.array(ids, "<u4").tobytes()), sha256(decoded.encode()))
    assert {r.doc_id: (r.n_tokens, r.ids_sha256, r.decoded_sha256)
            for r in bpe.digest_documents(spark, sf_dir("sf0.001")).collect()} == wanted


def test_groups_of_close_fingerprints(spark, texts):
    ids = sorted(texts)
    prints = np.array([simhash.fingerprint(texts[i], 3) for i in ids], np.int64).view(np.uint64)
    close = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 3
    group = np.array(ids)
    while True:
        lower = np.where(close, group[None, :], max(ids)).min(axis=1)
        if (lower == group).all():
            break
        group = lower
    wanted = {i: (f"{int(p):016x}", int(g)) for i, p, g in zip(ids, prints, group)}
    assert {r.doc_id: (r.fingerprint, r.component_id)
            for r in simhash.group_documents(spark, sf_dir("sf0.001")).collect()} == wanted


def test_main_texts_are_counted_in_code_points(spark):
    rows = maintext.extract_pages(spark, sf_dir("sf0.001")).collect()
    assert rows and all(r.n_chars == len(r.text) for r in rows)
