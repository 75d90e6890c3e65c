import os
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from sigframe.llm import bpe
from sigframe.llm.lexicon import Lexicon, compile_lexicon

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(FILE)


def lexicon(words):
    return Lexicon(np.frombuffer(compile_lexicon(words), np.uint8))


def test_frequent_words_are_the_most_frequent(documents):
    texts = [(i, " a" * (i % 7) + " bb" * (i % 3) + f" w{i % 40} once{i}") for i in range(200)]
    counts = Counter(word for _, text in texts for word in bpe.WORDS.findall(text))
    wanted = sorted((-n, word) for word, n in counts.items() if n > 1)
    for size in (1, 7, 500):
        assert bpe.frequent_words(documents(texts), size) == [word for _, word in wanted[:size]]


def test_lexicon_finds_its_words_only():
    rng = random.Random(1)
    words = {bytes(rng.choices(b"ab\xff", k=rng.randint(0, 7))): [n, 7][:n % 3] for n in range(500)}
    asked = [*words, b"c", b"aaaaaaaaaaaa", b"\xff" * 9]
    assert [None if f is None else f.tolist() for f in lexicon(words).find(asked)] == [words.get(w) for w in asked]
    assert lexicon({}).find([b"a"]) == [None]


def test_equal_endings_share_states():
    endings = {stem + b"ization": [1] for stem in (b"real", b"organ", b"standard")}
    assert len(lexicon(endings).keys) < sum(map(len, endings)) - 10


@pytest.mark.parametrize("known", [[], ["the", " the", "ing"]])
def test_encoder_equals_the_library(library, known):
    merges = bpe.Merges(FILE)
    encoder = bpe.Encoder(merges, lexicon({w.encode(): merges.encode_word(w.encode()) for w in known}))
    rng = random.Random(2)
    pieces = ["the ", "ing", "'s", " ", "  ", "\n", "<|endoftext|>", "é", "12", "!!", " ", "日本", "=" * 99, "\U0001F600", "Á"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 12))) for _ in range(500)] + ["ab" * 30_000]
    for text, ids in zip(texts, encoder.encode(texts)):
        wanted = library.encode(text, add_special_tokens=False).ids
        assert ids.tolist() == wanted
        assert bpe.decode(merges, ids) == library.decode(wanted, skip_special_tokens=False) == text


def test_documents_survive_a_round_trip(odd_documents, library):
    encoded = bpe.encode_documents(odd_documents, FILE, lexicon_words=5)
    texts = {(r.doc_id, r.text) for r in bpe.decode_documents(encoded, FILE).collect()}
    assert texts == {(r.doc_id, r.text or "") for r in odd_documents.collect()}
    assert bpe.encode_documents(odd_documents.limit(0), FILE).count() == 0
