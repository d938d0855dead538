"""Vectorised word hashing against plain string splitting."""

import numpy as np
import pyarrow as pa

from tutorscope.llm import words
from tutorscope.llm.corpus_counts import pack, unpack

TEXTS = ["The cat\tsat", "", None, "  THE  the ", "x" * 9000 + " b", "cat", "é è É", "a\x0bb\x0cc\r\nd", " "]


def _split(text):
    return (text or "").encode().lower().split()


def test_words_match_split_and_hash_alike():
    hashes, first = words.word_hashes(pa.array(TEXTS))
    plain = [_split(t) for t in TEXTS]
    assert np.diff(first).tolist() == [len(p) for p in plain] == words.word_counts(pa.array(TEXTS)).tolist()
    flat = [w for p in plain for w in p]
    seen = {}
    for word, value in zip(flat, hashes.tolist(), strict=True):
        assert seen.setdefault(word, value) == value
    assert len(set(seen.values())) == len(seen)


def test_words_do_not_depend_on_windows(monkeypatch):
    texts = pa.array([f"w{i} common {'y' * (i % 50)}" for i in range(500)])
    whole = words.word_hashes(texts)[0]
    monkeypatch.setattr(words, "WINDOW", 64)
    assert (words.word_hashes(texts)[0] == whole).all()


def test_shingles():
    hashes, first = words.word_hashes(pa.array(["a b c d e f", "a b c", "", "b c d e f", "c b a"]))
    keys, texts = words.shingles(hashes, first, 5)
    sets = [set(keys[texts == k].tolist()) for k in range(5)]
    assert [len(s) for s in sets] == [2, 1, 0, 1, 1]
    assert sets[3] < sets[0] and sets[1] != sets[4]


def test_slices_cover_all_rows():
    table = pa.table({"text": ["a" * 10, None, "b" * 100, "", "c"]})
    parts = list(words.slices(table, most=20))
    assert pa.concat_tables(parts) == table and len(parts) == 3


def test_pack_round_trip():
    values = np.random.default_rng(1).integers(0, 2**63, 99)
    assert (unpack(pack(values), np.int64) == values).all()
    assert len(unpack(pack(values[:0]), np.int64)) == 0
