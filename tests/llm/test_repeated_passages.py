"""Removed passages against a comparison of all windows."""

from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from tutorscope.llm import corpus_counts
from tutorscope.llm import repeated_passages as rp
from tutorscope.llm.words import word_hashes


def _plain(rows, width):
    texts = [(k, (t or "").encode().split()) for k, t in rows]
    least = {}
    for k, words in texts:
        for i in range(len(words) - width + 1) if k is not None else ():
            w = tuple(words[i : i + width])
            least[w] = min(k, least.get(w, k))
    out = []
    for k, words in texts:
        gone = set()
        for i in range(len(words) - width + 1) if k is not None else ():
            if least[tuple(words[i : i + width])] < k:
                gone.update(range(i, i + width))
        out.append((k, len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    return Counter(out)


def _rows(width):
    draw = np.random.default_rng(8)
    word = lambda n, of: " ".join(f"w{x}" for x in draw.integers(0, of, n))
    passages = [word(width, 500), word(width + 7, 3), "a " * (width // 2) + "b " * (width - width // 2), "na " * (2 * width), "x y z " * width]
    rows = []
    for k in range(150):
        parts = [word(draw.integers(0, 2 * width), (2, 30, 10**6)[k % 3])]
        for p in draw.integers(0, len(passages), draw.integers(0, 3)):
            words = passages[p].split()
            parts += [" ".join(words[draw.integers(0, 3) :]), word(draw.integers(0, 9), 40)]
        rows.append((int(draw.integers(0, 10**9)), "\n".join(parts)))
    rows += [(10**10 + k, rows[4][1]) for k in range(20)]
    return rows + rows[:3] + [(None, passages[0]), (None, None), (7, None), (8, ""), (9, " \t\n"), (-5, f"É {passages[0]}"), (-5, f"é {passages[1]}")]


@pytest.mark.parametrize("width", [50, 9, 3, 1])
def test_removed_words_match_all_windows(spark, monkeypatch, width):
    monkeypatch.setattr(corpus_counts, "BLOCK_BYTES", 9000)
    monkeypatch.setattr(rp, "BLOCK_BYTES", 9000)
    monkeypatch.setattr(rp, "BUCKET_BYTES", 20000)
    rows = _rows(width)
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, block int, likely string").repartition(5)
    assert Counter(tuple(r) for r in rp.without_repeats(docs, width).collect()) == _plain(rows, width)


def test_registered_result(spark, tmp_path):
    rows = _rows(50)
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = rp.unrepeated_documents(spark, str(tmp_path))
    assert got.columns == ["doc_id", "n_words", "n_removed", "kept_sha256"]
    assert Counter(tuple(r) for r in got.collect()) == Counter((k, n, gone, sha256(t.encode()).hexdigest()) for k, n, gone, t in _plain(rows, 50).elements())


def test_empty_table(spark):
    assert rp.without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_equal_passages_share_inner_symbols():
    draw = np.random.default_rng(2)
    for of in (2, 4, 1000):
        passage = [str(x) for x in draw.integers(0, of, 50)]
        sides = [[str(x) for x in draw.integers(0, of, 30)] for _ in range(4)]
        texts = [" ".join(a + passage + b) for a, b in zip(sides[::2], sides[1::2])]
        hashes, first = word_hashes(pa.array(texts))
        names, starts, _ = rp.symbols(hashes, first, rp.rounds_for(50))
        edge = rp.margin(rp.rounds_for(50))
        named = np.repeat(names, np.diff(np.append(starts, len(hashes))))
        one, other = (named[at + 30 + edge : at + 80 - edge] for at in first[:2])
        assert len(one) and (one == other).all()
        assert of < 1000 or len(names) < 0.5 * len(hashes)
