"""Packed rows give back every token, and packing is as tight as a plain best-fit search."""

import base64
import os

import numpy as np
import tiktoken

from tutorscope.llm.packing import PATTERN, best_fit, packed


def test_best_fit_equals_plain_search():
    sizes = np.random.default_rng(3).integers(1, 101, 400)
    free, rows = [], []
    for k in np.argsort(-sizes, kind="stable").tolist():
        fits = [(f, r) for r, f in enumerate(free) if f >= sizes[k]]
        if fits:
            row = min(fits)[1]
        else:
            row = len(free)
            free.append(100)
            rows.append([])
        free[row] -= sizes[k]
        rows[row].append(k)
    got = best_fit(sizes, 100)
    assert sorted(k for row in got for k in row) == list(range(400))
    assert sorted(sum(sizes[row]) for row in got) == sorted(sum(sizes[row]) for row in rows)


def test_round_trip(spark):
    texts = ["hello world", None, "", "é " * 300, "a b c d", "hello world", "x" * 1000]
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, ids int")
    found = {}
    for r in packed(docs, ranks, length=64).collect():
        ids, positions = np.frombuffer(r.ids, np.int32), np.frombuffer(r.positions, np.int32)
        assert len(ids) == len(positions) == 64 and r.segments[0] == 0
        for doc, offset, a, b in zip(r.doc_ids, r.offsets, r.segments, r.segments[1:], strict=False):
            found[doc, offset] = ids[a:b].tolist()
            assert positions[a:b].tolist() == list(range(b - a))
    with open(ranks, "rb") as lines:
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    coder = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
    for k, text in enumerate(texts):
        ids = [x for (doc, _), part in sorted(found.items()) if doc == k for x in part]
        assert ids[-1] == len(table) and coder.decode(ids[:-1]) == (text or "")
    assert packed(docs.limit(0), ranks).count() == 0
