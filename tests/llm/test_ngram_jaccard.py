"""Near-duplicate components against a comparison of all pairs."""

import random

from tutorscope.llm import ngram_jaccard
from tutorscope.llm.components import connected_components


def _components(nodes, links):
    up = {n: n for n in nodes}

    def top(x):
        while up[x] != x:
            x = up[x]
        return x

    for a, b in links:
        a, b = sorted((top(a), top(b)))
        up[b] = a
    return {n: top(n) for n in nodes}


def _by_hand(rows):
    sets = {}
    for k, text in rows:
        words = (text or "").lower().split()
        sets[k] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    ids = sorted(sets)
    links = [
        (a, b) for a in ids for b in ids if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]
    return {k: (len(sets[k]), c) for k, c in _components(ids, links).items()}


def _texts():
    """Made-up word sequences: families of edited copies, exact copies, short and empty texts."""
    draw = random.Random(5)
    word = lambda: f"w{draw.randrange(4000)}"
    rows = ["a b c", "A b  c", "a b", "", None, "x", "all rights reserved to the owner"]
    shared = [word() for _ in range(30)]
    for family in range(12):
        base = [word() for _ in range(draw.choice([8, 40, 120]))]
        for _ in range(draw.choice([1, 2, 5, 40])):
            copy = list(base)
            for _ in range(draw.randrange(5)):
                copy[draw.randrange(len(copy))] = word()
            rows.append(" ".join(copy + shared * (family % 3 == 0)))
    return list(enumerate(rows + rows[10:14]))


def _run(spark, rows):
    docs = spark.createDataFrame([(k, t, "c") for k, t in rows], "doc_id long, text string, component string")
    return {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_jaccard.near_duplicate_components(docs.repartition(3)).collect()}


def test_equals_all_pairs(spark):
    rows = _texts()
    assert _run(spark, rows) == _by_hand(rows)


def test_equals_all_pairs_in_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(ngram_jaccard, "SIDE", 3)
    monkeypatch.setattr(ngram_jaccard, "HUB_ROUNDS", 0)
    rows = _texts()
    assert _run(spark, rows) == _by_hand(rows)


def test_empty_table_and_null_id(spark):
    assert _run(spark, []) == {}
    assert _run(spark, [(None, "a b c"), (2, "a b c"), (1, "a b c")]) == {None: (1, None), 2: (1, 1), 1: (1, 1)}


def test_components(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, 90), (90, 95), (7, 7), (50, 50)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {k: 0 for k in range(41)} | {90: 90, 95: 90, 100: 90}
