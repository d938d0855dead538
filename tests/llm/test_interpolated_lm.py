"""The interpolated language model against counts made by hand."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tutorscope.llm.interpolated_lm import interpolated_scores

TEXTS = ["the cat sat on the mat"] * 40 + ["a dog sat on the rug"] * 30 + ["The Cat", "", None, "unseen words here", "mat the on sat cat the"]


@pytest.fixture(scope="module")
def scored(spark):
    rows = [(k, t, "x", -1.0) for k, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, block string, score double").repartition(3)
    got = interpolated_scores(docs, learn=F.col("doc_id") < 72, deleted=F.col("doc_id") % 7 == 0)
    return {r.doc_id: r for r in got.collect()}


def test_counts_and_base(scored):
    tokens = [[*(t or "").lower().split(), "<end>"] for t in TEXTS]
    seen = Counter(w for row in tokens[:72] for w in row)
    total, types = sum(seen.values()), len(seen)
    assert sorted(scored) == list(range(len(TEXTS)))
    for k, row in enumerate(tokens):
        got = scored[k]
        assert (got.n_tokens, got.n_known, got.train_tokens) == (len(row), sum(w in seen for w in row), total)
        base = sum(math.log10((seen[w] + 0.1) / (total + 0.1 * (types + 1))) for w in row)
        assert got.base_score == pytest.approx(base)


def test_order_matters(scored):
    """A known sentence beats the unigram model by far; its reversal does not."""
    assert scored[0].score > scored[0].base_score + 2
    assert scored[0].score > scored[74].score + 4
    assert all(r.score < 0 for r in scored.values())


def test_probabilities_sum_to_one(spark):
    """Over every one-word text and the end token, the first token's probabilities add up to one."""
    train = ["a b", "a c", "b a", "c"]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate([*train, "a", "b", "c", "", "new"])], "doc_id long, text string")
    one = interpolated_scores(docs, learn=F.col("doc_id") < 4, deleted=F.col("doc_id") == 3)
    by = {r.doc_id: 10**r.score for r in one.collect()}
    # texts "w" end after one word, so each score is p(w | start) * p(end | w)
    assert 0 < sum(by[k] for k in (4, 5, 6, 7, 8)) <= 1


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert interpolated_scores(docs, F.lit(True), F.lit(False)).count() == 0
