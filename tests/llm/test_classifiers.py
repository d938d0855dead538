"""Held-out accuracy of the text classifiers on made-up texts, and their behaviour without labels."""

import random

from pyspark.sql import functions as F

from tutorscope.llm.quality_classifier import classified
from tutorscope.llm.toxicity import _grams, toxicity


def _data(spark, mark):
    """Texts of invented words; ``mark`` makes those with label 1 differ."""
    draw = random.Random(9)
    words = ["".join(draw.choice("aeioulnrst") for _ in range(draw.randrange(2, 8))) for _ in range(300)]
    rows, labels = [], []
    for k in range(400):
        text = [draw.choice(words) for _ in range(draw.randrange(20, 80))]
        label = int(k % 4 == 0)
        rows.append((k, " ".join(mark(text, draw) if label else text), 0.5))
        labels.append((k, label))
    odd = [(1000, None, 0.0), (1001, "", 0.0), (1002, "?", 0.0), (1003, "a" * 300000, 0.0)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, score double")
    return docs, spark.createDataFrame([*labels, (5, None), (5, 0), (None, 1)], "doc_id long, bad int")


def _accuracy(scores, held):
    rows = {r.doc_id: r.score for r in scores.collect()}
    assert len(rows) == 404 and all(0 <= s <= 1 for s in rows.values())
    own = [k for k in range(400) if k % 5 in held]
    return sum((rows[k] >= 0.5) == (k % 4 == 0) for k in own) / len(own)


def test_network_learns_junk(spark):
    docs, labels = _data(spark, lambda text, draw: [w + draw.choice(["%%%", "***"]) for w in text])
    assert _accuracy(classified(docs, labels, "bad", learn=F.col("doc_id") % 5 != 0), held={0}) > 0.95


def test_ngrams_learn_insults(spark):
    docs, labels = _data(spark, lambda text, draw: [*text[:9], "Blorghead!", *text[9:]])
    assert _accuracy(toxicity(docs, labels, "bad", learn=F.col("doc_id") % 5 != 0), held={0}) > 0.95


def test_without_labels(spark):
    docs, labels = _data(spark, lambda text, draw: text)
    for model in (classified, toxicity):
        scores = {r.score for r in model(docs, labels, "bad", learn=F.lit(False)).collect()}
        assert scores == {0.5}
        assert model(docs.limit(0), labels, "bad", learn=F.lit(True)).count() == 0


def test_grams_stay_within_texts():
    import pyarrow as pa

    keys, of = _grams(pa.array(["Ab!c", None, "xyz"]))
    text = [k.to_bytes(5, "big").decode() for k in keys.tolist()]
    assert list(zip(of.tolist(), text)) == [(0, " ab c"), (0, "ab c "), (2, " xyz ")]
