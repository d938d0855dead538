"""Each stage's decisions take effect, on made-up documents."""

import random

import corpus_pipeline


def test_stages(spark):
    draw = random.Random(8)
    words = "the cat sat on a mat while dogs were running over some green hills and long rivers".split()
    prose = lambda n: " ".join(draw.choice(words) + draw.choice(["", "", ","]) for _ in range(n))
    good = [prose(60) for _ in range(80)]
    secret = "token = '" + "0123456789abcdef" * 2 + "'"  # made up for the test
    texts = [*good, good[3], good[4] + " end", "short", None, "%%% ### " * 40, f"{prose(50)} {secret}"]
    rows = [(k, t, "en", f"s{k % 2}", len(t or "")) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = []
    for name, stage in corpus_pipeline.STAGES:
        before = docs
        docs = stage(spark, docs, "").cache()
        kept.append({r.doc_id for r in docs.collect()})
        assert name == "piece encoding" or docs.columns == before.columns
    everything = set(range(len(texts)))
    assert kept[0] == everything - {82, 83, 84}
    assert kept[1] == kept[0] - {80, 81} == kept[2]
    assert kept[3] <= kept[2] and kept[4] == kept[3]
    assert docs.count() == before.count() > len(kept[3])
    assert before.where("text LIKE '%0123456789abcdef%' OR n_chars <> length(text)").count() == 0


def test_one_row_of_each_group_stays(spark):
    draw = random.Random(9)
    one, two, three, four = (" ".join(str(draw.randrange(10**6)) for _ in range(40)) for _ in range(4))
    rows = [(1, one), (1, one), (1, one), (2, one), (3, two), (4, two), (4, three), (5, three + " end"), (6, ""), (6, ""), (7, None), (None, four)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.drop_copies(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(1, one), (3, two), (4, three), (6, ""), (7, None), (None, four)], key=str)


def test_own_columns_stay(spark):
    """Columns that share a name with one that a stage works with keep their values."""
    names = ["size", "middle", "passes", "rules", "row_key", "kept", "bits", "secrets", "copies", "target", "n_words", "component_id"]
    draw = random.Random(11)
    prose = [" ".join(draw.choice("some green hills and long rivers under a blue sky".split()) for _ in range(40)) for _ in range(30)]
    rows = [(k, t, "en", "s", len(t), *[f"{name} {k}" for name in names]) for k, t in enumerate(prose)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "lang", "source", "n_chars", *names])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns
        found = [tuple(r) for r in kept.collect()]
        assert found and set(found) <= set(rows), name
