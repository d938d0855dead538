"""Quality figures against plain counting, and the character model's properties."""

import itertools
import random
import re

import pytest

from tutorscope.llm import quality_rules
from tutorscope.llm.quality_rules import CHARS, ORDER, judged, kneser_ney


def _by_hand(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
    covered = {k + i for k, run in enumerate(runs) if runs.count(run) > 1 for i in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), sum(x in lines[:k] for k, x in enumerate(lines)), len(covered))


def _prose(draw, n):
    return " ".join(draw.choice("the cat sat on a mat while dogs were running over some green hills and é rivers".split()) + draw.choice(["", "", "", ".", ","]) for _ in range(n))


def test_figures_and_verdicts(spark):
    draw = random.Random(3)
    texts = [_prose(draw, draw.randrange(25, 90)) for _ in range(60)]
    odd = [None, "", "one two", "a b c d e f g h " * 6, "x\n \nx\nx\r\ny\n" + texts[0], texts[1].upper(), re.sub(r"(\w) ", r"\1%%%*** ", texts[2]), texts[3]]
    rows = [(k, t, "en" if k % 9 else None, 5) for k, t in enumerate(texts + odd)]
    got = {r.doc_id: r for r in judged(spark.createDataFrame(rows, "doc_id long, text string, lang string, bits int")).collect()}
    assert len(got) == len(rows)
    for k, text, _, _ in rows:
        r = got[k]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == _by_hand(text)
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
    assert all(got[k].kept for k in range(60))
    assert [got[60 + k].kept for k in range(8)] == [False, False, False, False, True, False, False, True]


def test_model_is_a_distribution(spark):
    draw = random.Random(2)
    rows = []
    for key, chars in enumerate(itertools.product("abcd", repeat=ORDER)):
        n = int(draw.paretovariate(0.8))
        rows.append((key, "en", *map(ord, chars), n, n * draw.uniform(0.1, 1), draw.randrange(2), 1))
    grams = spark.createDataFrame(rows, f"key long, lang string, {', '.join(f'{c} int' for c in CHARS)}, n long, weight double, low long, high long")
    sums = kneser_ney(grams).join(grams, "key").groupBy(*CHARS[:-1]).agg({"p": "sum"}).collect()
    assert len(sums) == 4 ** (ORDER - 1)
    assert [r[-1] for r in sums] == pytest.approx([1] * len(sums))


#: Words of made-up texts: scripts beyond ASCII, and a language whose ordinary texts are full of symbols and capitals.
WORDS = {
    "ru": "кошка сидела на ковре пока собаки бежали через зелёные холмы и длинные реки",
    "el": "η γάτα καθόταν στο χαλί ενώ τα σκυλιά έτρεχαν πάνω από πράσινους λόφους",
    "zh": "猫坐在垫子上 狗跑过绿色的山 河流很长 我们今天去学校 他喜欢看书 天气很好",
    "code": "IF(A|B) $SUM<10 #LOOP %MOD &REF *PTR END; CALL(X) <TAG> $ROW|COL",
}


@pytest.mark.parametrize("lang", WORDS)
def test_scrambled_letters_are_noise(spark, lang):
    draw = random.Random(5)
    texts = [" ".join(draw.choice(WORDS[lang].split()) for _ in range(draw.randrange(40, 90))) for _ in range(80)]
    letters = [c for c in texts[0] if c != " "]
    draw.shuffle(letters)
    noise = re.sub(r"\S", lambda _: letters.pop(), texts[0])
    rows = [(k, t, lang) for k, t in enumerate([*texts, noise])]
    kept = {r.doc_id for r in judged(spark.createDataFrame(rows, "doc_id long, text string, lang string")).where("kept").collect()}
    assert kept == set(range(80))


def test_large_model_is_looked_up_in_parts(spark, monkeypatch):
    draw = random.Random(6)
    docs = spark.createDataFrame([(k, _prose(draw, 30), "en") for k in range(20)] + [(20, "", "en"), (21, "é", None)], "doc_id long, text string, lang string")
    bits = lambda: [r.bits for r in judged(docs).orderBy("doc_id").collect()]
    whole = bits()
    monkeypatch.setattr(quality_rules, "PART", 200)
    assert bits() == pytest.approx(whole)


def test_empty_table(spark):
    assert judged(spark.createDataFrame([], "doc_id long, text string, lang string")).count() == 0
