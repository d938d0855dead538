"""Rearranged texts against plain string handling, and their exact way back."""

import re
from collections import Counter
from hashlib import sha256

from pyspark.sql import functions as F

from tutorscope.llm import fill_in_middle as fim

TEXTS = ["a\nb\nc\n", "", None, "one line", "\n\n\n", "é\n ü\r\n漢字\nlast", "has <M> inside\nb", "< P>\n<P\n>\n", "x" * 5000 + "\n" + "y\n" * 900, "a\nb\nc\n"]


def _plain(doc_id, text, percent=100, spm_percent=50):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    n, h = len(units), sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(h[k : k + 8], 16) for k in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= percent:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < spm_percent:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def _hash(text):
    return sha256((text or "").encode()).hexdigest()


def _docs(spark):
    rows = [(k, t) for k, t in enumerate(TEXTS * 6)] + [(None, "a\nb\n"), (None, None), (3, "one line"), (3, "another\nline")] + [(5, TEXTS[5])] * 7
    # columns of the operator's own names must not disturb it
    return rows, spark.createDataFrame(rows, "doc_id long, text string").withColumn("row", F.lit("r")).withColumn("place", F.lit(1)).repartition(3)


def test_outputs_match_string_handling(spark, monkeypatch):
    monkeypatch.setattr(fim, "PIECE_BYTES", 7)
    monkeypatch.setattr(fim, "BATCH_BYTES", 900)
    rows, docs = _docs(spark)
    wanted = Counter((k, *_plain(k, t, 60, 30)) for k, t in rows)
    assert Counter(tuple(r) for r in fim.rearranged(docs, percent=60, spm_percent=30).collect()) == wanted
    assert {form for _, _, form, *_ in wanted} == {"plain", "psm", "spm"}


def test_digests_show_the_exact_text_again(spark, tmp_path):
    rows, docs = _docs(spark)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = fim.rearranged_digests(spark, str(tmp_path))
    assert got.columns == ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"]
    wanted = Counter((k, *(p := _plain(k, t))[:4], _hash(p[4]), _hash(t)) for k, t in rows)
    assert Counter(tuple(r) for r in got.collect()) == wanted


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert fim.rearranged(docs).count() == 0
    assert fim.with_digests(fim.output_pieces(docs)).count() == 0
