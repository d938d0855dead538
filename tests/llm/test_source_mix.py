"""The source mix: quotas, repetition limits, overlapping sources and odd rows."""

import random

import pytest
from pyspark.sql import functions as F

from tutorscope.llm.source_mix import mixed, mixed_documents, route, source_targets, weighted_mix


def test_route_moves_words_between_sources():
    """Documents of both sources must serve b, as the others can only serve a."""
    given = route({"a": 100, "ab": 100}, {"a": ["a"], "ab": ["a", "b"]}, {"a": 100, "b": 100}, 1)
    assert given == {"a": 100, "ab": 100}
    given = route({"ab": 100, "a": 100}, {"ab": ["a", "b"], "a": ["a"]}, {"a": 100, "b": 150}, 2)
    assert given == {"ab": 150, "a": 100}
    assert route({"a": 10}, {"a": ["a"]}, {"a": 99}, 2) == {"a": 20}
    assert route({"a": 10}, {"a": []}, {"a": 99}, 2) == {"a": 0}


def test_targets():
    targets = source_targets({"b": 100, "a": 10, None: 100, "c": 100})
    assert targets == {"a": 20, None: 200, "b": pytest.approx(245 / 3), "c": pytest.approx(490 / 3)}
    assert source_targets({"a": 0}) == {"a": 0}


def test_mix_meets_targets(spark):
    draw = random.Random(4)
    rows = [(k, " ".join("w" * draw.randrange(1, 300)), draw.choice(["big"] * 6 + ["x", "y", None, ""]), 1) for k in range(900)]
    rows += [(2000, None, "x", 1), (2001, "", "only empty", 1), (2002, "one", "tiny", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies int")
    got = weighted_mix(docs).collect()
    assert len(got) == len(rows)
    by = {}
    for r in got:
        assert r.size == len((r.text or "").split()) and 0 <= r.copies <= 2
        by.setdefault((r.source, r.source_size, r.target), []).append(r.copies * r.size)
    for (source, size, target), taken in by.items():
        assert target <= 2 * size
        assert abs(sum(taken) - target) <= max(0.002 * target, 3), source
    again = weighted_mix(docs.repartition(5)).collect()
    assert {(r.doc_id, r.copies) for r in got} == {(r.doc_id, r.copies) for r in again}
    out = mixed_documents(docs)
    assert out.columns == docs.columns and out.count() == sum(r.copies for r in got)


def test_overlapping_sources(spark):
    docs = spark.range(300).selectExpr("id doc_id", "CASE id % 3 WHEN 0 THEN array('a') WHEN 1 THEN array('b', 'a') ELSE array() END s", "10 n")
    got = mixed(docs, F.col("s"), F.col("n"), {"a": 1000, "b": 500}, repeats=1)
    taken = {r[0]: r[1] for r in got.groupBy(F.col("doc_id") % 3).agg(F.sum(F.col("copies") * 10)).collect()}
    assert taken[0] + taken[1] == 1500 and 500 <= taken[1] <= 1000 and taken[2] == 0


def test_empty_table(spark):
    assert weighted_mix(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
