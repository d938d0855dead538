"""Column functions: coercion, strict times, rounding, p-values, text features."""

import pytest
from pyspark.sql import functions as F

from tutorscope.functions.columns import coerce_double, round_half_even, strict_timestamp
from tutorscope.functions.distributions import f_upper_tail, t_two_sided
from tutorscope.functions.text import final_answer, matches_any, reasoning_steps, word_count
from tutorscope.functions.text import OPERATION_RULES, TOPIC_RULES
from tutorscope.plans.corpus import integer_answer_share


def test_coercion_law(spark):
    df = spark.createDataFrame([(" 1.5 ",), ("x",), ("1,000",), ("NaN",), ("-1",), ("",), (None,), ("37.0",), ("1e3",), ("10+",)], "s string")
    got = [r[0] for r in df.select(coerce_double("s")).collect()]
    assert got == [1.5, None, None, None, -1.0, None, None, 37.0, 1000.0, None]


def test_strict_time_fails_on_malformed(spark):
    good = spark.createDataFrame([("2025-01-06T10:00:00",)], "t string")
    assert good.select(strict_timestamp("t", "yyyy-MM-dd'T'HH:mm:ss", "t")).first()[0].hour == 10
    bad = spark.createDataFrame([("2025-01-06T10:00:00",), ("2025-13-45T99:00:00",)], "t string")
    with pytest.raises(Exception):
        bad.select(strict_timestamp("t", "yyyy-MM-dd'T'HH:mm:ss", "t")).collect()


def test_round_half_even_on_binary_values(spark):
    df = spark.createDataFrame([(0.125,), (1.015,), (2.5,), (-0.125,)], "x double")
    got = [r[0] for r in df.select(round_half_even("x", 2)).collect()]
    assert got == [0.12, 1.01, 2.5, -0.12]


def test_p_values(spark):
    one = spark.range(1).select(
        f_upper_tail(F.lit(3.0), F.lit(2.0), F.lit(6.0)).alias("pf"),
        t_two_sided(F.lit(1.4142135623730951), F.lit(6.0)).alias("pt"),
        f_upper_tail(F.lit(float("inf")), F.lit(2.0), F.lit(6.0)).alias("pinf"),
    ).first()
    assert one["pf"] == pytest.approx(0.125, abs=1e-9)
    assert one["pt"] == pytest.approx(0.207031, abs=1e-6)
    assert one["pinf"] == 0.0


def test_text_features(spark):
    # Made-up answers exercising control characters, commas and repeated markers.
    rows = [("", "#### 1,200"), ("a b", "#### -.5"), (None, "#### 3. #### 4"), ("x", "none"), ("y", "<<a\rb>> <<a\nb>>")]
    df = spark.createDataFrame(rows, "q string, a string")
    got = df.select(
        word_count(F.col("q")).alias("wc"), final_answer(F.col("a")).alias("fa"), reasoning_steps(F.col("a")).alias("st")
    ).collect()
    assert [r["wc"] for r in got] == [0, 2, None, 1, 1]
    assert [r["fa"] for r in got] == ["1", "-.5", "3", None, None]
    assert [r["st"] for r in got] == [0, 0, 0, 0, 1]


def test_keyword_flags_over_match(spark):
    df = spark.createDataFrame([("What percent play two-hand football?",), (None,)], "q string")
    rules = {**OPERATION_RULES, **TOPIC_RULES}
    row = df.select(*[matches_any(F.col("q"), r).alias(n) for n, r in rules.items()]).collect()
    flags = {k for k, v in row[0].asDict().items() if v}
    assert flags == {"has_subtraction", "has_money", "has_distance"}
    assert not any(row[1].asDict().values())


def test_strict_time_ignores_the_session_zone(spark):
    """02:30 does not exist in New York on this day, but it is a valid time without a zone."""
    df = spark.createDataFrame([("2024-03-10T02:30:00",)], "t string")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = df.select(strict_timestamp("t", "yyyy-MM-dd'T'HH:mm:ss", "t").cast("string")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == "2024-03-10 02:30:00"


def test_whole_answers_of_any_size(spark):
    answers = spark.createDataFrame([(1e20,), (3.0,), (-2.0,), (0.5,), (None,)], "final_answer_numeric double")
    row = integer_answer_share(answers).first()
    assert (row.integer_n, row.other_n, row.missing_n) == (3, 2, 1)
