"""Corpus features of texts written for these tests, against values worked out by hand."""

import pytest

from tutorscope.plans import corpus

FLAGS = ("addition", "subtraction", "multiplication", "division", "money", "time", "distance")


def _features(spark, question, answer):
    rows = spark.createDataFrame(
        [(1, "train", question, answer)], "qa_id long, split string, question string, answer string"
    )
    return corpus.features(rows).first()


@pytest.mark.parametrize(
    "question,flags",
    [
        ("Ann has 3 pens plus 4 pens.", {"addition"}),
        ("ADD the numbers; what is the product?", {"addition", "multiplication"}),
        ("A well-known sumo wrestler", {"subtraction"}),
        ("He drives 60 miles per hour", {"division", "time", "distance"}),
        ("What percent is left?", {"money"}),
        ("It is $5 / 2", {"division", "money"}),
        ("", set()),
        (None, set()),
    ],
)
def test_keyword_flags(spark, question, flags):
    row = _features(spark, question, "#### 1")
    assert {f for f in FLAGS if row[f"has_{f}"]} == flags
    assert row["total_operations"] == len(flags & set(FLAGS[:4]))


@pytest.mark.parametrize(
    "answer,text,number",
    [
        ("2+2=<<2+2=4>>4\n#### 4", "4", 4.0),
        ("#### -1.5 and then #### 7", "-1.5", -1.5),
        ("####\x1c5", "5", 5.0),
        ("#### ٣٤", "٣٤", 34.0),
        ("#### 1,000", "1", 1.0),
        ("#### none", None, None),
        ("", None, None),
        (None, None, None),
    ],
)
def test_final_answers(spark, answer, text, number):
    row = _features(spark, "q", answer)
    assert (row["final_answer"], row["final_answer_numeric"]) == (text, number)


def test_lengths_words_and_steps(spark):
    row = _features(spark, "two\u00a0words", "a <<1+1=2>> b <<2\n>> <<x>>")
    assert (row["question_length"], row["question_word_count"]) == (9, 2)
    assert (row["answer_word_count"], row["reasoning_steps"]) == (6, 2)
    empty = _features(spark, None, "")
    assert (empty["question_length"], empty["question_word_count"]) == (None, None)
    assert (empty["answer_length"], empty["answer_word_count"], empty["reasoning_steps"]) == (0, 0, 0)
