"""Question/answer corpus profile: what is in the text, and do the splits look alike?

``features`` adds the per-item text features to the split-tagged corpus (see
``sources.tables.load_corpus``); every other function reads that feature table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tutorscope.functions.columns import round_half_even
from tutorscope.functions.text import (
    OPERATION_RULES,
    TOPIC_RULES,
    ascii_digits,
    final_answer,
    matches_any,
    reasoning_steps,
    word_count,
)
from tutorscope.operators.distribution import histogram
from tutorscope.operators.hypothesis import pearson
from tutorscope.operators.profile import ordered_counts
from tutorscope.operators.quantiles import box_stats
from tutorscope.operators.terms import top_terms
from tutorscope.plans.common import duckdb_box_sql, duckdb_histogram_sql, headline_frame, one_row
from tutorscope.sources.store import commit_run, new_run_id, published, shared_folder, stage_table
from tutorscope.sources.tables import corpus_splits, load_corpus

# Operation flags and their display names, in tie-break order.
OPERATIONS = [
    ("has_addition", "Addition"),
    ("has_subtraction", "Subtraction"),
    ("has_multiplication", "Multiplication"),
    ("has_division", "Division"),
]
TOPICS = [("has_money", "Money"), ("has_time", "Time"), ("has_distance", "Distance")]
SPLIT_ORDER = ["train", "validation"]


def features(corpus: DataFrame) -> DataFrame:
    """The corpus with lengths, word counts, steps, final answer and keyword flags."""
    q, a = F.col("question"), F.col("answer")
    fa = final_answer(a)
    flags = {**OPERATION_RULES, **TOPIC_RULES}
    out = corpus.select(
        "qa_id",
        "split",
        F.length(q).cast("int").alias("question_length"),
        word_count(q).alias("question_word_count"),
        F.length(a).cast("int").alias("answer_length"),
        word_count(a).alias("answer_word_count"),
        reasoning_steps(a).alias("reasoning_steps"),
        fa.alias("final_answer"),
        ascii_digits(fa).try_cast("double").alias("final_answer_numeric"),
        *[matches_any(q, rules).alias(name) for name, rules in flags.items()],
    )
    total = sum((F.col(name).cast("int") for name in OPERATION_RULES), F.lit(0))
    return out.withColumn("total_operations", total.cast("int"))


def operation_frequencies(feats: DataFrame) -> DataFrame:
    """Per operation flag: rows set, % of rows, and share of all flag hits."""
    one = feats.agg(F.count(F.lit(1)).alias("_n"), *[F.count_if(c).alias(c) for c, _ in OPERATIONS])
    hits = sum((F.col(c) for c, _ in OPERATIONS), F.lit(0))
    rows = [
        F.struct(
            F.lit(i + 1).alias("ordinal"),
            F.lit(name).alias("operation"),
            F.col(c).alias("n"),
            F.try_divide(F.col(c) * 100.0, F.col("_n")).alias("pct_of_rows"),
            F.when(hits > 0, F.col(c) * 100.0 / hits).alias("share_of_hits"),
        )
        for i, (c, name) in enumerate(OPERATIONS)
    ]
    return one.select(F.inline(F.array(*rows)))


def most_common_operation(feats: DataFrame) -> DataFrame:
    """The operation flagged most often; ties go to the earliest operation."""
    top = operation_frequencies(feats).orderBy(F.col("n").desc(), F.col("ordinal").asc()).limit(1)
    return top.select(F.lower("operation").alias("operation"), F.col("operation").alias("operation_title"))


def topic_keyword_counts(feats: DataFrame) -> DataFrame:
    """Rows flagged as money, time and distance problems."""
    one = feats.agg(*[F.count_if(c).alias(c) for c, _ in TOPICS])
    rows = [
        F.struct(F.lit(i + 1).alias("ordinal"), F.lit(name).alias("topic"), F.col(c).alias("n"))
        for i, (c, name) in enumerate(TOPICS)
    ]
    return one.select(F.inline(F.array(*rows)))


def integer_answer_share(feats: DataFrame) -> DataFrame:
    """Whole-number final answers, the remainder, missing answers and the integer %."""
    x = F.col("final_answer_numeric")
    one = feats.agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(x % 1 == 0).alias("integer_n"),
        F.count_if(x.isNull()).alias("missing_n"),
    )
    return one.select(
        "integer_n",
        (F.col("_n") - F.col("integer_n")).alias("other_n"),
        "missing_n",
        round_half_even(F.try_divide(F.col("integer_n") * 100.0, F.col("_n")), 1).alias("integer_pct"),
    )


def summary(feats: DataFrame) -> DataFrame:
    """Headline corpus figures, with the integer share and most common operation."""
    one = feats.agg(
        F.count(F.lit(1)).alias("total_problems"),
        F.count_if(F.col("split") == "train").alias("train_problems"),
        F.count_if(F.col("split") == "validation").alias("validation_problems"),
        round_half_even(F.avg("question_word_count"), 1).alias("avg_question_length"),
        round_half_even(F.avg("answer_word_count"), 1).alias("avg_answer_length"),
        round_half_even(F.avg("reasoning_steps"), 1).alias("avg_reasoning_steps"),
        F.min("reasoning_steps").alias("min_reasoning_steps"),
        F.max("reasoning_steps").alias("max_reasoning_steps"),
    )
    share = one_row(integer_answer_share(feats))["integer_pct"]
    top = most_common_operation(feats).first()
    return one.select(
        "*",
        F.lit(share).cast("double").alias("integer_answers_ratio"),
        F.lit(top["operation"] if top else None).cast("string").alias("most_common_operation"),
    )


def word_count_histograms(feats: DataFrame, bins: int = 30) -> DataFrame:
    """Equal-width histograms of question and answer word counts."""
    return histogram(feats, ["question_word_count", "answer_word_count"], bins)


def final_answer_histogram(feats: DataFrame, bins: int = 30) -> DataFrame:
    """Equal-width histogram of numeric final answers within [0, 1000]."""
    kept = feats.where(F.col("final_answer_numeric").between(0, 1000))
    return histogram(kept, ["final_answer_numeric"], bins).drop("column_name")


def question_words_by_split_box(feats: DataFrame) -> DataFrame:
    """Box figures of question word count per split."""
    return box_stats(feats, "question_word_count", ["split"])


def length_correlation(feats: DataFrame) -> DataFrame:
    """Pearson r of question and answer word counts."""
    return feats.agg(*pearson("question_word_count", "answer_word_count"))


def word_count_scatter(feats: DataFrame) -> DataFrame:
    """The (question words, answer words) pairs per item."""
    return feats.dropna(subset=["question_word_count", "answer_word_count"]).select(
        "qa_id", "split", F.col("question_word_count").alias("x"), F.col("answer_word_count").alias("y")
    )


def steps_by_split(feats: DataFrame) -> DataFrame:
    """Reasoning-step frequencies per split, aligned by step count."""
    return feats.groupBy("reasoning_steps").agg(
        F.count_if(F.col("split") == "train").alias("train_n"),
        F.count_if(F.col("split") == "validation").alias("validation_n"),
    )


def split_comparison(feats: DataFrame) -> DataFrame:
    """Train and validation means of word counts, steps and operation %, with their gap."""
    metrics = [
        ("Avg Question Length", F.col("question_word_count").cast("double")),
        ("Avg Answer Length", F.col("answer_word_count").cast("double")),
        ("Avg Reasoning Steps", F.col("reasoning_steps").cast("double")),
        *[(f"{name} %", F.col(c).cast("double") * 100) for c, name in OPERATIONS],
    ]
    aggs = []
    for i, (_, expr) in enumerate(metrics):
        for s in SPLIT_ORDER:
            aggs.append(F.avg(F.when(F.col("split") == s, expr)).alias(f"_{i}_{s}"))
    one = feats.agg(*aggs)
    rows = [
        F.struct(
            F.lit(i + 1).alias("ordinal"),
            F.lit(name).alias("metric"),
            F.col(f"_{i}_train").alias("train"),
            F.col(f"_{i}_validation").alias("validation"),
            F.abs(F.col(f"_{i}_train") - F.col(f"_{i}_validation")).alias("abs_diff"),
        )
        for i, (name, _) in enumerate(metrics)
    ]
    return one.select(F.inline(F.array(*rows)))


def sample_head(corpus: DataFrame, k: int = 10) -> DataFrame:
    """The first k items, train split first, then by id."""
    order = F.array_position(F.array(*[F.lit(s) for s in SPLIT_ORDER]), F.col("split"))
    top = corpus.orderBy(order, F.col("qa_id")).limit(k)
    w = Window.orderBy(order, F.col("qa_id"))
    return top.select(
        F.row_number().over(w).cast("int").alias("position"), "qa_id", "split", "question", "answer"
    )


def corpus_ordered_counts(feats: DataFrame) -> DataFrame:
    """Frequencies of reasoning-step counts and operation counts in ascending order."""
    return ordered_counts(feats, ["reasoning_steps", "total_operations"], value_type="int")


def term_frequencies(corpus: DataFrame, k: int = 200) -> DataFrame:
    """The k heaviest terms of the lower-cased questions, with relative weights."""
    return top_terms(corpus, "question", k)


def corpus_report(spark: SparkSession, splits: dict[str, str], out_root: str, run_id: str | None = None) -> DataFrame:
    """Whole corpus profile, stored as result tables under ``out_root``.

    The splits are read once into a stored feature table that every figure
    reads. A failing figure group is recorded and does not stop the others.
    """
    run_id = run_id or new_run_id()
    corpus = spark.read.parquet(stage_table(load_corpus(spark, splits), out_root, "corpus", run_id))
    feats = spark.read.parquet(stage_table(features(corpus), out_root, "corpus_features", run_id))
    builders = {
        "corpus_summary": lambda: summary(feats),
        "word_count_histograms": lambda: word_count_histograms(feats),
        "final_answer_histogram": lambda: final_answer_histogram(feats),
        "question_words_by_split_box": lambda: question_words_by_split_box(feats),
        "length_correlation": lambda: length_correlation(feats),
        "steps_by_split": lambda: steps_by_split(feats),
        "operation_frequencies": lambda: operation_frequencies(feats),
        "topic_keyword_counts": lambda: topic_keyword_counts(feats),
        "integer_answer_share": lambda: integer_answer_share(feats),
        "split_comparison": lambda: split_comparison(feats),
        "most_common_operation": lambda: most_common_operation(feats),
        "corpus_ordered_counts": lambda: corpus_ordered_counts(feats),
        "sample_head": lambda: sample_head(corpus),
        "term_frequencies": lambda: term_frequencies(corpus),
    }
    stored, failed = {}, []
    for name, build in builders.items():
        try:
            stored[name] = spark.read.parquet(stage_table(build(), out_root, name, run_id))
        except Exception as err:
            failed.append((name, type(err).__name__))
    items = []
    if "corpus_summary" in stored:
        s = one_row(stored["corpus_summary"])
        items += [("summary", c, s[c]) for c in stored["corpus_summary"].columns]
    if "split_comparison" in stored:
        for r in stored["split_comparison"].orderBy("ordinal").collect():
            items += [("comparison", f"{r['metric']}|{c}", r[c]) for c in ("train", "validation", "abs_diff")]
    items += [("failed", name, reason) for name, reason in failed]
    commit_run(spark, out_root, ["corpus", "corpus_features", *stored], run_id, "corpus")
    return headline_frame(spark, items)


def corpus_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """The split-tagged corpus of a data folder."""
    return load_corpus(spark, corpus_splits(data_dir))


def split_corpus_scan_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both corpus splits as one table tagged train / validation, stored."""
    return published(corpus_at(spark, data_dir), "corpus")


def corpus_features_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-item text features of the corpus of a data folder, stored beside the corpus."""
    return published(features(published(corpus_at(spark, data_dir), "corpus")), "corpus_features")


def corpus_summary_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline corpus figures of a data folder."""
    return summary(features(corpus_at(spark, data_dir)))


def word_count_histograms_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word-count histograms of a data folder."""
    return word_count_histograms(features(corpus_at(spark, data_dir)))


def final_answer_histogram_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final-answer histogram of a data folder."""
    return final_answer_histogram(features(corpus_at(spark, data_dir)))


def question_words_by_split_box_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question word-count box figures per split of a data folder."""
    return question_words_by_split_box(features(corpus_at(spark, data_dir)))


def length_correlation_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question and answer length correlation of a data folder."""
    return length_correlation(features(corpus_at(spark, data_dir)))


def word_count_scatter_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """(question words, answer words) pairs of a data folder."""
    return word_count_scatter(features(corpus_at(spark, data_dir)))


def steps_by_split_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reasoning-step frequencies per split of a data folder."""
    return steps_by_split(features(corpus_at(spark, data_dir)))


def operation_frequencies_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operation flag frequencies of a data folder."""
    return operation_frequencies(features(corpus_at(spark, data_dir)))


def topic_keyword_counts_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money, time and distance counts of a data folder."""
    return topic_keyword_counts(features(corpus_at(spark, data_dir)))


def integer_answer_share_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-number answer share of a data folder."""
    return integer_answer_share(features(corpus_at(spark, data_dir)))


def split_comparison_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and validation comparison of a data folder."""
    return split_comparison(features(corpus_at(spark, data_dir)))


def most_common_operation_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most common operation of a data folder."""
    return most_common_operation(features(corpus_at(spark, data_dir)))


def sample_head_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """First ten corpus items of a data folder."""
    return sample_head(corpus_at(spark, data_dir))


def corpus_ordered_counts_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered step and operation-count frequencies of a data folder."""
    return corpus_ordered_counts(features(corpus_at(spark, data_dir)))


def term_frequencies_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top question terms of a data folder."""
    return term_frequencies(corpus_at(spark, data_dir))


def corpus_report_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole corpus report of a data folder, stored under the shared checkpoint folder."""
    return corpus_report(spark, corpus_splits(data_dir), shared_folder(spark, "tutorscope", "results"))


# Check SQL: DuckDB statements of the corpus queries over the raw splits, compared
# with the queries by the tests. DuckDB's regex classes are ASCII-only, so the
# Unicode white space, digit and word classes are spelled out.
_WS = r"\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
_WORD_CHAR = r"\p{L}\p{N}\p{Mn}\p{Mc}\p{Me}_"


def _duck_flag(column: str, rules: list[str]) -> str:
    """DuckDB test of keyword rules, with word boundaries written out."""
    parts = []
    for rule in rules:
        body = rule.replace(r"\d", r"\p{Nd}")
        left = body.startswith(r"\b")
        right = body.endswith(r"\b") and len(body) > 2
        core = body[2 if left else 0 : len(body) - (2 if right else 0)]
        pattern = (f"(^|[^{_WORD_CHAR}])" if left else "") + core + (f"([^{_WORD_CHAR}]|$)" if right else "")
        parts.append(f"regexp_matches(lower({column}), '{pattern}')")
    return f"coalesce({' OR '.join(parts)}, false)"


_CORPUS_SQL = """SELECT qa_id, 'train' AS split, question, answer FROM qa_train
UNION ALL SELECT qa_id, 'validation', question, answer FROM qa_test"""

SPLIT_CORPUS_SCAN_SQL = _CORPUS_SQL

SAMPLE_HEAD_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY CASE split WHEN 'train' THEN 1 ELSE 2 END, qa_id) AS INTEGER) AS position,
       qa_id, split, question, answer
FROM ({_CORPUS_SQL}) ORDER BY position LIMIT 10
"""

_FLAG_SQL = ",\n       ".join(
    f"{_duck_flag('question', rules)} AS {name}" for name, rules in {**OPERATION_RULES, **TOPIC_RULES}.items()
)

CORPUS_FEATURES_SQL = f"""
WITH c AS ({_CORPUS_SQL}),
f AS (
SELECT qa_id, split,
       CAST(length(question) AS INTEGER) AS question_length,
       CAST(len(regexp_extract_all(question, '[^{_WS}]+')) AS INTEGER) AS question_word_count,
       CAST(length(answer) AS INTEGER) AS answer_length,
       CAST(len(regexp_extract_all(answer, '[^{_WS}]+')) AS INTEGER) AS answer_word_count,
       CAST(coalesce(len(regexp_extract_all(answer, '<<[^\\n]*?>>')), 0) AS INTEGER) AS reasoning_steps,
       nullif(regexp_extract(answer, '####[{_WS}]*([-+]?\\p{{Nd}}*\\.?\\p{{Nd}}+)', 1), '') AS final_answer,
       {_FLAG_SQL}
FROM c)
SELECT qa_id, split, question_length, question_word_count, answer_length, answer_word_count, reasoning_steps,
       final_answer, TRY_CAST(final_answer AS DOUBLE) AS final_answer_numeric,
       has_addition, has_subtraction, has_multiplication, has_division, has_money, has_time, has_distance,
       CAST(has_addition AS INTEGER) + CAST(has_subtraction AS INTEGER) + CAST(has_multiplication AS INTEGER)
         + CAST(has_division AS INTEGER) AS total_operations
FROM f
"""

_FEATS = f"({CORPUS_FEATURES_SQL})"
_OPS = [("has_addition", "Addition"), ("has_subtraction", "Subtraction"), ("has_multiplication", "Multiplication"), ("has_division", "Division")]

OPERATION_FREQUENCIES_SQL = f"""
WITH s AS (SELECT count(*) AS n, {", ".join(f"count(CASE WHEN {c} THEN 1 END) AS {c}" for c, _ in _OPS)} FROM {_FEATS}),
h AS (SELECT *, {" + ".join(c for c, _ in _OPS)} AS hits FROM s)
""" + "\nUNION ALL ".join(
    f"SELECT {i + 1} AS ordinal, '{name}' AS operation, CAST({c} AS BIGINT) AS n, {c} * 100.0 / n AS pct_of_rows, "
    f"CASE WHEN hits > 0 THEN {c} * 100.0 / hits END AS share_of_hits FROM h"
    for i, (c, name) in enumerate(_OPS)
)

MOST_COMMON_OPERATION_SQL = f"""
SELECT lower(operation) AS operation, operation AS operation_title
FROM ({OPERATION_FREQUENCIES_SQL}) ORDER BY n DESC, ordinal LIMIT 1
"""

TOPIC_KEYWORD_COUNTS_SQL = "\nUNION ALL ".join(
    f"SELECT {i + 1} AS ordinal, '{name}' AS topic, CAST(count(CASE WHEN {c} THEN 1 END) AS BIGINT) AS n FROM {_FEATS}"
    for i, (c, name) in enumerate([("has_money", "Money"), ("has_time", "Time"), ("has_distance", "Distance")])
)

INTEGER_ANSWER_SHARE_SQL = f"""
WITH s AS (SELECT count(*) AS n,
                  count(CASE WHEN final_answer_numeric IS NOT NULL AND final_answer_numeric = floor(final_answer_numeric) THEN 1 END) AS i,
                  count(CASE WHEN final_answer_numeric IS NULL THEN 1 END) AS m FROM {_FEATS})
SELECT CAST(i AS BIGINT) AS integer_n, CAST(n - i AS BIGINT) AS other_n, CAST(m AS BIGINT) AS missing_n,
       round_even(i * 100.0 / n * 10, 0) / 10 AS integer_pct FROM s
"""

CORPUS_SUMMARY_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS total_problems,
       CAST(count(CASE WHEN split = 'train' THEN 1 END) AS BIGINT) AS train_problems,
       CAST(count(CASE WHEN split = 'validation' THEN 1 END) AS BIGINT) AS validation_problems,
       round_even(avg(question_word_count) * 10, 0) / 10 AS avg_question_length,
       round_even(avg(answer_word_count) * 10, 0) / 10 AS avg_answer_length,
       round_even(avg(reasoning_steps) * 10, 0) / 10 AS avg_reasoning_steps,
       min(reasoning_steps) AS min_reasoning_steps, max(reasoning_steps) AS max_reasoning_steps,
       (SELECT integer_pct FROM ({INTEGER_ANSWER_SHARE_SQL})) AS integer_answers_ratio,
       (SELECT operation FROM ({MOST_COMMON_OPERATION_SQL})) AS most_common_operation
FROM {_FEATS}
"""

WORD_COUNT_HISTOGRAMS_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, * FROM ({duckdb_histogram_sql(f'SELECT CAST({c} AS DOUBLE) AS x FROM {_FEATS}', 30)})"
    for c in ("question_word_count", "answer_word_count")
)

FINAL_ANSWER_HISTOGRAM_SQL = duckdb_histogram_sql(
    f"SELECT final_answer_numeric AS x FROM {_FEATS} WHERE final_answer_numeric BETWEEN 0 AND 1000", 30
)

QUESTION_WORDS_BY_SPLIT_BOX_SQL = duckdb_box_sql(
    f"SELECT split AS g, CAST(question_word_count AS DOUBLE) AS x FROM {_FEATS}", "split"
)

LENGTH_CORRELATION_SQL = f"""
SELECT CASE WHEN regr_count(y, x) >= 2 AND regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0
            THEN regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)) END AS r,
       CAST(regr_count(y, x) AS BIGINT) AS n_pairs
FROM (SELECT CAST(question_word_count AS DOUBLE) AS x, CAST(answer_word_count AS DOUBLE) AS y FROM {_FEATS})
"""

STEPS_BY_SPLIT_SQL = f"""
SELECT reasoning_steps, CAST(count(CASE WHEN split = 'train' THEN 1 END) AS BIGINT) AS train_n,
       CAST(count(CASE WHEN split = 'validation' THEN 1 END) AS BIGINT) AS validation_n
FROM {_FEATS} GROUP BY reasoning_steps
"""

_COMPARED = [
    ("Avg Question Length", "CAST(question_word_count AS DOUBLE)"),
    ("Avg Answer Length", "CAST(answer_word_count AS DOUBLE)"),
    ("Avg Reasoning Steps", "CAST(reasoning_steps AS DOUBLE)"),
    *[(f"{name} %", f"CAST({c} AS DOUBLE) * 100") for c, name in _OPS],
]
SPLIT_COMPARISON_SQL = "\nUNION ALL ".join(
    f"""SELECT {i + 1} AS ordinal, '{name}' AS metric, t, v, abs(t - v) AS abs_diff FROM (
        SELECT avg(CASE WHEN split = 'train' THEN {expr} END) AS t,
               avg(CASE WHEN split = 'validation' THEN {expr} END) AS v FROM {_FEATS})"""
    for i, (name, expr) in enumerate(_COMPARED)
).replace("abs(t - v) AS abs_diff", "abs(t - v) AS abs_diff").replace(" t, v, ", " t AS train, v AS validation, ")

CORPUS_ORDERED_COUNTS_SQL = f"""
WITH c AS (SELECT 'reasoning_steps' AS column_name, reasoning_steps AS value, CAST(count(*) AS BIGINT) AS n
           FROM {_FEATS} GROUP BY reasoning_steps
           UNION ALL SELECT 'total_operations', total_operations, CAST(count(*) AS BIGINT) FROM {_FEATS} GROUP BY total_operations)
SELECT column_name, value, CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) AS INTEGER) AS ordinal, n FROM c
"""
