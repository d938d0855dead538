"""Keep texts that read like their language: counting rules and a perplexity band.

A character model tells ordinary prose from markup, lists and noise. It is an n-gram
model with modified Kneser-Ney smoothing over the characters of any script, one per
language, counted by Spark over all texts. Texts with far more symbols or capitals than is
usual in their language weigh less, so that markup does not become part of the
language; and an n-gram that a single text holds is no evidence that the text reads like
others. The bits of every n-gram are looked up by its 64-bit hash in sorted arrays. Texts outside
their language's band of perplexities are rejected: too high is noise, too low is a
repeated pattern.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tutorscope.llm.storage import stored
from tutorscope.llm.words import IS_WORD, hash_spans, join_hashes, owner, slices, text_bytes, word_hashes

ORDER = 4
#: Characters of an n-gram, the last one being c1.
CHARS = [f"c{k}" for k in range(ORDER, 0, -1)]
SYMBOLS = "#*$%&|<>"
#: A text has full weight up to so many percent of symbols and of capitals more than its language's median text.
MORE_SYMBOLS, MORE_CAPITALS = 1, 10
#: With k times that share, its weight is k ** -FALL.
FALL = 4
#: N-grams whose bits a task holds at once, 100 MB; a larger model is looked up part by part.
PART = 1 << 23
#: Bytes of text that a task works on at once.
SLICE = 1 << 20
#: A text is kept from LOWEST to HIGHEST times the median bits per character of its language.
LOWEST, HIGHEST = 0.75, 1.65

IS_SYMBOL = np.isin(np.arange(256), [ord(c) for c in SYMBOLS])
IS_LETTER_START = (np.arange(256) & 0xC0) != 0x80


@lru_cache(1)
def _alphabet() -> tuple[np.ndarray, np.ndarray]:
    """For every code point, the character it counts as (all digits are 0, all white space is a space), and whether it is a capital."""
    n = 0x110000
    mark = lambda is_kind: np.fromiter((is_kind(chr(k)) for k in range(n)), bool, n)
    same = np.arange(n, dtype=np.uint32)
    same[mark(str.isdecimal)] = ord("0")
    same[mark(str.isspace)] = ord(" ")
    return same, mark(str.isupper)


def _characters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts in a row, and the offset at which each begins (one more at the end)."""
    data, _ = text_bytes(texts)
    sizes = pc.fill_null(pc.utf8_length(texts), 0).to_numpy()
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32), np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)


def _sums(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Sum of each text's values."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[at])


def _keys(points: np.ndarray, at: np.ndarray, langs: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of the n-gram that ends at each character, and its first and second half; a text starts as if after white space."""
    last = _alphabet()[0][points].astype(np.uint64)
    space, starts = np.uint64(ord(" ")), at[:-1][at[1:] > at[:-1]]
    before = np.concatenate([[space], last[:-1]])[: len(last)]
    before[starts] = space
    second = before << np.uint64(21) | last
    first = np.full(len(last), space << np.uint64(21) | space)
    first[2:] = second[:-2]
    first[starts] = space << np.uint64(21) | space
    first[at[:-1][np.diff(at) > 1] + 1] = space << np.uint64(21) | space
    names = pa.array([x or "" for x in langs], pa.string()).dictionary_encode()
    data, ends = text_bytes(names.dictionary)
    salts = hash_spans(data, ends[:-1], ends[1:], fold=False)[names.indices.to_numpy()]
    return join_hashes(first ^ np.repeat(salts, np.diff(at)), second), first, second


def _usual(docs: DataFrame) -> dict[str, tuple[float, float]]:
    """Percent of symbols and of capitals in the median text of each language; the null language is the empty string."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch, most=SLICE)):
            shares = map(pa.array, _shares(*_characters(part["text"])))
            yield pa.RecordBatch.from_arrays([part["lang"], *shares], ["lang", "symbols", "capitals"])

    middle = [F.percentile_approx(c, 0.5, 1000) for c in ("symbols", "capitals")]
    found = docs.select("text", "lang").where("text <> ''").mapInArrow(measure, "lang string, symbols double, capitals double")
    return {name: (a, b) for name, a, b in found.groupBy(F.coalesce("lang", F.lit(""))).agg(*middle).collect()}


def _shares(points: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Percent of symbols and of capitals among each text's characters."""
    symbols = IS_SYMBOL[np.minimum(points, 255)]
    return tuple(100 * _sums(x, at) / np.maximum(np.diff(at), 1) for x in (symbols, _alphabet()[1][points]))


def _counted(docs: DataFrame) -> DataFrame:
    """All n-grams of all texts: ``key``, ``lang``, characters, count ``n``, weight, and the least and greatest hash of the texts that hold it."""
    usual = _usual(docs)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch, most=SLICE)):
            points, at = _characters(part["text"])
            if not len(points):
                continue
            langs = part["lang"].to_pylist()
            most = np.array([usual.get(x or "", (0, 0)) for x in langs]) + [MORE_SYMBOLS, MORE_CAPITALS]
            weights = np.minimum(1, (most / np.maximum(np.column_stack(_shares(points, at)), 1e-9)).min(1)) ** FALL
            data, ends = text_bytes(part["text"])
            marks = hash_spans(data, ends[:-1], ends[1:], fold=False).view(np.int64)
            keys, first, second = _keys(points, at, langs)
            order = np.argsort(keys)
            keys, of = keys[order], np.repeat(np.arange(len(langs)), np.diff(at))[order]
            begins = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            one = order[begins]
            halves = [half[one] >> np.uint64(shift) & np.uint64((1 << 21) - 1) for half in (first, second) for shift in (21, 0)]
            columns = [
                pa.array(keys[begins].view(np.int64)),
                pa.array([x or "" for x in langs], pa.string()).take(pa.array(of[begins])),
                *[pa.array(x.astype(np.int32)) for x in halves],
                pa.array(np.diff(begins, append=len(keys))),
                pa.array(np.add.reduceat(weights[of], begins)),
                pa.array(np.minimum.reduceat(marks[of], begins)),
                pa.array(np.maximum.reduceat(marks[of], begins)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["key", "lang", *CHARS, "n", "weight", "low", "high"])

    schema = f"key long, lang string, {', '.join(f'{c} int' for c in CHARS)}, n long, weight double, low long, high long"
    found = docs.select("text", "lang").mapInArrow(count, schema).groupBy("key", "lang", *CHARS)
    return found.agg(F.sum("n").alias("n"), F.sum("weight").alias("weight"), F.min("low").alias("low"), F.max("high").alias("high"))


def kneser_ney(grams: DataFrame) -> DataFrame:
    """``key`` and ``p`` of every n-gram: the probability of its last character after the others.

    ``grams`` has the columns of the counted n-grams. Of each count, the discount, what light
    texts lack in weight, and all of an n-gram that one text alone holds go to the shorter n-gram.
    """
    levels = [grams]
    for order in range(ORDER - 1, 0, -1):
        # a shorter n-gram counts once for each character seen before it
        shorter = levels[-1].groupBy("lang", *CHARS[-order:])
        ahead = [F.count("*").alias("n"), F.sum(F.col("weight") / F.col("n")).alias("weight"), F.min("low").alias("low"), F.max("high").alias("high")]
        levels.append(stored(shorter.agg(*ahead), "shorter-grams"))
    found = None
    for order, level in enumerate(reversed(levels), 1):
        chars = CHARS[-order:]
        seen = level.groupBy("lang").agg(*[F.greatest(F.count_if(F.col("n") == k), F.lit(1)).alias(f"n{k}") for k in (1, 2, 3, 4)])
        share = F.col("n1") / (F.col("n1") + 2 * F.col("n2"))
        off = [F.least(F.greatest(k - (k + 1) * share * F.col(f"n{k + 1}") / F.col(f"n{k}"), F.lit(0.1)), F.lit(k - 0.1)) for k in (1, 2, 3)]
        off = seen.select("lang", F.array(*off).alias("off"))
        discount = F.element_at("off", F.least("n", F.lit(3)).cast("int"))
        own = F.when(F.col("low") < F.col("high"), F.col("weight") * (1 - discount / F.col("n"))).otherwise(0.0)
        level = level.join(F.broadcast(off), "lang").withColumn("own", own)
        context = ["lang", *chars[:-1]]
        level = level.join(level.groupBy(*context).agg(F.sum("n").alias("total"), F.sum("own").alias("kept"), F.count("*").alias("followers")), context)
        # below single characters, all that the language has are equally likely
        level = level.withColumn("p", 1 / F.col("followers")) if found is None else level.join(found, ["lang", *chars[1:]])
        p = (F.col("own") + (F.col("total") - F.col("kept")) * F.col("p")) / F.col("total")
        found = level.select(*(["key"] if order == ORDER else ["lang", *chars]), p.alias("p"))
    return found


def _repeated(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [x for x in text.split(b"\n") if x.strip()]
    return len(lines) - len(set(lines))


def _repeat_words(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Number of words of each text, and of those within a ``width``-word run that the text has twice or more."""
    words, first = word_hashes(texts, fold=False)
    counts, of = np.diff(first), owner(first)
    run = words
    for back in range(1, width):
        run = join_hashes(run[:-1], words[back:]) if len(run) else run
    covered = np.zeros(len(words) + 1, np.int64)
    whole = np.flatnonzero(np.arange(len(run)) + width <= first[1:][of[: len(run)]])
    if len(whole):
        _, inverse, n = np.unique(join_hashes(run[whole], of[whole].astype(np.uint64)), return_inverse=True, return_counts=True)
        twice = whole[n[inverse] > 1]
        np.add.at(covered, twice, 1)
        np.add.at(covered, twice + width, -1)
    sums = np.concatenate([[0], np.cumsum(np.cumsum(covered)[:-1] > 0)])
    return counts, sums[first[1:]] - sums[first[:-1]]


def _measure(docs: DataFrame, model: DataFrame) -> DataFrame:
    """``docs`` with the counts and bits per character of every text."""
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    parts = 1 + model.count() // PART
    docs = docs.withColumns({n: F.lit(0).cast("long") for n in names} | {"bits": F.lit(0.0)})
    for k in range(parts):
        table = model.where(F.pmod("key", F.lit(parts)) == k).select("key", (-F.log2("p")).cast("float").alias("bits")).toArrow()
        known = table["key"].to_numpy().view(np.uint64)
        order = np.argsort(known)
        docs = stored(_looked_up(docs, known[order], table["bits"].to_numpy()[order], names if k == 0 else []), "quality")
    return docs


def _looked_up(docs: DataFrame, known: np.ndarray, bits: np.ndarray, names: list[str]) -> DataFrame:
    """``docs`` with the bits of the ``known`` n-grams added to each text's, and with the figures ``names``."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch, most=SLICE)):
            points, begins = _characters(part["text"])
            keys = _keys(points, begins, part["lang"].to_pylist())[0]
            lost = np.zeros(len(keys))
            if len(known):
                at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
                lost = np.where(known[at] == keys, bits[at], 0).astype(float)
            new = {"bits": part["bits"].to_numpy() + _sums(lost, begins) / np.maximum(np.diff(begins), 1)}
            if names:
                data, at = text_bytes(part["text"])
                n_words, repeated = _repeat_words(part["text"], 8)
                lines = [_repeated(data[a:b].tobytes()) for a, b in zip(at[:-1], at[1:])]
                figures = [n_words, _sums(IS_WORD[data] & IS_LETTER_START[data], at), _sums(IS_SYMBOL[data], at), lines, repeated]
                new |= {name: np.asarray(values, np.int64) for name, values in zip(names, figures)}
            for name, values in new.items():
                part = part.set_column(part.schema.get_field_index(name), name, pa.array(values))
            yield part

    return docs.mapInArrow(measure, docs.schema)


def judged(docs: DataFrame) -> DataFrame:
    """``docs`` with its texts' figures, ``base_failed`` and ``kept``.

    Figures are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line), ``n_repeat_words``
    (words in eight-word runs that the text has twice or more) and ``bits`` (per character,
    under its language's model). A text fails the base rules with under 20 words or with over 30%
    repeated words; it is kept if it passes them and its bits lie in its language's
    band. Null languages are one language; a null text is empty. ``docs`` needs ``text`` and
    ``lang``; its columns of the figures' names are replaced.
    """
    docs = docs.drop("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "bits", "base_failed", "kept")
    figures = _measure(docs, stored(kneser_ney(stored(_counted(docs), "grams")), "gram-bits")).withColumn(
        "base_failed", (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    )
    middle = figures.where("NOT base_failed").groupBy("lang").agg(F.percentile_approx("bits", 0.5, 1000).alias("_middle"))
    # the model holds a table per language, so a figure per language is small as well
    bands = F.broadcast(middle.withColumnRenamed("lang", "_of_lang"))
    inside = F.col("bits").between(LOWEST * F.col("_middle"), HIGHEST * F.col("_middle"))
    return (
        figures.join(bands, F.col("lang").eqNullSafe(F.col("_of_lang")), "left")
        .withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(False)))
        .drop("_of_lang", "_middle")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality figures and verdict of all ``documents``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    figures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged(docs).select("doc_id", *figures, "base_failed", "kept", "bits")
