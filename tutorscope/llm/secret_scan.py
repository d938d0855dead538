"""Find credentials in texts with regular expressions behind a trigram index.

Most rules can only match where certain three-letter strings occur. Those strings are
derived from each rule's expression as alternatives of sets: some alternative's
trigrams must all be in the text. For every run of documents an inverted index lists which
document holds which of the needed trigrams; intersecting the lists leaves the candidates on
which a rule is run. A rule from which no trigram follows is run on every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from re import _constants as ops
from re import _parser as parser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tutorscope.llm.words import slices, text_bytes

ANY = frozenset({frozenset()})
MOST = 64
_LOWER = np.arange(256, dtype=np.int32)
_LOWER[65:91] += 32


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` are secrets if their ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0


#: A run of 16 or more is the same as a maximal run that has 16 characters.
BASE_RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 18),
    Rule("hex", r"[0-9a-f]{16,}"),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("code_host", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("cloud", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)


def _both(one: frozenset, other: frozenset) -> frozenset:
    """Both conditions; only the shorter one where their product would be long, which asks for less but never for too much."""
    return frozenset(a | b for a in one for b in other) if len(one) * len(other) <= MOST else min(one, other, key=len)


def _either(queries: list[frozenset]) -> frozenset:
    found = frozenset().union(*queries)
    return ANY if frozenset() in found else found


def _of_strings(strings: set[str]) -> frozenset:
    return _either([frozenset({frozenset(s[k : k + 3] for k in range(len(s) - 2))}) for s in strings])


def _strings(op: object, arg: object) -> set[str] | None:
    """All strings that a part of an expression matches, if they are few and plain."""
    if op is ops.LITERAL:
        return {chr(arg).lower()} if arg < 128 else None
    if op is ops.IN and len(arg) <= 5 and all(o is ops.LITERAL and a < 128 for o, a in arg):
        return {chr(a).lower() for _, a in arg}
    if op is ops.MAX_REPEAT and arg[:2] == (0, 1):
        found = _sequence(arg[2])
        return found and found | {""}
    if op is ops.SUBPATTERN:
        return _sequence(arg[3])
    if op is ops.BRANCH:
        parts = [_sequence(x) for x in arg[1]]
        return set().union(*parts) if all(parts) else None
    return None


def _sequence(items: object) -> set[str] | None:
    found = {""}
    for op, arg in items:
        more = _strings(op, arg)
        if not more or len(found) * len(more) > MOST:
            return None
        found = {a + b for a in found for b in more}
    return found


def _query(items: object) -> frozenset:
    query, run = ANY, {""}
    for op, arg in items:
        more = _strings(op, arg)
        if more and len(run) * len(more) <= MOST:
            run = {a + b for a in run for b in more}
            continue
        query, run = _both(query, _of_strings(run)), {""}
        if op is ops.SUBPATTERN:
            query = _both(query, _query(arg[3]))
        elif op is ops.BRANCH:
            query = _both(query, _either([_query(x) for x in arg[1]]))
        elif op in (ops.MAX_REPEAT, ops.MIN_REPEAT) and arg[0] > 0:
            query = _both(query, _query(arg[2]))
    return _both(query, _of_strings(run))


def trigram_query(pattern: str) -> frozenset:
    """Sets of lower-case trigrams; every text that matches holds all of at least one set."""
    return _query(parser.parse(pattern))


def _postings(texts: pa.Array, trigrams: list[str]) -> dict[str, np.ndarray]:
    """For each trigram, which texts hold it in any case."""
    data, at = text_bytes(texts)
    found = {t: np.zeros(len(at) - 1, bool) for t in trigrams}
    if len(data) < 3 or not trigrams:
        return found
    low = _LOWER[data]
    codes = (low[:-2] << 16) | (low[1:-1] << 8) | low[2:]
    wanted = np.zeros(1 << 24, bool)
    values = [int.from_bytes(t.encode(), "big") for t in trigrams]
    wanted[values] = True
    places = np.flatnonzero(wanted[codes])
    texts_of = np.searchsorted(at, places, "right") - 1
    whole = places + 3 <= at[texts_of + 1]
    codes, texts_of = codes[places[whole]], texts_of[whole]
    for trigram, value in zip(trigrams, values):
        found[trigram][texts_of[codes == value]] = True
    return found


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """All columns of ``docs`` and ``secrets``: spans of every rule's matches in ``text``.

    A span has ``kind``, ``start`` and ``end`` in code points, the end exclusive. Matches of
    one rule do not overlap; those of different rules may. Spans are ordered by
    start, then by the rules' order. A null or empty text has none. A column named
    ``secrets`` is replaced.
    """
    queries = [trigram_query(r.pattern) for r in rules]
    trigrams = sorted({t for q in queries if q != ANY for clause in q for t in clause})

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled = [re.compile(r.pattern, re.ASCII) for r in rules]
        for part in (part for batch in batches for part in slices(batch)):
            postings = _postings(part["text"], trigrams)
            texts = part["text"].to_pylist()
            spans = [[] for _ in texts]
            for place, (rule, expression, query) in enumerate(zip(rules, compiled, queries)):
                if query == ANY:
                    likely = range(len(texts))
                else:
                    likely = np.flatnonzero(np.any([np.all([postings[t] for t in clause], axis=0) for clause in query], axis=0)).tolist()
                for k in likely:
                    for match in expression.finditer(texts[k] or ""):
                        if match.end(rule.group) - match.start(rule.group) >= rule.least:
                            spans[k].append((match.start(), place, match.end()))
            found = [[{"kind": rules[p].kind, "start": a, "end": b} for a, p, b in sorted(s)] for s in spans]
            yield part.append_column("secrets", pa.array(found, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))))

    docs = docs.drop("secrets")
    kind = "array<struct<kind string, start long, end long>>"
    return docs.mapInArrow(scan, docs.withColumn("secrets", F.lit(None).cast(kind)).schema)


def mask_secrets(text: Column, secrets: Column) -> Column:
    """``text`` with every span replaced by ``[secret]``; overlapping spans become one."""
    start = F.lit(0).cast("long")
    state = F.struct(F.lit("").alias("done"), start.alias("at"))

    def step(so_far: Column, span: Column) -> Column:
        before = F.substring(text, so_far["at"].cast("int") + 1, F.greatest(span["start"] - so_far["at"], start).cast("int"))
        fresh = span["start"] >= so_far["at"]
        return F.struct(
            F.concat(so_far["done"], before, F.when(fresh, F.lit("[secret]")).otherwise("")).alias("done"),
            F.greatest(so_far["at"], span["end"]).alias("at"),
        )

    rest = lambda end: F.concat(end["done"], F.substring(text, end["at"].cast("int") + 1, F.length(text)))
    return F.when(F.size(secrets) > 0, F.aggregate(secrets, state, step, rest)).otherwise(text)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in all ``documents``: counts of the base kinds, a digest of their spans, and all spans as text."""
    found = find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    base = F.filter("secrets", lambda s: s["kind"].isin([r.kind for r in BASE_RULES]))
    written = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(r.kind).alias(f"n_{r.kind}") for r in BASE_RULES],
        F.sha2(written(base), 256).alias("base_sha256"),
        written(F.col("secrets")).alias("spans"),
    )
