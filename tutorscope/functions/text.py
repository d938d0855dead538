"""Per-item text features of a question/answer corpus as built-in expressions.

All patterns run in Java regex with ``(?U)`` so that ``\\s``, ``\\d`` and ``\\b`` use
Unicode classes, and ``(?d)`` where a dot must stop only at ``\\n``. No Python UDF
is involved, so the features fuse into one projection inside code generation.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word: a maximal run of characters that are neither Unicode white space nor
# the information separators U+001C..U+001F (which Python also splits on).
WORD = r"(?U)[^\s\x1c-\x1f]+"
# A reasoning step: the shortest <<...>> span not crossing a line feed.
STEP = r"(?d)<<.*?>>"
# The number right after the first '####' marker that is followed by one.
FINAL_ANSWER = r"(?U)####[\s\x1c-\x1f]*([-+]?\d*\.?\d+)"

# Keyword rules on the lower-cased question, as regex alternatives: whole words,
# word prefixes, or plain substrings. They over-match by design ("percent" is
# money through "cent", any hyphen is subtraction).
OPERATION_RULES = {
    "has_addition": [r"\bplus\b", r"\+", r"\badd\b", r"\bsum\b"],
    "has_subtraction": [r"\bminus\b", r"-", r"\bsubtract\b", r"\bdifference\b"],
    "has_multiplication": [r"\btimes\b", r"\bmultiplied\b", r"×", r"\*", r"\bproduct\b"],
    "has_division": [r"\bdivided\b", r"÷", r"/", r"\bquotient\b", r"\bper\b"],
}
TOPIC_RULES = {
    "has_money": [r"\$\d+", r"dollar", r"cent", r"price", r"cost"],
    "has_time": [r"\bhour", r"\bminute", r"\bsecond", r"\bday", r"\bweek", r"\bmonth", r"\byear"],
    "has_distance": [r"\bmile", r"\bkilometer", r"\bmeter", r"\bfoot", r"\binch"],
}


def word_count(text: Column) -> Column:
    """Number of words; '' gives 0 and NULL stays NULL."""
    return F.regexp_count(text, F.lit(WORD)).cast("int")


def reasoning_steps(answer: Column) -> Column:
    """Number of <<...>> annotations; NULL text gives 0."""
    return F.coalesce(F.regexp_count(answer, F.lit(STEP)), F.lit(0)).cast("int")


def final_answer(answer: Column) -> Column:
    """The final-answer text after '####', or NULL when there is none."""
    return F.nullif(F.regexp_extract(answer, FINAL_ANSWER, 1), F.lit(""))


def ascii_digits(text: Column) -> Column:
    """Text with the decimal digits of every script written as 0-9."""
    digits = [c for c in map(chr, range(128, sys.maxunicode + 1)) if unicodedata.category(c) == "Nd"]
    return F.translate(text, "".join(digits), "".join(str(unicodedata.digit(c)) for c in digits))


def matches_any(text: Column, patterns: list[str]) -> Column:
    """True if any pattern occurs in the lower-cased text; NULL text gives False."""
    alternation = "(?U)" + "|".join(f"(?:{p})" for p in patterns)
    return F.coalesce(F.lower(text).rlike(alternation), F.lit(False))
