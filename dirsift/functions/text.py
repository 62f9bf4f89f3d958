"""Text helpers: white space, missing-value tokens, regex validity, messages.

All helpers return Spark ``Column`` expressions built from built-in functions,
so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space: the Unicode White_Space characters plus the four information
# separators U+001C to U+001F (the set Python's str.isspace() accepts).
WHITESPACE = (
    "\t\n\x0b\x0c\r"
    "\x1c\x1d\x1e\x1f"
    " \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Java regex character class matching one white-space character of WHITESPACE.
WS_CLASS = "[" + "".join(f"\\x{{{ord(c):X}}}" for c in WHITESPACE) + "]"

# Strings read as missing values by the CSV reader the directory was exported
# for (the pandas default na_values), compared before trimming.
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# A CSV record of an export starts with a double quote and a digit.
RECORD_START_PATTERN = '^"[0-9]'


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _only_plain_spaces(c: Column) -> Column:
    """True where a text is ASCII without other white space than spaces, which is told without a regular expression."""
    plain = F.octet_length(c) == F.length(c)
    for other in WHITESPACE:
        if other.isascii() and other != " ":
            plain = plain & ~F.contains(c, F.lit(other))
    return plain


def split_words(c: str | Column) -> Column:
    """The pieces of a text between white space, some of which may be empty."""
    c = col_(c)
    return F.when(_only_plain_spaces(c), F.split(c, " ")).otherwise(F.split(c, f"{WS_CLASS}+"))


def single_spaced(c: str | Column) -> Column:
    """Every run of white space as one space.

    One short test finds the texts that may need it; a test for each white space
    character costs far more once many columns are compared.
    """
    c = col_(c)
    return F.when(c.rlike("[^ -~]|  "), F.regexp_replace(c, f"{WS_CLASS}+", " ")).otherwise(c)


def strip_ws(c: str | Column) -> Column:
    """Remove WHITESPACE characters from both ends."""
    return F.btrim(col_(c), F.lit(WHITESPACE))


def lstrip_ws(c: str | Column) -> Column:
    """Remove WHITESPACE characters from the start."""
    return F.ltrim(col_(c), F.lit(WHITESPACE))


def drop_final_cr(c: str | Column) -> Column:
    """Remove one carriage return at the very end (part of a CRLF ending)."""
    c = col_(c)
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def null_if_missing(c: str | Column, tokens=MISSING_TOKENS) -> Column:
    """Null when the value is null or exactly one of the missing-value tokens."""
    c = col_(c)
    return F.when(c.isNull() | c.isin(list(tokens)), F.lit(None).cast("string")).otherwise(c)


def norm_key(c: str | Column) -> Column:
    """Search key of a column: null read as empty, cast to text, lower-cased."""
    return F.lower(F.coalesce(col_(c).cast("string"), F.lit("")))


def is_valid_regex(pattern: str | Column) -> Column:
    """True when ``pattern`` compiles as a Java regular expression.

    Spark matches ``rlike``/``regexp_like`` with java.util.regex, so the check
    asks the same engine, JVM-side, through ``try_reflect``.  Null gives null.
    """
    p = col_(pattern)
    compiled = F.call_function("try_reflect", F.lit("java.util.regex.Pattern"), F.lit("compile"), p)
    return F.when(p.isNull(), F.lit(None).cast("boolean")).otherwise(compiled.isNotNull())


def count_reply(n: str | Column, found: str = "Found %d outlets",
                not_found: str = "No outlets found") -> Column:
    """Reply text for a hit count; null when the count is null."""
    n = col_(n)
    return (F.when(n > 0, F.format_string(found, n))
            .when(n == 0, F.lit(not_found))
            .otherwise(F.lit(None).cast("string")))


def contains_any(text: str | Column, words) -> Column:
    """True when ``text`` contains any of ``words`` as a plain substring."""
    t = col_(text)
    cond = F.lit(False)
    for w in words:
        cond = cond | F.contains(t, F.lit(w))
    return cond
