"""Spotting the places a free-text question names, and whether it asks for outlets.

Matching is driven by the term dictionary built from the directory
(:func:`dirsift.operators.profile.term_dictionary`).  Among matching terms the
one listed first in the directory wins (smallest first_row), not the longest
and not the first in the question.  A whole-word (token) match of a role
beats any substring match of that role.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dirsift.functions.text import contains_any, split_words
from dirsift.operators.search import substring_hits
from dirsift.session import materialize

# Words that mark a question as an outlet lookup (matched as plain substrings).
LOOKUP_KEYWORDS = ("outlet", "retail", "station", "pump", "location", "where", "find", "near", "around")


def distinct_questions(questions: DataFrame, id_col: str = "question_id", text_col: str = "text") -> DataFrame:
    """One row per question id; null and empty texts dropped (white-space-only kept)."""
    return (questions.dropDuplicates([id_col])
            .where(F.col(text_col).isNotNull() & (F.col(text_col) != "")))


def keyword_intent(questions: DataFrame, keywords=LOOKUP_KEYWORDS, text_col: str = "text",
                   out_col: str = "is_lookup") -> DataFrame:
    """Add ``is_lookup``: the lower-cased text contains any keyword, also inside words."""
    return questions.withColumn(out_col, contains_any(F.lower(F.col(text_col)), keywords))


def _best(matches: DataFrame, how: str | None = None) -> DataFrame:
    best = matches.groupBy("question_id", "role").agg(
        F.min_by(F.struct("term", "canonical"), "first_row").alias("_m"),
        F.min("first_row").alias("first_row"))
    out = best.select("question_id", "role", "_m.term", "_m.canonical", "first_row")
    return out.withColumn("how", F.lit(how)) if how else out


def match_terms_token(questions: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Per (question, role): the first-listed term equal to a whole white-space-separated word.

    Tokens keep their punctuation, so multi-word terms never match here.  The
    token list is exploded once per question and equi-joined to the
    dictionary (broadcast by the planner only when its size allows).
    """
    tokens = (questions.select("question_id", F.explode(F.array_distinct(
        split_words(F.lower(F.col("text"))))).alias("term"))
        .where(F.col("term") != ""))
    return _best(tokens.join(dictionary, "term"))


def match_terms_substring(questions: DataFrame, dictionary: DataFrame, gram: int = 3) -> DataFrame:
    """Per (question, role): the first-listed term occurring anywhere in the lower-cased text.

    Literal containment through an n-gram index (see
    :func:`dirsift.operators.search.literal_matches`): each distinct text is
    matched once, with no text-by-term cross product.
    """
    texts = questions.select("question_id", F.lower(F.col("text")).alias("value"))
    ids = materialize(texts.select("value").distinct().withColumn("text_id", F.monotonically_increasing_id()),
                      "texts")
    terms = dictionary.select(F.col("term").alias("pattern")).distinct()
    hits = substring_hits(terms, ids, "text_id", "value", gram)
    pairs = (texts.join(ids, "value").join(hits, "text_id")
             .select("question_id", F.col("pattern").alias("term")))
    return _best(pairs.join(dictionary, "term"))


def extract_entities(questions: DataFrame, dictionary: DataFrame, roles=("district", "state")) -> DataFrame:
    """The district and state a question names: a token match, else a substring match, else null.

    Every distinct text is matched once.  Substring matching runs only for texts still missing
    a token match in some role.  Output: question_id, district, district_how, state, state_how.
    """
    asked = questions.select("question_id", F.lower("text").alias("text"))
    texts = materialize(asked.select("text").distinct().withColumn("question_id", F.monotonically_increasing_id()), "texts")
    places = materialize(_text_places(texts, dictionary, roles).join(texts, "question_id").drop("question_id"), "text_places")
    return (asked.join(places, "text", "left")
            .select("question_id", *[c for r in roles for c in (r, f"{r}_how")]))


def _text_places(questions: DataFrame, dictionary: DataFrame, roles) -> DataFrame:
    """The places of the texts that name one."""
    token = materialize(match_terms_token(questions, dictionary).withColumn("how", F.lit("token")), "tokens")
    complete = token.groupBy("question_id").agg(F.count(F.lit(1)).alias("_n")).where(
        F.col("_n") == len(roles)).select("question_id")
    rest = questions.join(complete, "question_id", "left_anti")
    sub = match_terms_substring(rest, dictionary).withColumn("how", F.lit("substring"))
    sub = sub.join(token.select("question_id", "role"), ["question_id", "role"], "left_anti")
    both = token.unionByName(sub)
    return both.groupBy("question_id").agg(*[
        x for r in roles for x in (
            F.max(F.when(F.col("role") == r, F.col("canonical"))).alias(r),
            F.max(F.when(F.col("role") == r, F.col("how"))).alias(f"{r}_how"))])
