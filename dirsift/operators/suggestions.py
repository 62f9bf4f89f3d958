"""The closest of many choices to a mistyped text, by edit distance.

Most mistakes are a letter or two.  A choice cut into three parts keeps one of
them whole through two edits, at most two places from where it stood, so these
are found by equality.  Texts that resemble nothing are compared with the choices whose length
does not rule them out; the distance to any one choice bounds how far that is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dirsift.session import materialize

#: Edits up to which choices are looked up by their parts.
NEAR = 2
#: Tasks that share the comparisons with the choices of one length.
SHARES = 32


def _part(text: str, length, i: int, shift=0):
    """The i-th of NEAR + 1 even parts of a text of ``length``, read from ``text`` some places further on."""
    start, end = (F.floor(length * k / (NEAR + 1)).cast("int") for k in (i, i + 1))
    return F.when(start + shift >= 0, F.substring(F.col(text), start + shift + 1, end - start))


def _part_keys(text: str, lengths, shifts):
    """Keys (length, number and text of a part) of choices of these lengths."""
    return F.flatten(F.transform(lengths, lambda n: F.flatten(F.array(*(
        F.transform(shifts, lambda s, i=i: F.struct(n.alias("n"), F.lit(i).alias("i"), _part(text, n, i, s).alias("part")))
        for i in range(NEAR + 1))))))


def closest_choices(texts: DataFrame, choices: DataFrame) -> DataFrame:
    """For every (facet, text), the facet's choice that the fewest inserted, deleted or replaced characters lead to.

    ``choices`` has facet, ``key`` (what texts are compared with), ``place``
    (the smallest wins among equally close ones) and ``choice`` (what is
    returned).  Adds ``suggestion`` and ``distance``.  Texts of a facet without
    choices, and null texts, are left out.
    """
    texts = materialize(texts.select("facet", "text").where("text IS NOT NULL").distinct(), "texts")
    choices = materialize(choices.where("key IS NOT NULL").withColumn("n", F.length("key")), "choices")
    best = F.min(F.struct("distance", "place", "choice")).alias("best")

    parts = choices.select("*", F.explode(_part_keys("key", F.array("n"), F.array(F.lit(0)))).alias("part"))
    around = F.sequence(F.greatest(F.length("text") - NEAR, F.lit(0)), F.length("text") + NEAR)
    asked = texts.select("*", F.explode(F.array_distinct(_part_keys("text", around, F.sequence(F.lit(-NEAR), F.lit(NEAR))))).alias("part"))
    near = (asked.where("part.part IS NOT NULL").join(parts, ["facet", "part"])
            .withColumn("distance", F.levenshtein("text", "key", NEAR)).where("distance >= 0")
            .groupBy("facet", "text").agg(best))
    near = materialize(near, "near")

    some = choices.groupBy("facet").agg(F.min_by("key", F.struct("place", "key")).alias("some"), F.max("n").alias("longest"))
    bound = F.levenshtein("text", "some")
    lengths = F.sequence(F.greatest(F.length("text") - bound, F.lit(0)), F.length("text") + bound)
    others = (texts.join(near, ["facet", "text"], "left_anti").join(F.broadcast(some), "facet")  # one row per facet
              .select("facet", "text", F.pmod(F.hash("text"), F.lit(SHARES)).alias("share"), F.explode(F.filter(lengths, lambda n: n <= F.col("longest"))).alias("n")))
    dealt = choices.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    far = (others.join(dealt, ["facet", "n", "share"]).withColumn("distance", F.levenshtein("text", "key"))
           .groupBy("facet", "text").agg(best))
    return near.unionByName(far).select("facet", "text", F.col("best.choice").alias("suggestion"), F.col("best.distance").alias("distance"))
