"""Pairs of names that differ by one or two characters, found without comparing all names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EDITS = 2
SHORT = 24  # longer names are looked up by a third of their text


def _one_less(text: Column) -> Column:
    """All texts that remain when one character is taken out."""
    without = lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text)))
    return F.when(text == "", F.array().cast("array<string>")).otherwise(F.transform(F.sequence(F.lit(1), F.length(text)), without))


def _short_pairs(names: DataFrame) -> DataFrame:
    """Names within two edits become equal when up to two characters are taken out of each."""
    once = F.array_distinct(_one_less(F.col("name")))
    rests = names.where(F.length("name") <= SHORT + EDITS).select("name", once.alias("once")).select(
        "name", F.explode(F.array_distinct(F.concat(F.array("name"), "once", F.flatten(F.transform("once", _one_less))))).alias("rest"))
    rests = rests.select("name", F.xxhash64("rest").alias("rest"))
    return rests.withColumnRenamed("name", "a").join(rests.withColumnRenamed("name", "b"), "rest").where("a < b")


def _long_pairs(names: DataFrame) -> DataFrame:
    """Two edits leave one third of the shorter name whole, moved by two places at most."""
    names = names.where(F.length("name") > SHORT).withColumn("n", F.length("name"))
    third = lambda part: (F.floor(F.col("size") * part / 3)).cast("int")
    own = (names.withColumn("size", F.col("n")).withColumn("part", F.explode(F.array(*map(F.lit, range(3)))))
           .select(F.col("name").alias("a"), "size", "part",
                   F.xxhash64(F.substring("name", third(F.col("part")) + 1, third(F.col("part") + 1) - third(F.col("part")))).alias("text")))
    looked_up = (names.withColumn("size", F.explode(F.sequence(F.col("n") - EDITS, F.col("n"))))
                 .withColumn("part", F.explode(F.array(*map(F.lit, range(3)))))
                 .withColumn("at", F.explode(F.sequence(third(F.col("part")) - EDITS, third(F.col("part")) + EDITS)))
                 .where("at >= 0")
                 .select(F.col("name").alias("b"), "size", "part",
                         F.xxhash64(F.substring("name", F.col("at") + 1, third(F.col("part") + 1) - third(F.col("part")))).alias("text")))
    return (own.join(looked_up, ["size", "part", "text"]).where("a != b")
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")))


def similar_names(names: DataFrame) -> DataFrame:
    """a, b, edits: every pair of distinct values of ``name`` (not null) one or two edits apart, a before b."""
    pairs = _short_pairs(names).select("a", "b").unionByName(_long_pairs(names))
    # the distance stops counting beyond two, and is then -1
    return pairs.withColumn("edits", F.levenshtein("a", "b", EDITS)).where("edits > 0").distinct()
