"""Persons probably registered twice, found by nearly equal names."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook.sources.portfolio import PortfolioBook
from loanbook.sources.sinks import stored

#: Persons of one name that are paired in one block with those of another.
BLOCK = 1000

_WORD = re.compile(r"[^\W_]+")


def name_words(name: str | None) -> list[str]:
    """A name's words without case, accents or punctuation, in alphabetical order."""
    plain = unicodedata.normalize("NFD", unicodedata.normalize("NFD", name or "").casefold())
    return sorted(_WORD.findall("".join(c for c in plain if not unicodedata.category(c).startswith("M"))))


@F.pandas_udf(T.ArrayType(T.StringType()))
def _name_words(names: pd.Series) -> pd.Series:
    return names.map(name_words)


def _nearly(words: Column) -> Column:
    """For each word and each of its characters: the other words, the word without it, and the word.

    Two words that differ by one character agree once that character is left out, or once it is
    left out of the longer one, so names that differ by one character share such a key.
    """
    def of_word(word: Column, place: Column) -> Column:
        others = F.filter(words, lambda _, i: i != place)
        return F.transform(
            F.sequence(F.lit(0), F.char_length(word)),
            lambda cut: F.struct(
                F.xxhash64(F.array_join(others, " "), F.concat(F.substr(word, F.lit(1), cut), F.substr(word, cut + 2))).alias("key"),
                F.array_join(others, " ").alias("others"),
                word.alias("word"),
            ),
        )

    return F.array_distinct(F.flatten(F.transform(words, of_word)))


def _alike_names(names: DataFrame) -> DataFrame:
    """Pairs of different names (`name_a` < `name_b`) of which one word differs by one character."""
    keyed = names.select("plain", F.explode(_nearly(F.split("plain", " "))).alias("near")).select("plain", "near.*")
    a = keyed.select("key", "others", F.col("plain").alias("plain_a"), F.col("word").alias("word_a"))
    b = keyed.select("key", "others", F.col("plain").alias("plain_b"), F.col("word").alias("word_b"))
    near = a.join(b, ["key", "others"]).where((F.col("plain_a") < F.col("plain_b")) & (F.levenshtein("word_a", "word_b") == 1))
    return near.select("plain_a", "plain_b").distinct()


def duplicate_persons(book: PortfolioBook) -> DataFrame:
    """Every pair of persons whose names differ by at most one character.

    Case, accents, punctuation, white space and the order of words don't matter. Persons of one
    plain name are taken together, and only different names that share all words but one and
    nearly that one are compared. A very common name is cut into blocks, so that its pairs are
    made in many tasks.
    """
    plain = F.array_join(_name_words("name"), " ")
    persons = stored(book.persons.select("person_id", "name", plain.alias("plain")).where("plain != ''"))
    names = stored(persons.groupBy("plain").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")))
    equal = names.select(F.col("plain").alias("plain_a"), F.col("plain").alias("plain_b"), F.lit(0).alias("distance"))
    pairs = equal.unionByName(_alike_names(names).withColumn("distance", F.lit(1)))

    # Each side of a pair of names has as many blocks as its name; only very common ones have several.
    common = names.where("blocks > 1")
    placed = persons.join(common, "plain", "left").withColumn(
        "block", F.pmod(F.xxhash64("person_id"), F.coalesce("blocks", F.lit(1)))
    )
    for side in ("a", "b"):
        blocks = common.select(F.col("plain").alias(f"plain_{side}"), F.col("blocks").alias("_blocks"))
        pairs = pairs.join(blocks, f"plain_{side}", "left").withColumn(
            f"block_{side}", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("_blocks", F.lit(1)) - 1))
        ).drop("_blocks")
    for side in ("a", "b"):
        own = placed.select(
            F.col("plain").alias(f"plain_{side}"), F.col("block").alias(f"block_{side}"),
            F.struct("person_id", "name").alias(side),
        )
        pairs = pairs.join(own, [f"plain_{side}", f"block_{side}"])
    first, second = F.least("a", "b"), F.greatest("a", "b")
    different = (F.col("plain_a") != F.col("plain_b")) | (F.col("a.person_id") < F.col("b.person_id"))
    return pairs.where(different).select(
        first["person_id"].alias("person_id_a"), second["person_id"].alias("person_id_b"),
        first["name"].alias("name_a"), second["name"].alias("name_b"), "distance",
    )
