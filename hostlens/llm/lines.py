"""Removing passages of lines that stand earlier in the corpus.

Every two neighbouring lines, and every long line by itself, are looked up in
the whole corpus. A longer passage is made of such pairs, so all of it is found
wherever it stands, and a whole copy of several lines leaves nothing behind.
Blank lines don't count as lines; they belong to the line before them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostlens.llm.tables import sized

#: A line of more words is a passage by itself.
LONG_LINE = 50


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with the value worked out once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _blocks(text: Column) -> Column:
    """Lines, each with the blank ones after it; joined by line breaks, they give the text back.

    Blank lines at the beginning of a text are a block of their own.
    """
    return F.split(F.coalesce(text, F.lit("")), r"\n(?=[^\S\n]*+\S)", -1)


def _passages(text: Column) -> Column:
    """An array of (place, lines, digest): pairs of neighbouring lines, and long lines.

    Places count blocks from 0. What is neither has a null digest.
    """

    def digest(value: Column) -> Column:
        return F.unhex(F.sha2(value, 256))

    def found(lines: Column) -> Column:
        def pair(line: Column, i: Column) -> Column:
            both = F.concat(line, F.lit("\n"), F.get(lines, i + 1))
            return passage(i, 2, F.when((i > 0) | line.rlike(r"\S"), digest(both)))

        def alone(line: Column, i: Column) -> Column:
            is_long = (F.length(line) > 2 * LONG_LINE) & (F.size(F.split(F.trim(line), r"\s+")) > LONG_LINE)
            return passage(i, 1, F.when(is_long, digest(line)))

        return F.concat(F.transform(lines, pair), F.transform(lines, alone))

    def passage(place: Column, lines: int, digest: Column) -> Column:
        return F.struct(place.alias("place"), F.lit(lines).alias("lines"), digest.alias("digest"))

    return _with(F.transform(_blocks(text), lambda block: F.substring_index(block, "\n", 1)), found)


def _repeats(docs: DataFrame) -> DataFrame:
    """The passages (id, place, lines) that also stand earlier in the corpus."""
    every = docs.select("id", F.inline(_passages(F.col("text")))).where("digest is not null")
    first = every.groupBy("digest").agg(F.count("*").alias("n"), F.min(F.struct("id", "place")).alias("first"))
    often = sized(first.where("n > 1").select("digest", "first"), "passages")
    return every.join(often, "digest").where(F.struct("id", "place") > F.col("first")).select("id", "place", "lines")


def without_repeated_chunks(docs: DataFrame) -> DataFrame:
    """The rows of `docs` (id, text and others) without passages that stand earlier in the corpus.

    A passage is two or more lines, or one of more than `LONG_LINE` words. Of
    equal ones, compared by their SHA-256, the one with the smallest id, then
    the first in its text, counts as the original; the first occurrence of
    a line always stays. A last column removed_lines counts what went. Null
    texts become empty; so do texts of which only blank lines are left. Rows
    that repeat an id count as one document, and rows with a null id stay as
    they are.
    """
    places = sized(_repeats(docs.where("id is not null").select("id", "text")), "repeated_passages")
    covered = F.sequence("place", F.col("place") + F.col("lines") - 1)
    repeated = places.groupBy("id").agg(F.flatten(F.collect_list(covered)).alias("_repeated"))
    found = docs.join(repeated, "id", "left").select(*[docs[c] for c in docs.columns if c != "removed_lines"], "_repeated")

    def kept(blocks: Column) -> Column:
        places = F.array_except(F.sequence(F.lit(0), F.size(blocks) - 1), "_repeated")
        return F.array_join(F.transform(places, lambda i: F.get(blocks, i)), "\n")

    def n_lines(text: Column) -> Column:
        return F.size(F.split(text, "\n", -1))

    left = F.when(F.col("_repeated").isNotNull(), _with(_blocks(F.col("text")), kept))
    found = found.withColumn("_left", F.when(left.rlike(r"\S"), left).when(left.isNotNull(), ""))
    lines_left = F.when(F.col("_left") == "", 0).otherwise(n_lines(F.col("_left")))
    removed = F.when(F.col("_left").isNotNull(), n_lines(F.col("text")) - lines_left).otherwise(0)
    return found.withColumn("removed_lines", removed).withColumn("text", F.coalesce("_left", "text", F.lit(""))).drop("_left", "_repeated")
