"""Words of show titles, and how shows sell that have them."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WORD = r"([\p{L}\p{M}\p{N}]+)"


@F.pandas_udf(T.StringType())
def folded_title(titles: pd.Series) -> pd.Series:
    """Titles in Unicode NFKC, then with full case folding."""
    return titles.map(lambda title: unicodedata.normalize("NFKC", title).casefold(), na_action="ignore")


def title_words(shows: DataFrame) -> DataFrame:
    """Each distinct word of each show's title: runs of letters, marks and digits that aren't marks alone.

    Output: show_id, word.
    """
    words = F.array_distinct(F.regexp_extract_all(folded_title("title"), F.lit(WORD), 1))
    return shows.select("show_id", F.explode(words).alias("word")).where(F.col("word").rlike(r"[\p{L}\p{N}]"))


def show_title_words(shows: DataFrame, performance: DataFrame) -> DataFrame:
    """Per title word: the shows that have it, their sales, and how these compare with the average show.

    `lift` is the word's GMV per show over that of all shows, NULL if nothing
    was sold. Common words are summed within each task before the exchange.
    """
    sales = performance.select("show_id", "orders", "gmv")
    words = title_words(shows).join(sales, "show_id").groupBy("word").agg(
        F.count("*").alias("shows"),
        F.count(F.when(F.col("orders") > 0, 1)).alias("shows_with_orders"),
        F.sum("orders").alias("orders"),
        F.sum("gmv").cast("decimal(38,2)").alias("gmv"),
    )
    average = sales.agg((F.sum("gmv").cast("double") / F.nullif(F.count("*"), F.lit(0))).alias("average"))
    per_show = F.col("gmv").cast("double") / F.col("shows")
    # The average is one row.
    return words.join(F.broadcast(average)).select(
        *words.columns, per_show.alias("gmv_per_show"), (per_show / F.nullif("average", F.lit(0.0))).alias("lift")
    )
