"""User names: finding different users whose names look the same."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def normalize_name(name: str | None) -> str | None:
    """NFKC, full case folding, trimmed, inner white-space runs made one space."""
    if name is None:
        return None
    folded = unicodedata.normalize("NFKC", name).casefold()
    return " ".join(folded.split())


@F.pandas_udf(T.StringType())
def normalized_name(names: pd.Series) -> pd.Series:
    """Vectorized `normalize_name` over an Arrow batch of names."""
    return names.map(normalize_name, na_action="ignore")


def username_lookalikes(users_info: DataFrame) -> DataFrame:
    """Normalized names held by two or more distinct users, with their ids ascending.

    Normalization needs Unicode NFKC and full case folding, which Spark SQL
    lacks, so it runs as an Arrow-batched pandas UDF; grouping stays in Spark.
    Each user id is normalized once, however often it repeats.
    """
    names = users_info.where(F.col("username").isNotNull()).select("user_id", "username").distinct()
    keyed = names.withColumn("normalized_name", normalized_name(F.col("username"))).where(
        F.col("normalized_name") != ""
    )
    return (
        keyed.groupBy("normalized_name")
        .agg(F.array_sort(F.collect_set("user_id")).alias("user_ids"))
        .withColumn("users", F.size("user_ids").cast("bigint"))
        .where(F.col("users") >= 2)
    )
