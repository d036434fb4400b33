"""From raw documents to token ids, in stages that each keep what the next one works on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.llm.jobs import WORST_KEPT, labelled_examples, piece_model, restored_tokens
from hostlens.llm.lines import without_repeated_chunks
from hostlens.llm.quality import fit_quality, scored
from hostlens.llm.set_join import near_copies
from hostlens.llm.tables import read_corpus, sized, staged
from hostlens.llm.tiling import benchmark_leaks


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").alias("id"), "text")


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality scorer doesn't reject."""
    scorer = fit_quality(docs, labelled_examples(spark, sf_dir))
    return scored(docs, scorer).where(F.col("badness") <= WORST_KEPT).drop("badness")


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of several lines that an earlier one has; emptied ones go."""
    rest = F.struct(*[c for c in docs.columns if c not in ("text", "n_chars")]).alias("rest")
    left = without_repeated_chunks(docs.select(F.col("doc_id").alias("id"), "text", rest))
    left = left.where((F.col("removed_lines") == 0) | (F.trim("text") != ""))
    return left.select("rest.*", "text", F.length("text").cast("long").alias("n_chars")).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies, the document with the smallest id."""
    copies = near_copies(_texts(docs)).where("component_id < id").select(F.col("id").alias("doc_id")).distinct()
    return docs.join(sized(copies, "near_copies"), "doc_id", "left_anti").select(docs.columns)


def without_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that don't give away a benchmark item."""
    leaks = benchmark_leaks(_texts(docs), read_corpus(spark, sf_dir, "benchmark"))
    leaking = leaks.select(F.col("id").alias("doc_id")).distinct()
    return docs.join(sized(leaking, "leaking"), "doc_id", "left_anti").select(docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text."""
    return restored_tokens(docs, piece_model())


STAGES = [
    ("quality", good_documents),
    ("repeated lines", without_repeated_lines),
    ("near copies", one_of_each_group),
    ("benchmark leaks", without_benchmark_leaks),
    ("tokens", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in `sf_dir`; each result is stored before the next stage reads it."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
