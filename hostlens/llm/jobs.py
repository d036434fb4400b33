"""The corpus jobs, each run over whole stored tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.llm.alignment import aligned_tokens, with_link_counts
from hostlens.llm.lines import without_repeated_chunks
from hostlens.llm.pages import main_text
from hostlens.llm.phrases import collocations
from hostlens.llm.pieces import encoded_and_decoded
from hostlens.llm.quality import LABELLED_DOCUMENTS, fit_quality, scored
from hostlens.llm.repeats import without_repeats
from hostlens.llm.secrets import RULES, secret_spans
from hostlens.llm.set_join import near_copies
from hostlens.llm.shards import uniform_shards
from hostlens.llm.tables import read_corpus, staged
from hostlens.llm.tiling import benchmark_leaks
from hostlens.llm.vectors import nearest_vectors
from hostlens.llm.warc import archived, read_archives

#: Documents with a higher badness are rejected.
WORST_KEPT = 0.25


def piece_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _texts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_corpus(spark, base_dir, "documents").select(F.col("doc_id").alias("id"), "text")


def near_copy_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents in groups linked by 85 % or more common four-word shingles."""
    return near_copies(_texts(spark, base_dir), size=4, percent=85).withColumnRenamed("id", "doc_id")


def benchmark_leak_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that give away benchmark items, with the items and how much of them is covered."""
    return benchmark_leaks(_texts(spark, base_dir), read_corpus(spark, base_dir, "benchmark")).withColumnRenamed("id", "doc_id")


def restored_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Token ids of every row of (doc_id, text), their number, and whether decoding them gives the text back."""
    both = encoded_and_decoded(docs.select("doc_id", "text"), model_path)
    same = F.coalesce("text", F.lit("")) == F.col("decoded")
    return both.select("doc_id", "token_ids", F.size("token_ids").alias("n_tokens"), same.alias("restored"))


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token ids of every document."""
    return restored_tokens(read_corpus(spark, base_dir, "documents"), piece_model())


def labelled_examples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Texts that people have labelled, at most about `LABELLED_DOCUMENTS`; toxic ones are bad."""
    labels = read_corpus(spark, base_dir, "labels").where("toxic is not null")
    parts = 1 + labels.count() // LABELLED_DOCUMENTS
    drawn = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(parts)) == 0).select("doc_id", (F.col("toxic") == 1).alias("bad"))
    return read_corpus(spark, base_dir, "documents").select("doc_id", "text").join(F.broadcast(drawn), "doc_id")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's badness, and whether it is kept."""
    docs = read_corpus(spark, base_dir, "documents").select("doc_id", "text")
    docs = scored(docs, fit_quality(docs, labelled_examples(spark, base_dir)))
    return docs.select("doc_id", "badness", (F.col("badness") <= WORST_KEPT).alias("kept"))


def secret_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many secrets of each kind stand in every document, and where."""
    found = secret_spans(_texts(spark, base_dir))
    as_text = F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, r.kind))).cast("long").alias(f"n_{r.kind}") for r in RULES]
    spans = F.array_join(as_text, ",")
    return found.select(F.col("id").alias("doc_id"), *counts, F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))


def documents_without_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without passages of several lines that stand in an earlier document."""
    return without_repeated_chunks(_texts(spark, base_dir)).withColumnRenamed("id", "doc_id")


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest other embeddings of every twentieth one."""
    vectors = read_corpus(spark, base_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest_vectors(vectors, vectors.where(F.col("id") % 20 == 0))


def page_archive_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """The records of all pages as they stand in the WARC archives written from them."""
    records = read_archives(archived(read_corpus(spark, base_dir, "pages")))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page, and its length in characters."""
    return main_text(read_corpus(spark, base_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What stays of every document without strings of 50 bytes that an earlier one has."""
    left = without_repeats(_texts(spark, base_dir)).withColumn("kept_sha256", F.sha2("kept", 256))
    return left.drop("kept").withColumnRenamed("id", "doc_id")


def token_alignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the byte-level and the SentencePiece tokens of every document fit together."""
    byte_level = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = aligned_tokens(_texts(spark, base_dir), byte_level, piece_model())
    digest = F.when(F.col("groups") == "", F.lit("")).otherwise(F.sha2("groups", 256))
    rows = with_link_counts(staged(rows.withColumn("groups_sha256", digest).drop("groups"), "aligned_tokens"))
    links = F.size("links").cast("long")  # one for each group
    return rows.select(
        F.col("id").alias("doc_id"), "n_a", "n_b", links.alias("n_groups"), links.alias("n_links"), "n_best", "count_sum", "groups_sha256"
    )


def document_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words attract each other most."""
    return collocations(read_corpus(spark, base_dir, "documents"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """A random shard of equal row count, and a random place in it, for every document."""
    text = F.coalesce("text", F.lit(""))
    size, checksum = (F.octet_length(text) + 1).cast("long"), F.crc32(text.cast("binary"))
    docs = read_corpus(spark, base_dir, "documents").select("doc_id", size.alias("size"), checksum.alias("text_crc32"))
    never = F.lit(None).cast("int").alias("grown_shard")
    return uniform_shards(docs).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", never)
