"""The text operators applied to the tables of a folder.

Each query reads ``<folder>/<table>.parquet`` and returns one row per document
or page unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quantrail.llm import benchmark_leaks, byte_bpe, jaccard_join, main_text, near_duplicates, personal_data, quality_rules, quality_score, repeated_spans, token_count, url_rules
from quantrail.session import materialize

#: The rank file in the tokenizer folder.
RANK_FILE = "byte_bpe_50k.tiktoken"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def default_ranks() -> bytes:
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))


def hex_sha256(value: Column) -> Column:
    return F.sha2(value.cast("binary"), 256)


def extract_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = read(spark, folder, "pages").select("page_id", "url", main_text.extract("html").alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document and decode the ids again, with a digest of each.

    Equal digests of text and decoded bytes show that no byte is lost.
    """
    ranks = default_ranks()
    encoded = read(spark, folder, "documents").select("doc_id", byte_bpe.encode("text", ranks).alias("ids"))
    decoded = encoded.withColumn("decoded", byte_bpe.decode("ids", ranks))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        hex_sha256(F.array_join(F.col("ids").cast("array<string>"), " ")).alias("ids_sha256"),
        hex_sha256(F.col("decoded")).alias("decoded_sha256"),
    )


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data of every document: counts per kind and all spans."""
    docs = read(spark, folder, "documents")
    found = materialize(docs.select("doc_id", personal_data.candidates("text").alias("candidates")), "candidates")
    accepted = personal_data.accepted_shapes(found)
    strict = personal_data.strict_spans("candidates")
    rows = found.withColumn("strict", strict)
    return rows.select(
        "doc_id",
        *[personal_data.count_kind("strict", kind).alias(f"n_{kind}") for kind in personal_data.KINDS],
        hex_sha256(personal_data.as_text(F.col("strict"))).alias("base_sha256"),
        personal_data.as_text(personal_data.all_spans("candidates", accepted)).alias("spans"),
    )


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, learned from two thirds of the labels.

    The other third, by a checksum of the document id, is held out for testing.
    """
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = quality_score.fit(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), model.score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The number of greedy longest-match tokens of every document."""
    docs = read(spark, folder, "documents")
    return docs.select("doc_id", token_count.count_tokens("text", default_ranks()).alias("n_tokens"))


def apply_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measure every document and judge it by fixed rules and certified cutoffs."""
    docs = read(spark, folder, "documents")
    measured = materialize(docs.select("doc_id", "lang", quality_rules.measure("text").alias("measures")), "measures")
    cutoffs = quality_rules.choose_cutoffs(measured, read(spark, folder, "labels"))
    judged = quality_rules.judge(measured, cutoffs)
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc_id", *[f"measures.{c}" for c in counts], "base_failed", "kept", "broken")


#: The site rules of the corpus.
URL_RULES = [
    url_rules.Rule("allow", "com", "/"),
    url_rules.Rule("block", "example.com", "/en/"),
    url_rules.Rule("allow", "www.example.com", "/en/"),
    url_rules.Rule("block", "net", "/es/"),
    url_rules.Rule("block", "net", "/fr/"),
]


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by the site rules and by its aliases."""
    return url_rules.judge(read(spark, folder, "pages"), URL_RULES)


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document and test item that the document contains."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    leaks = benchmark_leaks.find_leaks(docs, read(spark, folder, "benchmark"))
    return leaks.select("doc_id", F.inline("leaks"))


def remove_repeated_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the 50-word spans that an earlier one has."""
    docs = repeated_spans.remove_repeats(read(spark, folder, "documents").select("doc_id", "text"))
    return docs.select(
        "doc_id", "deduplicated.n_words", "deduplicated.n_removed", hex_sha256(F.col("deduplicated.kept")).alias("kept_sha256")
    )


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_duplicates.group_duplicates(read(spark, folder, "documents"))


def join_similar_shingle_sets(spark: SparkSession, folder: str) -> DataFrame:
    """The documents linked by at least 90 % equal three-word shingles."""
    groups = jaccard_join.similar_groups(read(spark, folder, "documents"))
    return groups.select("doc_id", "n_shingles", F.col("group").alias("component_id"))
