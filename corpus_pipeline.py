"""From raw documents to token ids for training a language model.

``run`` applies the stages in order.  Each stage reads what the one before it
wrote to the shared folder, so a failed run costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantrail.llm import benchmark_leaks, byte_bpe, near_duplicates, personal_data, quality_rules
from quantrail.llm.columns import free_name, let, text_or_empty
from quantrail.llm.key_filter import without_keys
from quantrail.session import materialize


#: Bytes of text handed to a Python worker at once.  Workers live on from stage to
#: stage and keep much of the memory of their largest batch.
BATCH_BYTES = 4_000_000


def bound_batches(spark: SparkSession) -> None:
    """Limit batches by bytes for the rest of the session, not by rows alone."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a fixed rule or a certified cutoff.

    A null text has no words and goes.  Rows with equal ids are judged each by its own
    text.  An empty table stays empty.
    """
    name = free_name(docs, "content")
    # The first part ends where its JSON does, so equal sums mean equal rows.
    content = F.concat(F.to_json(F.struct("doc_id", "lang")), text_or_empty("text"))
    rows = docs.withColumn(name, F.sha2(content.cast("binary"), 256))
    # The texts stay out of what is written here, which would else be a second corpus.
    measured = materialize(rows.select("doc_id", "lang", F.col(name).alias("content"), quality_rules.measure("text").alias("measures")), "measures")
    cutoffs = quality_rules.choose_cutoffs(measured, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    failed = quality_rules.judge(measured, cutoffs).where("not kept").select(F.col("content").alias(name))
    return without_keys(rows, name, materialize(failed, "failed")).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    Null and empty texts have no copies and stay, as do rows with a null id.  Rows with
    equal ids stay or go together.
    """
    bound_batches(spark)
    groups = near_duplicates.group_duplicates(docs)
    gone = materialize(groups.where("doc_id != group").select("doc_id"), "copies")
    return without_keys(docs, "doc_id", gone)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a test item of the benchmark; null texts contain none."""
    bound_batches(spark)
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    rows = docs.select("doc_id", "text", F.struct(*docs.columns).alias("doc"))
    return benchmark_leaks.find_leaks(rows, benchmark).where(F.size("leaks") == 0).select("doc.*")


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in texts by its kind and update their length.

    Null texts stay null, and every row stays.
    """
    found = materialize(docs.select("doc_id", personal_data.candidates("text").alias("candidates")), "candidates")
    accepted = personal_data.accepted_shapes(found)
    # Finding the spans again takes less than a second copy of all texts.
    spans = let(personal_data.candidates("text"), lambda c: personal_data.all_spans(c, accepted))
    redacted = docs.withColumn("text", let(spans, lambda s: personal_data.redact("text", s)))
    if "n_chars" in docs.columns:
        redacted = redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return redacted.select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text; a null text has none."""
    bound_batches(spark)
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoded = docs.select("doc_id", "lang", "source", "text", byte_bpe.round_trip("text", ranks).alias("tokens"))
    same = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256) == F.col("tokens.decoded_sha256")
    return encoded.select(
        "doc_id", "lang", "source", F.col("tokens.ids").alias("token_ids"), F.size("tokens.ids").cast("long").alias("n_tokens"), same.alias("round_trip")
    )


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each),
    ("benchmark leaks", drop_leaks),
    ("personal data", redact_personal_data),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the last result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
