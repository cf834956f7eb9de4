"""Jobs over the tables of one folder: each takes a session and the folder and returns its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchworks.llm import (
    decontamination,
    filter_audit,
    license_scan,
    line_rules,
    near_duplicates,
    packing,
    quality_model,
    repeated_passages,
    secret_scan,
    source_mixing,
    token_alignment,
    token_store,
)
from branchworks.llm.encoding import tokenizer_path
from branchworks.session import fresh_output_dir
from branchworks.sources.erp import table_path


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, by a classifier trained on the labelled ones."""
    return quality_model.quality_scores(read(spark, folder, "documents"), read(spark, folder, "labels"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_duplicates.near_duplicate_groups(read(spark, folder, "documents"))


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word and line counts of every document, and whether the quality rules keep it."""
    verdicts = line_rules.line_verdicts(read(spark, folder, "documents"))
    return verdicts.drop("boilerplate")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document lies in passages of benchmark items."""
    return decontamination.contamination_report(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in training sequences of 2048 tokens."""
    return packing.packed_pieces(read(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in every document."""
    return license_scan.license_labels(read(spark, folder, "documents"))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write a token store of all documents and return what is read back from it."""
    store = fresh_output_dir(spark, "token-store")
    token_store.write_token_store(read(spark, folder, "documents"), store, tokenizer_path("word_bpe_49k.json"), end_id=2)
    return token_store.read_token_store(spark, store).withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, those inside encoded text included."""
    return secret_scan.secret_report(read(spark, folder, "documents"))


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats passages that stand earlier."""
    return repeated_passages.repeated_passage_report(read(spark, folder, "documents"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five text filters removes at every step of every order, per language."""
    return filter_audit.audit_filters(filter_audit.failed_filters(read(spark, folder, "documents"), read(spark, folder, "labels")))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document is taken into a mix of all sources by weight."""
    return source_mixing.mix_sources(read(spark, folder, "documents"))


def token_alignment_report(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document."""
    paths = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")
    return token_alignment.align_tokens(read(spark, folder, "documents"), *paths)
