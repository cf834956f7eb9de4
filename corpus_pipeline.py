"""The corpus pipeline: from raw documents to packed training sequences.

``STAGES`` holds the steps in order. Each takes a session, the documents that the step before kept, and the
folder of the input tables; all but the last return documents with the same columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from branchworks.llm import decontamination, line_rules, near_duplicates, packing, secret_scan
from branchworks.llm.encoding import tokenizer_path
from branchworks.llm.jobs import read
from branchworks.plans.output import write_and_reload


def _with_text(documents: DataFrame, text: Column) -> DataFrame:
    """The documents with another text, and its length in ``n_chars`` where they have that column."""
    documents = documents.withColumn("text", text)
    return documents.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in documents.columns else documents


def _numbered(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """``row``, a stored number, and ``document``, all columns: ids may be missing or stand on several rows."""
    rows = documents.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document"))
    return write_and_reload(spark, rows, "numbered-documents")


def quality_rules(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject, and boilerplate lines from the others."""
    rows = _numbered(spark, documents)
    verdicts = line_rules.line_verdicts(rows.select(F.col("row").alias("doc_id"), "document.text", "document.source"))
    kept = rows.join(verdicts.where("kept").select(F.col("doc_id").alias("row"), "boilerplate"), "row")
    text = line_rules.without_lines(F.col("document.text"), F.col("document.source"), F.col("boilerplate"))
    columns = [text.alias("text") if c == "text" else F.col("document")[c].alias(c) for c in documents.columns]
    return _with_text(kept.select(*columns), F.col("text"))


def near_duplicates_out(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest id, or any if none has an id."""
    rows = _numbered(spark, documents)
    groups = near_duplicates.near_duplicate_groups(rows.select(F.col("row").alias("doc_id"), "document.text"))
    groups = groups.select(F.col("doc_id").alias("row"), "component_id")
    doc_id = F.col("document.doc_id")
    place = F.struct(doc_id.isNull().alias("no_id"), doc_id.alias("doc_id"), "row")
    first = rows.select("row", place.alias("place")).join(groups, "row").groupBy("component_id").agg(F.min("place").alias("first"))
    return rows.join(first.select("first.row"), "row", "left_semi").select("document.*")


def benchmarks_out(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold passages of benchmark items."""
    # The whole row stands in for the id, so each verdict comes with its own document.
    rows = documents.select(F.struct("*").alias("doc_id"), "text")
    report = decontamination.contamination_report(rows, read(spark, folder, "benchmark"))
    return report.where("not contaminated").select("doc_id.*")


def secrets_out(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep every document, with its secrets masked."""
    return _with_text(documents, secret_scan.redacted("text"))


def packed(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """The pieces of all documents in training sequences of 2048 tokens, with their ids (unsigned 32-bit integers)."""
    return packing.pack_documents(documents, tokenizer_path("byte_bpe_50k.json"), end_id=1)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates_out),
    ("benchmark decontamination", benchmarks_out),
    ("secrets", secrets_out),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``, each written before the next one reads it."""
    rows = read(spark, folder, "documents")
    for name, stage in STAGES:
        rows = write_and_reload(spark, stage(spark, rows, folder), name.replace(" ", "-"))
    return rows
