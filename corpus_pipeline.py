"""Clean a text corpus in stages, each reading what the one before it kept.

Every stage takes ``(spark, docs, root)`` and returns a DataFrame; ``run``
writes each result as Parquet under the session's shared folder and reads it
again for the next stage.  All stages but the last return the columns of the
documents they were given.
"""
from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.llm.benchmark_templates import find_benchmark_items
from ridegrid.llm.quality_rules import fit_quality_model, rate_documents, trusted_ids
from ridegrid.llm.row_numbers import number_rows
from ridegrid.llm.secret_scan import scan_secrets
from ridegrid.llm.sentencepiece_lattice import MODEL_FILE, encode_documents
from ridegrid.llm.simhash_groups import near_duplicate_groups
from ridegrid.operators.lookup import checked_broadcast
from ridegrid.session import ensure_checkpoint_dir, run_folder
from ridegrid.sources.tables import read_table

SECRET_MARK = "[secret]"
ROW = "_row_number"


def keep_good_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that fail the length and repetition rules or read like the raw corpus."""
    model = fit_quality_model(docs, trusted_ids(read_table(spark, root, "labels")))
    return rate_documents(docs, model, docs.columns).where("kept").select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of every group of near duplicates.

    Rows are told apart by their file and place in it, so repeated rows and repeated
    or missing ids are no obstacle.
    """
    numbered = number_rows(docs, ROW)
    groups = near_duplicate_groups(numbered, doc_id=ROW)
    repeats = groups.where("doc_id != component_id").select(F.col("doc_id").alias(ROW)).checkpoint()
    return numbered.join(checked_broadcast(repeats), ROW, "left_anti").drop(ROW)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    numbered = number_rows(docs, ROW)
    found = find_benchmark_items(numbered, read_table(spark, root, "benchmark"), doc_id=ROW)
    leaks = found.select(F.col("doc_id").alias(ROW)).distinct().checkpoint()
    return numbered.join(checked_broadcast(leaks), ROW, "left_anti").drop(ROW)


def hide_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace credentials by a mark; ``n_chars`` follows the new text."""
    found = scan_secrets(docs, docs.columns, mark=SECRET_MARK)
    changed = {"text": F.col("redacted"), "n_chars": F.length("redacted").cast("long")}
    return found.select(*[changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def encode_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Piece ids of every document, with the model in the folder ``TOKENIZER_DIR`` names."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    return encode_documents(docs, path, ["doc_id", "lang", "source"]).select("row.*", F.size("ids").cast("long").alias("n_pieces"), "ids")


STAGES = [
    ("quality", keep_good_text),
    ("near_duplicates", keep_one_of_each),
    ("benchmark", drop_benchmark_text),
    ("secrets", hide_secrets),
    ("encoding", encode_text),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``<root>/documents``; returns the last stage's stored result."""
    ensure_checkpoint_dir(spark)
    folder = run_folder(spark, "corpus")
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
